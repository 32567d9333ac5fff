"""Test reports with non-default parameters."""

from datetime import timedelta
from decimal import Decimal

from starloom.queries import operations
from starloom.reports import executive, products
from starloom.warehouse.star import ExtractStarSchema
from tests.comparison import collect_sorted_rows
from tests.source_folder import (
    EXTRACT_DATES,
    NOON,
    make_order_line,
    make_payload,
    make_broker_record,
)

NOW = NOON + timedelta(seconds=30)
WINDOW_START = NOW - timedelta(hours=1)
SECOND = timedelta(seconds=1)
BOUNDARY_TIMESTAMPS = (WINDOW_START - SECOND, WINDOW_START, NOW, NOW + SECOND)


def test_ingest_windows_have_inclusive_start_and_no_upper_bound(spark, tables):
    for i, timestamp in enumerate(BOUNDARY_TIMESTAMPS):
        metadata = {
            "write_no": i,
            "version": 1,
            "is_deleted": 0,
            "inserted_at": timestamp,
        }
        tables.add("fact_versions", {**make_order_line(i, 1), **metadata})
    assert collect_sorted_rows(
        operations.live_recent_ingest(spark, tables.path, NOW)
    ) == [
        ("1h", NOON - timedelta(hours=1), 1, 1),
        ("1h", NOON, 2, 3),
        ("5m", NOON - timedelta(minutes=5), 0, 0),
        ("5m", NOON, 2, 2),
    ]


def test_latency_window_bounds_are_inclusive(spark, tables):
    for i, timestamp in enumerate(BOUNDARY_TIMESTAMPS):
        payload = make_payload(i, "U", "Orders", timestamp)
        tables.add(
            "cdc_messages",
            make_broker_record(i, payload, received_at=timestamp + i * SECOND),
        )
    first, *middle, last = collect_sorted_rows(
        operations.mon_latency_last_hour(spark, tables.path, NOW)
    )
    assert (first, last) == ((NOON - timedelta(hours=1), 1, 1000), (NOON, 1, 2000))
    assert [row[1:] for row in middle] == [(0, None)] * 59


def test_growth_compares_any_two_years(tables):
    tables.add(
        "src_orders",
        *({"order_id": n, "order_date": EXTRACT_DATES[n]} for n in (1, 2, 3))
    )
    tables.add(
        "src_order_details",
        make_order_line(1, 1, 3),
        make_order_line(2, 1, 50),
        make_order_line(3, 1, 4),
    )
    growth_df = executive.year_over_year_growth(
        ExtractStarSchema(tables.source()), 1997, 1999
    )
    assert collect_sorted_rows(growth_df) == [(30, 40, 33.33)]


def test_mean_discount_equal_to_threshold_is_flagged_high(tables):
    tables.add("src_orders", {"order_id": 1, "order_date": EXTRACT_DATES[0]})
    tables.add(
        "src_order_details",
        {**make_order_line(1, 1), "discount": 0.7},
        make_order_line(1, 2),
    )
    star = ExtractStarSchema(tables.source())
    for threshold, is_high in (("0.35", True), ("0.35001", False)):
        report_df = products.discount_by_category(star, high=Decimal(threshold))
        assert collect_sorted_rows(report_df) == [(None, 0.35, is_high)]

"""Test approximate aggregates against exact results and the shipping model on held-out orders."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from statistics import fmean, linear_regression

import pytest

from starloom.functions.dates import DateRange
from starloom.queries import operations, sales
from starloom.queries.operations_sql import EXACT_LATENCIES
from starloom.queries.sales_sql import (
    EXACT_DISTINCT_COUNTS,
    LINES_PER_PRODUCT,
    TRAINING_MEDIAN,
)
from starloom.reports.estimates import demand_trend, predict_ship_days
from starloom.warehouse.star import ExtractStarSchema
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tests.source_folder import make_order_line


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    estimated = collect_sorted_rows(sales.approx_distinct_by_month(spark, folder))
    for row, exact in zip(
        estimated, fetch_sql_rows(EXACT_DISTINCT_COUNTS, folder), strict=True
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_frequent_products_includes_frequent_and_excludes_rare(spark, folder):
    exact_counts = dict(fetch_sql_rows(LINES_PER_PRODUCT, folder))
    total = sum(exact_counts.values())
    estimated = collect_sorted_rows(sales.approx_frequent_products(spark, folder))
    assert {n for n, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in estimated
    }
    for product_id, estimate, total_lines in estimated:
        assert total_lines == total and exact_counts[product_id] >= 0.004 * total
        assert estimate == pytest.approx(exact_counts[product_id], abs=0.001 * total)


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, folder):
    estimated = collect_sorted_rows(
        operations.approx_latency_percentiles(spark, folder)
    )
    for row, (hour, latencies) in zip(
        estimated, fetch_sql_rows(EXACT_LATENCIES, folder), strict=True
    ):
        count = len(latencies)
        assert row[:3] == (hour, count, sum(latency > 6000 for latency in latencies))
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:]):
            ranks = range(
                bisect_left(latencies, value) + 1, bisect_right(latencies, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_shipping_model_beats_median_baseline_on_held_out_orders(spark, large_folder):
    ((median,),) = fetch_sql_rows(TRAINING_MEDIAN, large_folder)
    shipped_orders = (
        sales.ship_days_model(spark, large_folder)
        .filter("actual_days IS NOT NULL")
        .collect()
    )
    mae = fmean(abs(row.actual_days - row.predicted_days) for row in shipped_orders)
    assert mae <= 0.8 * fmean(abs(row.actual_days - median) for row in shipped_orders)


def test_multi_year_demand_trend_matches_least_squares_fit(tables):
    units_by_month = {1: 5, 63: 7, 64: 0, 65: 9, 120: 40}
    order_dates = {
        month: date(1990 + (month - 1) // 12, (month - 1) % 12 + 1, 9)
        for month in units_by_month
    }
    tables.add(
        "src_orders",
        *({"order_id": n, "order_date": day} for n, day in order_dates.items()),
    )
    tables.add(
        "src_order_details",
        *(make_order_line(month, 1, units) for month, units in units_by_month.items()),
    )
    decade = DateRange(date(1990, 1, 1), date(1999, 12, 31))
    months = range(1, 121)
    slope, intercept = linear_regression(
        months, [units_by_month.get(month, 0) for month in months]
    )
    (trend,) = collect_sorted_rows(
        demand_trend(ExtractStarSchema(tables.source()), decade)
    )
    assert trend == pytest.approx((1, 61, 5, slope, intercept + 121 * slope), abs=1e-6)


def make_shipment(order_id, year, days_to_ship, shipper=None):
    order_date = date(year, 3, 1)
    shipped_date = (
        None if days_to_ship is None else order_date + timedelta(days=days_to_ship)
    )
    return {
        "order_id": order_id,
        "order_date": order_date,
        "shipped_date": shipped_date,
        "ship_via": shipper,
    }


def test_predictions_ignore_held_out_shipments_and_handle_unseen_values(tables):
    training = [
        make_shipment(n, 1997, 20 if n % 2 else 2, shipper=n % 2)
        for n in range(10, 210)
    ]
    outliers = [
        make_shipment(8, 1997, -5, shipper=0),
        make_shipment(9, 1997, 4000, shipper=0),
    ]
    held_out = [
        make_shipment(1, 1998, 90, 0),
        make_shipment(2, 1998, None, 1),
        make_shipment(3, 1998, 121, 77),
    ]
    tables.add("src_orders", *training, *outliers, *held_out, make_shipment(4, 1998, 0))
    orders_df = tables.source().table("src_orders")
    order_ids, actual, predicted = zip(
        *collect_sorted_rows(predict_ship_days(orders_df))
    )
    assert (order_ids, actual) == ((1, 2, 3, 4), (90, None, None, 0))
    assert predicted == pytest.approx((2, 20, 11, 11), abs=0.5)
    assert [
        row[2]
        for row in collect_sorted_rows(predict_ship_days(orders_df.repartition(7)))
    ] == [*predicted]


def test_predictions_are_null_without_training_data(tables):
    tables.add("src_orders", make_shipment(1, 1998, 3))
    assert collect_sorted_rows(
        predict_ship_days(tables.source().table("src_orders"))
    ) == [(1, 3, None)]

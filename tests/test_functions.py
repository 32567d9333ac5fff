"""Test column functions and the date dimension."""

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, elapsed_ms, floor_time, from_date_key
from starloom.functions.measures import discount_basis_points, exact_revenue
from starloom.functions.places import iso3, sales_region
from starloom.functions.text import format_with_thousands_separator, row_hash
from starloom.operators.series import build_minute_spine
from starloom.warehouse.calendar import build_date_dimension
from tests.comparison import collect_sorted_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on the given rows, in order."""

    def evaluate_column(column, schema, *rows):
        return [
            value
            for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
        ]

    return evaluate_column


def test_date_keys_round_trip(evaluate):
    dates = [date(1896, 2, 29), date(2091, 12, 31), None]
    keys = [18960229, 20911231, None]
    assert evaluate(date_key("d"), "d date", *zip(dates)) == keys
    assert evaluate(from_date_key("k"), "k int", *zip(keys)) == dates


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(spark, evaluate):
    before_gap = datetime(1999, 4, 3, 23, 59)
    in_gap = datetime(1999, 4, 4, 0, 47, 59, 999999)
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(floor_time("b", 30), schema, (before_gap, in_gap)) == [
        datetime(1999, 4, 4, 0, 30)
    ]
    assert evaluate(elapsed_ms("a", "b"), schema, (before_gap, in_gap)) == [
        Decimal("2939999.999")
    ]
    minutes = collect_sorted_rows(build_minute_spine(spark, before_gap, 90))
    assert minutes == [
        (before_gap + timedelta(minutes=offset),) for offset in range(90)
    ]


def test_floor_time_requires_interval_that_divides_an_hour():
    with pytest.raises(ValueError):
        floor_time("moment", 7)


def test_number_format_groups_thousands_and_rounds_half_to_even(evaluate):
    amounts = map(Decimal, ["51317.40", "-123", "-123456", "2.50", "3.50", "-0.40"])
    labels = evaluate(
        format_with_thousands_separator("x"), "x decimal(38,2)", *zip(amounts)
    )
    assert labels == ["51,317", "-123", "-123,456", "2", "4", "0"]


def test_discount_basis_points_round_half_away_from_zero(evaluate):
    discounts = [0.15, 0.06, 0.03125, -0.03125, 0.00004, 0.0, None]
    basis_points = evaluate(discount_basis_points(), "discount float", *zip(discounts))
    assert basis_points == [1500, 600, 313, -313, 0, 0, None]


def test_exact_revenue_preserves_eight_decimal_places(evaluate):
    price = Decimal("123456789012345.6789")
    schema = "unit_price decimal(19,4), quantity smallint, discount float"
    assert evaluate(
        exact_revenue(), schema, (price, 32767, 0.0001), (price, 1, None)
    ) == [price * 32767 * Decimal("0.9999")]


def test_row_hash_distinguishes_null_from_empty_string(evaluate):
    hashes = evaluate(
        row_hash(["a", "b"]), "a string, b string", ("é", None), ("é", "")
    )
    assert hashes == [
        hashlib.sha256(text.encode()).hexdigest() for text in ("é||__NULL__", "é||")
    ]


def test_country_and_region_lookups_require_exact_match(evaluate):
    codes = evaluate(iso3("c"), "c string", ("UK",), ("uk",), ("UK ",), (None,))
    assert codes == ["GBR", "unknown", "unknown", "unknown"]
    assert evaluate(sales_region("r"), "r int", (4,), (5,), (None,)) == [
        "Southern",
        None,
        None,
    ]


def test_date_dimension_has_every_day_from_1990_through_2030(spark):
    dates_df = build_date_dimension(spark)
    summary_df = dates_df.agg(
        F.count_distinct("full_date"), F.min("date_key"), F.max("date_key")
    )
    assert collect_sorted_rows(summary_df) == [(14_975, 19900101, 20301231)]
    assert collect_sorted_rows(dates_df.filter("date_key = 19960707")) == [
        (19960707, date(1996, 7, 7), 7, 7, "July", 3, 1996, 7, "Sunday", 1)
    ]

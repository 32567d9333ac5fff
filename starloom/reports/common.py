"""Shared helpers for the sales reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import DateRange
from starloom.operators.counting import aggregate_with_distinct_count
from starloom.operators.series import (
    count_first_appearances,
    find_first_periods,
    over_all_rows,
    so_far,
    top_n,
)
from starloom.warehouse.model import Dimension
from starloom.warehouse.star import StarSchema

DASHBOARD_PERIOD = DateRange(date(1996, 1, 1), date(1998, 12, 31))
TOP_N = 10


def order_month() -> Column:
    """Truncate the order date to the first day of its month, aliased as ``month``."""
    return F.trunc("order_date", "month").alias("month")


def totals(df: DataFrame, group_by: list[str | Column], *measures: str) -> DataFrame:
    """Sum the measures per group, keeping their column names. A sum of only nulls is null."""
    return df.groupBy(*group_by).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )


def aggregate_line_sales(lines: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate order lines into ``line_count``, distinct ``orders`` and ``revenue`` per group."""
    aggregations = {"line_count": F.count("*"), "revenue": F.sum("line_total")}
    aggregated = aggregate_with_distinct_count(
        lines, group_by, "order_id", "orders", **aggregations
    )
    return aggregated.select(*group_by, "line_count", "orders", "revenue")


def rounded_revenue() -> Column:
    """Round ``revenue`` to remove floating-point noise that depends on summation order."""
    return F.round("revenue", 6)


def top_n_by_revenue(df: DataFrame, name_column: str, count: int) -> DataFrame:
    """Return the top ``count`` rows by revenue, breaking ties by name ascending, nulls last."""
    return top_n(
        df, count, rounded_revenue().desc_nulls_last(), F.asc_nulls_last(name_column)
    )


def running_member_metrics(
    star: StarSchema, dimension: Dimension, period: DateRange
) -> DataFrame:
    """Return new and cumulative dimension member counts and running revenue per member, by month.

    A member is new in the month of its first sale. Revenue is divided by the member count of the
    whole period, so the last month shows the true average. Unknown members contribute revenue but
    are not counted.
    """
    name = dimension.name
    sales = star.sales(period).select(dimension.key, order_month(), "revenue")
    first_periods = find_first_periods(sales, "month", [dimension.key], ["revenue"])
    monthly_metrics = count_first_appearances(
        star.named(first_periods, dimension),
        "month",
        {f"{name}_id": f"new_{name}s"},
        ["revenue"],
    )
    member_count = F.sum(f"new_{name}s")
    running_revenue = so_far(F.sum("revenue"), "month")
    return monthly_metrics.select(
        "month",
        f"new_{name}s",
        so_far(member_count, "month").alias(f"total_{name}s"),
        F.try_divide(running_revenue, over_all_rows(member_count)).alias(
            f"revenue_per_{name}"
        ),
    )

"""Executive reports: revenue trends and top performers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import DateRange
from starloom.operators.series import over_all_rows, so_far
from starloom.reports.common import (
    DASHBOARD_PERIOD,
    order_month,
    rounded_revenue,
    totals,
)
from starloom.warehouse.model import CUSTOMER, EMPLOYEE, PRODUCT
from starloom.warehouse.star import StarSchema


def monthly_revenue(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Return revenue, order count and average order value for each month with orders."""
    return _aggregate_by_month(star, period).selectExpr(
        "month", "revenue", "orders", "revenue / orders AS avg_order_value"
    )


def running_totals(star: StarSchema, period: DateRange = DASHBOARD_PERIOD) -> DataFrame:
    """Return running totals of revenue, orders, quantity and freight by month.

    ``avg_order_value`` divides by the order count of the whole period, so it reaches the true
    average in the last month.
    """
    running_revenue = so_far(F.sum("revenue"), "month")
    return _aggregate_by_month(star, period).select(
        "month",
        running_revenue.alias("total_revenue"),
        so_far(F.sum("orders"), "month").alias("total_orders"),
        so_far(F.sum("units"), "month").alias("total_quantity"),
        so_far(F.sum("freight"), "month").alias("total_freight"),
        (running_revenue / over_all_rows(F.sum("orders"))).alias("avg_order_value"),
    )


def year_over_year_growth(
    star: StarSchema, before: int = 1996, after: int = 1997
) -> DataFrame:
    """Return one row with the revenue of two calendar years and the percentage growth."""
    period = DateRange(date(min(before, after), 1, 1), date(max(before, after), 12, 31))
    growth_sql = (
        "bround(try_divide(100 * (revenue_after - revenue_before), revenue_before), 2)"
    )
    return (
        star.sales(period)
        .agg(
            F.expr(
                f"sum(revenue) FILTER (WHERE year(order_date) = {before:d}) AS revenue_before"
            ),
            F.expr(
                f"sum(revenue) FILTER (WHERE year(order_date) = {after:d}) AS revenue_after"
            ),
        )
        .withColumn("growth_pct", F.expr(growth_sql))
    )


def revenue_by_period(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Sum revenue by calendar year, and by quarter across all years to show seasonality."""
    labels_sql = (
        "stack(2, 'year', concat('CY ', year(month)), 'quarter', concat('Q', quarter(month))) "
        "AS (grain, label)"
    )
    labelled = _aggregate_by_month(star, period).selectExpr(labels_sql, "revenue")
    return totals(labelled, ["grain", "label"], "revenue")


def daily_sales(star: StarSchema, period: DateRange = DASHBOARD_PERIOD) -> DataFrame:
    """Return orders and revenue for every calendar day in the period, zero-filling days without sales."""
    orders = star.orders(period).withColumn("orders", F.lit(1))
    daily_totals = totals(
        orders, [F.col("order_date").alias("full_date")], "orders", "revenue"
    )
    days = star.calendar().filter(period.holds("full_date"))
    return days.join(daily_totals, "full_date", "left").fillna(0, ["orders", "revenue"])


def leaders(star: StarSchema, period: DateRange = DASHBOARD_PERIOD) -> DataFrame:
    """Return the top product, category, customer, employee and country by revenue."""
    # Pre-aggregate each dimension separately, so a skewed customer key is one row before the name join.
    keys = {dim.name: dim.key for dim in (PRODUCT, CUSTOMER, EMPLOYEE)} | {
        "country": "country"
    }
    dimension_label = F.coalesce(
        *(F.when(F.grouping(key) == 0, label) for label, key in keys.items())
    )
    member_revenue = (
        star.lines(period)
        .groupingSets([[key] for key in keys.values()], *keys.values())
        .agg(dimension_label.alias("party"), F.sum("line_total").alias("revenue"))
    )
    name_sql = "coalesce(product_name, customer_name, employee_name, country)"
    with_names = (
        star.named(member_revenue, PRODUCT, CUSTOMER, EMPLOYEE)
        .selectExpr(
            "*",
            f"stack(2, party, {name_sql}, 'category', category_name) AS (kind, name)",
        )
        .filter("kind = party OR party = 'product'")
    )
    sort_key = F.struct(
        F.isnull("revenue"), -rounded_revenue(), F.isnull("name"), "name"
    )
    return (
        totals(with_names, ["kind", "name"], "revenue")
        .groupBy("kind")
        .agg(F.min_by(F.struct("name", "revenue"), sort_key).alias("best"))
        .select("kind", "best.*")
    )


def order_totals(star: StarSchema) -> DataFrame:
    """Return totals per order. ``freight_over_lines`` is freight as if summed at the line grain."""
    return star.orders().selectExpr(
        "order_id",
        "line_count",
        "freight",
        "CAST(freight * line_count AS DECIMAL(38, 4)) AS freight_over_lines",
        "units",
        "revenue",
    )


def _aggregate_by_month(star: StarSchema, period: DateRange) -> DataFrame:
    orders = star.orders(period).withColumn("orders", F.lit(1))
    return totals(orders, [order_month()], "revenue", "orders", "units", "freight")

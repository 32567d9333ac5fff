"""Product and category reports."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import DateRange
from starloom.functions.measures import BASIS_POINTS_PER_UNIT, discount_basis_points
from starloom.operators.series import (
    count_first_appearances,
    find_first_periods,
    over_all_rows,
    so_far,
)
from starloom.reports.common import (
    DASHBOARD_PERIOD,
    TOP_N,
    top_n_by_revenue,
    order_month,
    totals,
)
from starloom.warehouse.model import PRODUCT
from starloom.warehouse.star import StarSchema

HIGH_DISCOUNT_THRESHOLD = Decimal("0.06")


def revenue_by_category(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Return each category's revenue and its share of total revenue."""
    categories = totals(
        _aggregate_by_product(star, period), ["category_name"], "revenue"
    )
    return categories.withColumn(
        "share", F.try_divide("revenue", over_all_rows(F.sum("revenue")))
    )


def discount_by_category(
    star: StarSchema,
    period: DateRange = DASHBOARD_PERIOD,
    high: Decimal = HIGH_DISCOUNT_THRESHOLD,
) -> DataFrame:
    """Return the unweighted mean line discount per category, flagging means of at least ``high``.

    The flag uses exact arithmetic, so a mean equal to the threshold counts as high.
    """
    categories = totals(
        _aggregate_by_product(star, period), ["category_name"], "points", "discounts"
    )
    return categories.selectExpr(
        "category_name",
        f"try_divide(points, {BASIS_POINTS_PER_UNIT} * discounts) AS avg_discount",
        f"points >= {high * BASIS_POINTS_PER_UNIT:f} * discounts AS is_high",
    )


def top_products(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD, count: int = TOP_N
) -> DataFrame:
    """Return the top product names by revenue, with units sold and mean unit price."""
    measures = ("revenue", "units_sold", "price_sum", "prices")
    product_totals = totals(
        _aggregate_by_product(star, period), ["product_name"], *measures
    ).selectExpr(
        "product_name",
        "revenue",
        "units_sold",
        "try_divide(price_sum, prices) AS avg_unit_price",
    )
    return top_n_by_revenue(product_totals, "product_name", count)


def running_assortment(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Count known products and categories by month of first sale, with running totals."""
    first_sales = find_first_periods(
        star.lines(period).select("*", order_month()), "month", [PRODUCT.key]
    )
    count_aliases = {"product_id": "new_products", "category_name": "new_categories"}
    return count_first_appearances(
        star.named(first_sales, PRODUCT), "month", count_aliases
    ).select(
        "month",
        "new_products",
        so_far(F.sum("new_products"), "month").alias("total_products"),
        "new_categories",
        so_far(F.sum("new_categories"), "month").alias("total_categories"),
    )


def _aggregate_by_product(star: StarSchema, period: DateRange) -> DataFrame:
    """Compute additive measures per product; Spark prunes those that a report does not use."""
    per_product = star.lines(period).groupBy(PRODUCT.key)
    measures = per_product.agg(
        F.expr("sum(line_total) AS revenue"),
        F.expr("sum(quantity) AS units_sold"),
        F.expr("sum(double(unit_price)) AS price_sum"),
        F.expr("count(unit_price) AS prices"),
        F.sum(discount_basis_points()).alias("points"),
        F.expr("count(discount) AS discounts"),
    )
    return star.named(measures, PRODUCT)

"""Sales dashboard queries with default parameters, computed directly from the extracts.

The same reports run against a loaded warehouse when given a ``WarehouseStarSchema``.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import (
    customers,
    estimates,
    executive,
    fulfilment,
    products,
    sales_team,
)
from starloom.sources.readers import FolderSource
from starloom.warehouse.star import ExtractStarSchema


def kpi_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return running revenue, orders, quantity, freight and order value by month."""
    return executive.running_totals(_build_star_schema(spark, folder))


def kpi_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-over-year revenue growth from 1996 to 1997."""
    return executive.year_over_year_growth(_build_star_schema(spark, folder))


def kpi_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and average order value by month."""
    return executive.monthly_revenue(_build_star_schema(spark, folder))


def kpi_revenue_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by calendar year and by quarter."""
    return executive.revenue_by_period(_build_star_schema(spark, folder))


def kpi_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and revenue for every day, with date dimension attributes."""
    return executive.daily_sales(_build_star_schema(spark, folder))


def kpi_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top product, category, customer, employee and country by revenue."""
    return executive.leaders(_build_star_schema(spark, folder))


def freight_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lines to order grain, counting freight once per order."""
    return executive.order_totals(_build_star_schema(spark, folder))


def kpi_running_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """Return running counts of distinct products and categories sold."""
    return products.running_assortment(_build_star_schema(spark, folder))


def kpi_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and share of total revenue by category."""
    return products.revenue_by_category(_build_star_schema(spark, folder))


def kpi_discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average discount by category."""
    return products.discount_by_category(_build_star_schema(spark, folder))


def kpi_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(_build_star_schema(spark, folder))


def kpi_running_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running customer count and revenue per customer."""
    return customers.running_customers(_build_star_schema(spark, folder))


def kpi_revenue_by_iso3(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by the ship-to country's ISO alpha-3 code."""
    return customers.revenue_by_iso3(_build_star_schema(spark, folder))


def kpi_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return customers.top_customers(_build_star_schema(spark, folder))


def kpi_top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten ship-to regions by revenue."""
    return customers.top_regions(_build_star_schema(spark, folder))


def kpi_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten countries by customer count."""
    return customers.customers_by_country(_build_star_schema(spark, folder))


def kpi_running_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running count of employees with sales, and revenue per employee."""
    return sales_team.running_employees(_build_star_schema(spark, folder))


def kpi_employee_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and order count by employee."""
    return sales_team.employee_performance(_build_star_schema(spark, folder))


def employee_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return current employees with their titles and photo URLs."""
    return sales_team.directory(_build_star_schema(spark, folder))


def territory_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by territory, in full and split evenly across each employee's territories."""
    return sales_team.territory_revenue(_build_star_schema(spark, folder))


def employee_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's management chain."""
    return sales_team.organisation(_build_star_schema(spark, folder))


def org_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue through the management hierarchy."""
    return sales_team.team_revenue(_build_star_schema(spark, folder))


def kpi_running_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running percentage of orders shipped and their average days to ship."""
    return fulfilment.running_fulfilment(_build_star_schema(spark, folder))


def kpi_revenue_by_shipper(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by shipper."""
    return fulfilment.revenue_by_shipper(_build_star_schema(spark, folder))


def kpi_shipped_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Count shipped and pending orders."""
    return fulfilment.shipped_and_pending(_build_star_schema(spark, folder))


def kpi_days_to_ship_by_shipper(spark: SparkSession, folder: str) -> DataFrame:
    """Return average days to ship by shipper."""
    return fulfilment.days_to_ship_by_shipper(_build_star_schema(spark, folder))


def on_time_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-time shipping metrics by shipper and month."""
    return fulfilment.on_time_shipping(_build_star_schema(spark, folder))


def approx_distinct_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate monthly and running distinct counts."""
    return estimates.distinct_by_month(_build_star_schema(spark, folder))


def product_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's demand trend and forecast."""
    return estimates.demand_trend(_build_star_schema(spark, folder))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent products across order lines, with approximate counts."""
    return estimates.estimate_frequent_products(
        FolderSource(spark, folder).table("src_order_details")
    )


def ship_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on orders placed before 1998 and predict days to ship for later orders."""
    return estimates.predict_ship_days(FolderSource(spark, folder).table("src_orders"))


def _build_star_schema(spark: SparkSession, folder: str) -> ExtractStarSchema:
    return ExtractStarSchema(FolderSource(spark, folder))

"""Sales reports by customer and ship-to geography."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import DateRange
from starloom.functions.places import iso3
from starloom.operators.series import top_n
from starloom.reports.common import (
    DASHBOARD_PERIOD,
    TOP_N,
    top_n_by_revenue,
    running_member_metrics,
    totals,
)
from starloom.warehouse.model import CUSTOMER
from starloom.warehouse.star import StarSchema


def running_customers(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Return new and cumulative customer counts and running revenue per customer, by month."""
    return running_member_metrics(star, CUSTOMER, period)


def top_customers(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD, count: int = TOP_N
) -> DataFrame:
    """Return the top customer names by revenue."""
    customers = star.named(
        totals(star.sales(period), [CUSTOMER.key], "revenue"), CUSTOMER
    )
    return top_n_by_revenue(
        totals(customers, ["customer_name"], "revenue"), "customer_name", count
    )


def top_regions(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD, count: int = TOP_N
) -> DataFrame:
    """Return the top ship-to regions by revenue, excluding orders with a null region."""
    sales = star.sales(period).selectExpr("region AS ship_region", "revenue")
    regions = totals(
        sales.filter("ship_region IS NOT NULL"), ["ship_region"], "revenue"
    )
    return top_n_by_revenue(regions, "ship_region", count)


def revenue_by_iso3(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Sum revenue by the ISO alpha-3 code of the ship-to country, for a world map."""
    countries = totals(star.sales(period), ["country"], "revenue")
    return totals(countries, [iso3("country").alias("iso3")], "revenue")


def totals_by_country(star: StarSchema, period: DateRange | None = None) -> DataFrame:
    """Sum lines, orders, freight and revenue by ship-to country, over all dates by default."""
    orders = star.orders(period).selectExpr(
        "*", "country AS ship_country", "1 AS orders"
    )
    countries = totals(
        orders, ["ship_country"], "line_count", "orders", "freight", "revenue"
    )
    return countries.withColumn("freight", F.col("freight").cast("decimal(38,4)"))


def customers_by_country(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD, count: int = TOP_N
) -> DataFrame:
    """Return the ship-to countries with the most distinct known customers."""
    country_customers = star.named(
        star.sales(period).select("country", CUSTOMER.key).distinct(), CUSTOMER
    )
    countries = country_customers.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    return top_n(countries, count, F.desc("customers"), F.asc_nulls_last("country"))

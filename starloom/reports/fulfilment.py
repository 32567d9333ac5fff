"""Reports on shipping volume, lead time and shipper performance. Each order is counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import CALENDAR_RANGE, DateRange
from starloom.operators.series import so_far
from starloom.reports.common import DASHBOARD_PERIOD, order_month, totals
from starloom.warehouse.model import SHIPPER
from starloom.warehouse.star import StarSchema

_SHIPPING_STATUS_CONDITIONS = {
    "on_time": "shipped_date <= required_date",
    "late": "shipped_date > required_date",
    "pending": "shipped_date IS NULL",
    "no_deadline": "shipped_date IS NOT NULL AND required_date IS NULL",
}


def shipped_and_pending(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Return one row with the shipped and pending order counts."""
    return star.orders(period).agg(
        F.expr("count(shipped_date) AS shipped"),
        F.expr("count_if(shipped_date IS NULL) AS pending"),
    )


def running_fulfilment(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Return the cumulative percentage of orders shipped and mean days to ship, by order month."""
    monthly_totals = (
        star.orders(period)
        .groupBy(order_month())
        .agg(
            F.count("*").alias("orders"),
            F.count("shipped_date").alias("shipped"),
            F.sum(_days_to_ship()).alias("days"),
            F.count(_days_to_ship()).alias("timed"),
        )
    )
    running_sums = [
        so_far(F.sum(name), "month").alias(name) for name in monthly_totals.columns[1:]
    ]
    return monthly_totals.select("month", *running_sums).selectExpr(
        "month",
        "orders AS total_orders",
        "shipped AS total_shipped",
        "100 * shipped / orders AS pct_shipped",
        "try_divide(days, timed) AS avg_days_to_ship",
    )


def revenue_by_shipper(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Sum revenue by shipper name, including pending orders."""
    shippers = star.named(totals(star.sales(period), [SHIPPER.key], "revenue"), SHIPPER)
    return totals(shippers, ["shipper_name"], "revenue")


def days_to_ship_by_shipper(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Return the mean days from order to shipment per known shipper, rounded to one decimal."""
    shipments = (
        star.orders(period)
        .withColumns({"days": _days_to_ship(), "orders": F.lit(1)})
        .filter("days IS NOT NULL")
    )
    shippers = star.named(totals(shipments, [SHIPPER.key], "days", "orders"), SHIPPER)
    totals_by_name = totals(
        shippers.filter("shipper_id IS NOT NULL"), ["shipper_name"], "days", "orders"
    )
    avg_days_sql = (
        "CAST(bround(CAST(days AS DECIMAL(20, 0)) / orders, 1) AS DECIMAL(10, 1))"
    )
    return totals_by_name.selectExpr(
        "shipper_name", "orders", f"{avg_days_sql} AS avg_days"
    )


def on_time_shipping(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Return order counts per shipping status and the on-time rate, by shipper and order month."""
    counts = (
        star.orders(period)
        .groupBy(SHIPPER.key, order_month())
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {status}")
                for status, condition in _SHIPPING_STATUS_CONDITIONS.items()
            )
        )
    )
    totals_by_name = totals(
        star.named(counts, SHIPPER),
        ["shipper_name", "month"],
        *_SHIPPING_STATUS_CONDITIONS,
    )
    return totals_by_name.selectExpr(
        "*", "try_divide(100 * on_time, on_time + late) AS on_time_pct"
    )


def _days_to_ship() -> Column:
    """Return days to ship, or null unless shipped within the calendar range, to exclude mistyped years."""
    return F.when(
        CALENDAR_RANGE.holds("shipped_date"), F.datediff("shipped_date", "order_date")
    )

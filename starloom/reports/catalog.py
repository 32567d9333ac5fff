"""Registry of the named reports available for a persisted warehouse."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from starloom.functions.dates import DateRange, utc_now
from starloom.reports import (
    audits,
    customers,
    estimates,
    executive,
    fulfilment,
    history,
    ingest,
    monitoring,
    products,
    sales_team,
)
from starloom.reports.common import DASHBOARD_PERIOD
from starloom.sources.readers import Source
from starloom.streaming import event_logs, relay
from starloom.streaming.live_figures import LiveTraffic
from starloom.warehouse.star import StarSchema, WarehouseStarSchema
from starloom.warehouse.tables import Warehouse

# Reports on the orders in a date range.
_SALES_REPORTS: dict[str, Callable[[StarSchema, DateRange], DataFrame]] = {
    "running_totals": executive.running_totals,
    "monthly_revenue": executive.monthly_revenue,
    "revenue_by_period": executive.revenue_by_period,
    "daily_sales": executive.daily_sales,
    "leaders": executive.leaders,
    "running_assortment": products.running_assortment,
    "revenue_by_category": products.revenue_by_category,
    "discount_by_category": products.discount_by_category,
    "top_products": products.top_products,
    "running_customers": customers.running_customers,
    "top_customers": customers.top_customers,
    "top_regions": customers.top_regions,
    "revenue_by_iso3": customers.revenue_by_iso3,
    "totals_by_country": customers.totals_by_country,
    "customers_by_country": customers.customers_by_country,
    "running_employees": sales_team.running_employees,
    "employee_performance": sales_team.employee_performance,
    "territory_revenue": sales_team.territory_revenue,
    "team_revenue": sales_team.team_revenue,
    "running_fulfilment": fulfilment.running_fulfilment,
    "shipped_and_pending": fulfilment.shipped_and_pending,
    "revenue_by_shipper": fulfilment.revenue_by_shipper,
    "days_to_ship_by_shipper": fulfilment.days_to_ship_by_shipper,
    "on_time_shipping": fulfilment.on_time_shipping,
    "distinct_by_month": estimates.distinct_by_month,
    "demand_trend": estimates.demand_trend,
}


def _read_events(star: WarehouseStarSchema, since: datetime | None = None) -> DataFrame:
    return event_logs.event_mirror(star.warehouse.root).read(since)


def _get_latest_lines(star: WarehouseStarSchema) -> DataFrame:
    lines = star.lines().withColumnRenamed("country", "ship_country")
    return ingest.latest_lines(lines, star, "version")


# Reports on the current state of the warehouse and its feeds.
_STATUS_REPORTS: dict[str, Callable[[WarehouseStarSchema], DataFrame]] = {
    "year_over_year_growth": executive.year_over_year_growth,
    "order_totals": executive.order_totals,
    "employee_directory": sales_team.directory,
    "organisation": sales_team.organisation,
    "line_count": lambda star: ingest.line_count(star.live_rows()),
    "latest_lines": _get_latest_lines,
    "events_by_table": lambda star: monitoring.events_by_table(_read_events(star)),
    "recent_events": lambda star: monitoring.recent_events(_read_events(star)),
    "latency_percentiles": lambda star: monitoring.latency_percentiles(
        _read_events(star)
    ),
    "events_per_minute": lambda star: LiveTraffic(
        star.warehouse.root
    ).events_per_minute(),
    "latency_per_minute": lambda star: LiveTraffic(
        star.warehouse.root
    ).latency_per_minute(),
    "errors": lambda star: event_logs.summarize_errors(star.warehouse.root),
    "attempts": lambda star: event_logs.AttemptLog(star.warehouse.root).read(),
    "quarantine": lambda star: event_logs.get_quarantine_log(
        star.warehouse.root
    ).read(),
    "load_log": lambda star: star.warehouse.load_log.read(),
    "placeholders": lambda star: audits.placeholders_in_use(star.warehouse),
    "dimension_integrity": lambda star: audits.dimension_integrity(star.warehouse),
}

# Reports over a trailing window that ends at a given time.
_ROLLING_REPORTS: dict[str, Callable[[WarehouseStarSchema, datetime], DataFrame]] = {
    "recent_ingest": lambda star, now: ingest.recent_ingest(star.live_rows(), now),
    "rows_per_minute": lambda star, now: ingest.rows_per_minute(star.live_rows(), now),
    "latency_last_hour": lambda star, now: monitoring.latency_last_hour(
        _read_events(star, now - timedelta(hours=1)), now
    ),
    "operations_last_day": lambda star, now: monitoring.operations_last_day(
        _read_events(star, now - timedelta(days=1)), now
    ),
}

REPORT_NAMES = (*_SALES_REPORTS, *_STATUS_REPORTS, *_ROLLING_REPORTS)

# Reports that also require the source data.
AUDITS: dict[str, Callable[[Source, Warehouse], DataFrame]] = {
    "dangling_ids": lambda source, _: audits.dangling_ids(source),
    "vanished_members": lambda source, _: history.find_deleted_members(source),
    "control_totals": lambda source, target: audits.control_totals(
        source, WarehouseStarSchema(target)
    ),
    "placeholder_healing": audits.placeholder_healing,
    "freshness": lambda source, target: relay.measure_freshness(
        source.table("cdc_changes"), target
    ),
}


def build_report(
    name: str,
    warehouse: Warehouse,
    period: DateRange | None = DASHBOARD_PERIOD,
    now: datetime | None = None,
) -> DataFrame:
    """Build one of ``REPORT_NAMES``. Sales reports cover ``period``; rolling reports end at ``now``."""
    star = WarehouseStarSchema(warehouse)
    if name in _ROLLING_REPORTS:
        return _ROLLING_REPORTS[name](star, now or utc_now())
    return (
        _SALES_REPORTS[name](star, period)
        if name in _SALES_REPORTS
        else _STATUS_REPORTS[name](star)
    )

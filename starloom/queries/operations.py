"""Live dashboard queries on the fact version log and monitoring queries on raw topic records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.version_log import get_last_write_time, live_rows
from starloom.reports import ingest, monitoring
from starloom.sources.readers import FolderSource
from starloom.warehouse.star import ExtractStarSchema


def live_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running count of live order lines by the hour of their last write."""
    return ingest.line_count(live_rows(_read_fact_versions(spark, folder)))


def live_recent_ingest(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Count lines ingested in the hour and five minutes before ``now`` (default: last write)."""
    log_df = _read_fact_versions(spark, folder)
    return ingest.recent_ingest(live_rows(log_df), now or get_last_write_time(log_df))


def live_rows_per_minute(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Count lines ingested per minute in the 24 hours before ``now`` (default: last write)."""
    log_df = _read_fact_versions(spark, folder)
    return ingest.rows_per_minute(live_rows(log_df), now or get_last_write_time(log_df))


def live_latest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recently written live order lines."""
    live_df = live_rows(_read_fact_versions(spark, folder)).selectExpr(
        "*", "product_id AS product_key"
    )
    return ingest.latest_lines(
        live_df, ExtractStarSchema(FolderSource(spark, folder)), "write_no"
    )


def mon_events_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five source tables by event count."""
    return monitoring.events_by_table(_read_events(spark, folder))


def mon_recent_events(
    spark: SparkSession, folder: str, limit: int = monitoring.RECENT_EVENTS_LIMIT
) -> DataFrame:
    """Return the ``limit`` most recent events."""
    return monitoring.recent_events(_read_events(spark, folder), limit)


def mon_latency_last_hour(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Return the mean latency for each minute of the last hour."""
    return monitoring.latency_last_hour(_read_events(spark, folder), now)


def mon_ops_last_day(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Count events by operation for each minute of the last 24 hours."""
    return monitoring.operations_last_day(_read_events(spark, folder), now)


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate median and tail latency per hour."""
    return monitoring.latency_percentiles(_read_events(spark, folder))


def mon_error_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count consumer errors, successes and skipped records by topic."""
    return monitoring.error_count(_read_cdc_messages(spark, folder))


def topic_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each topic partition's resume offset, gaps, duplicates and out-of-order records."""
    return monitoring.delivery_audit(_read_cdc_messages(spark, folder))


def _read_fact_versions(spark: SparkSession, folder: str) -> DataFrame:
    return FolderSource(spark, folder).table("fact_versions")


def _read_cdc_messages(spark: SparkSession, folder: str) -> DataFrame:
    return FolderSource(spark, folder).table("cdc_messages")


def _read_events(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.distinct_events(_read_cdc_messages(spark, folder))

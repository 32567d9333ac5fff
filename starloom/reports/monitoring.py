"""Monitoring reports for the CDC stream.

``events`` has one row per order event, from the event mirror or from ``distinct_events``.
``records`` holds the raw topic records, including duplicate deliveries.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import explode_minutes, floor_time, timestamp_literal
from starloom.operators.numbering import with_running_aggregate
from starloom.operators.series import build_minute_spine, top_n
from starloom.reports.common import totals
from starloom.sources.messages import (
    TARGET_LATENCY_MS,
    decode_envelope,
    order_events,
    processing_status,
)
from starloom.storage.checkpoints import freeze
from starloom.storage.record_log import RECORD_ID_COLUMNS

MAX_SERIES = 5
RECENT_EVENTS_LIMIT = 100

# Accuracy of percentile_approx; the relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def distinct_events(records: DataFrame) -> DataFrame:
    """Extract order events from raw records and deduplicate them by record id."""
    return order_events(records).dropDuplicates(RECORD_ID_COLUMNS)


def events_by_table(events: DataFrame, count: int = MAX_SERIES) -> DataFrame:
    """Return the top ``count`` source tables by number of events."""
    events_with_table = events.filter("source_table IS NOT NULL")
    table_counts = events_with_table.groupBy("source_table").agg(
        F.count("*").alias("events")
    )
    return top_n(table_counts, count, F.desc("events"), F.asc("source_table"))


def recent_events(events: DataFrame, count: int = RECENT_EVENTS_LIMIT) -> DataFrame:
    """Return the latest ``count`` events, newest first."""
    sort_columns = ("event_ts", "received_at", "offset_no", "partition_no", "topic")
    return top_n(events, count, *map(F.desc, sort_columns)).select(
        "position",
        "event_ts",
        "source_table",
        "op",
        "order_id",
        "product_id",
        "lsn",
        "latency_ms",
    )


def latency_last_hour(events: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the event count and mean latency for every minute of the hour ending at ``now``.

    ``now`` defaults to the latest event time.
    """
    per_second, now = _aggregate_per_second(events, now)
    start = now and now - timedelta(hours=1)
    minute_spine = build_minute_spine(events.sparkSession, start, 61)
    return (
        _filter_time_range(per_second, start, now)
        .unionByName(minute_spine, allowMissingColumns=True)
        .groupBy("minute")
        .agg(
            F.expr("coalesce(sum(events), 0) AS events"),
            F.expr("sum(latency_ms) / sum(events) AS avg_latency_ms"),
        )
    )


def operations_last_day(
    events: DataFrame, now: datetime | None = None, count: int = MAX_SERIES
) -> DataFrame:
    """Count events per operation for every minute of the 24 hours ending at ``now``.

    Only the ``count`` operations whose names sort last are included.
    """
    per_second, now = _aggregate_per_second(events, now)
    start = now and now - timedelta(days=1)
    operations = (
        per_second.select("op").dropna().distinct().orderBy(F.desc("op")).limit(count)
    )
    spine = operations.withColumn("minute", explode_minutes(start, 24 * 60 + 1))
    counts = totals(
        _filter_time_range(per_second, start, now), ["op", "minute"], "events"
    )
    return spine.join(counts, ["op", "minute"], "left").fillna(0, "events")


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Return approximate p50, p95 and p99 latency and the exact count over target, per hour."""
    quantiles = (
        f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY})"
    )
    return (
        events.groupBy(floor_time("event_ts", 60).alias("hour"))
        .agg(
            F.expr("count(*) AS events"),
            F.expr(f"count_if(latency_ms > {TARGET_LATENCY_MS}) AS over_target"),
            F.expr(f"{quantiles} AS q"),
        )
        .selectExpr(
            "hour", "events", "over_target", "q[0] p50_ms", "q[1] p95_ms", "q[2] p99_ms"
        )
    )


def error_count(records: DataFrame) -> DataFrame:
    """Count the records that the consumer skips, fails on and accepts, per topic."""
    return (
        decode_envelope(records)
        .withColumn("status", processing_status())
        .dropDuplicates(RECORD_ID_COLUMNS)
        .groupBy("topic")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(status = 'skipped') AS skipped"),
            F.expr("count_if(status = 'error') AS errors"),
            F.expr("count_if(status = 'success') AS successes"),
            F.expr("max(received_at) FILTER (WHERE status = 'error') AS last_error_at"),
        )
    )


def delivery_audit(records: DataFrame) -> DataFrame:
    """Report the resume offset and missing, duplicate and stale records per topic partition.

    A record is stale (out of commit order) if a record with a lower offset has a higher LSN.
    """
    partition_columns = ["topic", "partition_no"]
    delivery_counts = (
        decode_envelope(records)
        .groupBy(*RECORD_ID_COLUMNS, F.expr("IF(has_lsn, lsn, NULL) AS lsn"))
        .agg(F.count("*").alias("deliveries"))
    )
    return (
        with_running_aggregate(
            delivery_counts,
            "max",
            "lsn",
            "lsn_so_far",
            ["offset_no"],
            partition_columns,
        )
        .groupBy(*partition_columns)
        .agg(
            F.expr("sum(deliveries) AS deliveries"),
            F.expr("count(*) AS records"),
            F.expr("min(offset_no) AS first_offset"),
            F.expr("max(offset_no) + 1 AS next_offset"),
            F.expr("max(offset_no) + 1 - min(offset_no) - count(*) AS missing_offsets"),
            F.expr("max(lsn) AS greatest_lsn"),
            F.expr("count_if(lsn < lsn_so_far) AS stale_records"),
        )
    )


def _aggregate_per_second(
    events: DataFrame, now: datetime | None
) -> tuple[DataFrame, datetime | None]:
    """Return totals by event time and operation, and ``now`` (default: the latest event time).

    Both are computed in a single pass over the events.
    """
    per_second = freeze(
        events.groupBy("event_ts", "op").agg(
            F.expr("count(*) AS events"), F.expr("sum(latency_ms) AS latency_ms")
        ),
        latest=F.max("event_ts"),
    )
    return per_second.rows, now or per_second.measures["latest"]


def _filter_time_range(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    filtered = df.filter(
        F.col("event_ts").between(timestamp_literal(start), timestamp_literal(end))
    )
    return filtered.withColumn("minute", floor_time("event_ts"))

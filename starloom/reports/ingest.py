"""Ingestion reports on the fact table for the real-time dashboard.

``active_lines`` holds the non-deleted fact rows, each counted once at the ``inserted_at`` of its
latest version. ``now`` is the reference time; None (e.g. for an empty table) gives an empty report.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import floor_time, timestamp_literal
from starloom.functions.measures import line_total
from starloom.operators.series import build_minute_spine, so_far, top_n
from starloom.storage.checkpoints import freeze
from starloom.warehouse.model import LINE_KEY, PRODUCT
from starloom.warehouse.star import StarSchema

RECENT_WINDOWS = {"1h": timedelta(hours=1), "5m": timedelta(minutes=5)}
LATEST_LINES_LIMIT = 20


def line_count(active_lines: DataFrame) -> DataFrame:
    """Return hourly and cumulative counts of active lines.

    The row for the latest hour holds the overall total and the last ingestion time.
    """
    hourly_counts = active_lines.groupBy(
        floor_time("inserted_at", 60).alias("hour")
    ).agg(F.count("*").alias("line_count"), F.max("inserted_at").alias("last_ingest"))
    running_total = so_far(F.sum("line_count"), "hour").alias("running_lines")
    return hourly_counts.select("hour", "line_count", running_total, "last_ingest")


def recent_ingest(active_lines: DataFrame, now: datetime | None) -> DataFrame:
    """Return per-minute and cumulative line counts for each window in ``RECENT_WINDOWS``.

    Each series includes the first minute of its window, even if that minute has no lines.
    """
    window_starts = {
        name: now and now - duration for name, duration in RECENT_WINDOWS.items()
    }
    labels = [
        F.when(F.col("inserted_at") >= timestamp_literal(start), name)
        for name, start in window_starts.items()
    ]
    lines = active_lines.select(
        F.explode(F.array_compact(F.array(*labels))).alias("span"),
        floor_time("inserted_at").alias("minute"),
        F.lit(1).alias("line"),
    )
    start_rows = (
        build_minute_spine(active_lines.sparkSession, start, 1).selectExpr(
            f"'{name}'", "minute", "0"
        )
        for name, start in window_starts.items()
    )
    return (
        reduce(DataFrame.union, start_rows, lines)
        .groupBy("span", "minute")
        .agg(F.sum("line").alias("line_count"))
        .withColumn("running_lines", so_far(F.sum("line_count"), "minute", "span"))
    )


def rows_per_minute(active_lines: DataFrame, now: datetime | None) -> DataFrame:
    """Count lines per minute over the last 24 hours, zero-filling empty completed minutes."""
    start = now and now - timedelta(days=1)
    lines = active_lines.filter(
        F.col("inserted_at") >= timestamp_literal(start)
    ).select(floor_time("inserted_at").alias("minute"), F.lit(1).alias("line"))
    zero_rows = build_minute_spine(
        active_lines.sparkSession, start, 24 * 60
    ).selectExpr("minute", "0")
    return (
        lines.union(zero_rows)
        .groupBy("minute")
        .agg(F.sum("line").alias("rows_ingested"))
    )


def latest_lines(
    active_lines: DataFrame,
    star: StarSchema,
    tiebreaker_col: str,
    count: int = LATEST_LINES_LIMIT,
) -> DataFrame:
    """Return the most recently written lines, newest first, with product names from ``star``.

    ``tiebreaker_col`` orders lines that have the same ``inserted_at``.
    """
    newest_first = map(F.desc, ("inserted_at", tiebreaker_col, *LINE_KEY))
    lines = freeze(
        top_n(active_lines, count, *newest_first).withColumn("line_total", line_total())
    )
    product_names = lines.matching(star.names(PRODUCT), [PRODUCT.key]).select(
        PRODUCT.key, "product_name"
    )
    enriched = lines.rows.join(product_names, PRODUCT.key, "left")
    output_columns = [
        "product_name",
        "quantity",
        "line_total",
        "ship_country",
        "inserted_at",
    ]
    return (
        enriched.select("position", *LINE_KEY, *output_columns)
        .orderBy("position")
        .limit(count)
    )

"""Publish change data capture (CDC) rows as messages."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import timestamp_literal, utc_now
from starloom.operators.numbering import with_running_aggregate
from starloom.sources.messages import encode
from starloom.sources.readers import Source
from starloom.sources.topics import Topics
from starloom.storage.checkpoints import freeze
from starloom.storage.cursor import INITIAL_LSN, LsnCursor
from starloom.streaming.runner import StreamRunner


def stream_cursor(runner: StreamRunner) -> LsnCursor:
    """Return the cursor for the highest published LSN, independent of the warehouse batch cursor."""
    return LsnCursor(runner.progress / "stream_cursor")


def start_publisher(
    changes_df: DataFrame, topics: Topics, runner: StreamRunner
) -> StreamingQuery:
    """Publish a CDC stream at least once: a restart may republish the last micro-batch."""
    cursor = stream_cursor(runner)
    return runner.start(
        "publisher", changes_df, lambda batch_df: _publish(batch_df, topics, cursor)
    )


def poll_and_publish(source: Source, topics: Topics, runner: StreamRunner) -> None:
    """Poll a non-streaming source, such as a database, and publish changes past the LSN cursor."""
    cursor = stream_cursor(runner)
    while True:
        pending_df = source.table("cdc_changes").filter(
            F.col("lsn") > (cursor.read() or INITIAL_LSN)
        )
        _publish(pending_df, topics, cursor)
        if runner.poll_seconds is None:
            return
        time.sleep(runner.poll_seconds)


def sequence_by_commit_order(df: DataFrame) -> DataFrame:
    """Deduplicate published changes and add ``key_seq``, a 1-based sequence per topic and key."""
    key_cols = ["topic", "msg_key"]
    order_cols = ["lsn", "sequence"]
    return with_running_aggregate(
        df.dropDuplicates([*key_cols, *order_cols]),
        "sum",
        "1",
        "key_seq",
        order_cols,
        key_cols,
    )


def _publish(changes_df: DataFrame, topics: Topics, cursor: LsnCursor) -> None:
    timestamped_df = changes_df.withColumn("published_at", timestamp_literal(utc_now()))
    messages = freeze(encode(timestamped_df, "published_at"), last_lsn=F.max("lsn"))
    if messages.count:
        topics.send(messages)
        cursor.advance(messages.measures["last_lsn"])

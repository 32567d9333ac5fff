"""End-to-end streaming pipeline from CDC rows through the topics to the warehouse."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import elapsed_ms, timestamp_literal, utc_now
from starloom.functions.positions import sequence
from starloom.sources.changes import COMMIT_ORDER
from starloom.sources.messages import TARGET_LATENCY_MS
from starloom.sources.topics import Topics
from starloom.storage.checkpoints import MaterializedFrame
from starloom.storage.files import Location
from starloom.storage.record_log import RECORD_METADATA_COLUMNS, RecordLog
from starloom.streaming.consumer import apply_messages, start_consumer, with_retries
from starloom.streaming.publisher import start_publisher
from starloom.streaming.runner import TOPIC_POLL_SECONDS, StreamRunner, await_streams
from starloom.warehouse.model import LINE_KEY
from starloom.warehouse.tables import Warehouse


def relay_backlog(
    change_rows: DataFrame,
    topics: Topics,
    warehouse: Warehouse,
    checkpoint_root: Location,
) -> None:
    """Publish and consume all currently available changes, then return."""
    runner = StreamRunner(checkpoint_root, poll_seconds=None)
    await_streams(start_publisher(change_rows, topics, runner))
    await_streams(start_consumer(topics.stream(), warehouse, runner))


@contextmanager
def live_relay(
    change_rows: DataFrame, topics: Topics, warehouse: Warehouse, runner: StreamRunner
) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
    """Run the publisher and consumer, recording when each change becomes visible.

    ``runner`` sets the publisher's trigger interval. The consumer uses a short interval to pick
    up messages as they arrive.
    """
    started_at = timestamp_literal(utc_now())
    consumer_runner = StreamRunner(runner.progress, TOPIC_POLL_SECONDS)

    def apply_and_log_arrivals(
        warehouse: Warehouse, messages: MaterializedFrame
    ) -> None:
        apply_messages(warehouse, messages)
        timestamps = {
            "started_at": started_at,
            "visible_at": timestamp_literal(utc_now()),
        }
        get_arrival_log(warehouse).add(
            messages.rows.filter("reason IS NULL").withColumns(timestamps)
        )

    with ExitStack() as cleanup:
        publisher = start_publisher(change_rows, topics, runner)
        cleanup.callback(publisher.stop)
        consumer = start_consumer(
            topics.stream(),
            warehouse,
            consumer_runner,
            with_retries(apply_and_log_arrivals),
        )
        cleanup.callback(consumer.stop)
        yield publisher, consumer


def measure_freshness(change_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the end-to-end latency of each change that a live relay applied to the warehouse.

    Latency is measured from the commit time, or from the relay's start for backlogged changes.
    """
    first_arrivals_df = (
        get_arrival_log(warehouse)
        .read()
        .groupBy("lsn", "sequence")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("started_at", "received_at", "visible_at")
            )
        )
    )
    latency_ms = elapsed_ms("available_at", "visible_at")
    return (
        change_rows.withColumn("sequence", sequence())
        .join(first_arrivals_df, ["lsn", "sequence"])
        .withColumn("available_at", F.greatest("commit_ts", "started_at"))
        .select(
            *COMMIT_ORDER,
            "source_table",
            *LINE_KEY,
            "available_at",
            F.col("received_at").alias("published_at"),
            "visible_at",
            latency_ms.cast("double").alias("latency_ms"),
            (latency_ms <= TARGET_LATENCY_MS).alias("within_target"),
        )
    )


def get_arrival_log(warehouse: Warehouse) -> RecordLog:
    """Return the log of when each message applied by a live relay became visible."""
    timestamp_cols = dict.fromkeys(["started_at", "visible_at"], "timestamp_ntz")
    columns = {
        **RECORD_METADATA_COLUMNS,
        "lsn": "string",
        "sequence": "string",
        **timestamp_cols,
    }
    return RecordLog(warehouse.root / "arrivals", columns, clock="received_at")

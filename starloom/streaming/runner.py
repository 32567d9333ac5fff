"""Lifecycle management for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.storage.files import Location

# Polling adds load to the source order system. Topics are cheap to poll, so poll them more often.
POLL_SECONDS = 2.5
TOPIC_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a shared checkpoint root and trigger interval.

    If ``poll_seconds`` is None, a query processes the available input and then terminates.
    """

    progress: Location
    poll_seconds: float | None = POLL_SECONDS

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch, with a separate checkpoint per ``name``.

        Spark commits a batch only after ``process_batch`` returns and replays uncommitted batches
        on restart, so ``process_batch`` must be idempotent.
        """
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.poll_seconds * 1000)} milliseconds"
            )
        return writer.start(checkpointLocation=(self.progress / name).path)


def catch_up(*queries: StreamingQuery) -> None:
    """Wait for each query in turn to process all available input. The queries keep running."""
    for query in queries:
        query.processAllAvailable()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()

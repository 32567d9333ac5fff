"""Durable logs of topic messages: processing status, write attempts, a mirror and a quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import elapsed_ms
from starloom.sources.messages import decode_envelope, order_events, processing_status
from starloom.storage.files import Location
from starloom.storage.load_log import MAX_MESSAGE_LENGTH
from starloom.storage.record_log import (
    RECORD_METADATA_COLUMNS,
    RECORD_ID_COLUMNS,
    RecordLog,
)
from starloom.streaming.runner import StreamRunner

_EVENT_COLUMNS = {
    **RECORD_METADATA_COLUMNS,
    "op": "string",
    "source_table": "string",
    "lsn": "string",
    "order_id": "bigint",
    "product_id": "bigint",
    "event_ts": "timestamp_ntz",
    "latency_ms": "double",
}


class AttemptLog(RecordLog):
    """A log of warehouse write attempts for each valid message, up to its first success."""

    def __init__(self, root: Location):
        string_columns = dict.fromkeys(
            ["source_table", "op", "lsn", "status", "error"], "string"
        )
        columns = {**RECORD_METADATA_COLUMNS, "attempt": "int", **string_columns}
        super().__init__(
            root / "attempts", columns, "received_at", [*RECORD_ID_COLUMNS, "attempt"]
        )

    def note(self, messages_df: DataFrame, error: Exception | None) -> None:
        """Log a write attempt for each message, as a failure if ``error`` is set."""
        error_message = (
            error and f"{type(error).__name__}: {error}"[:MAX_MESSAGE_LENGTH]
        )
        result_fields = {
            "attempt": 1,
            "status": "error" if error else "success",
            "error": error_message,
        }
        self.add(
            messages_df.withColumns(
                {name: F.lit(value) for name, value in result_fields.items()}
            )
        )

    def _entries(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        history_df = existing_df.groupBy(*RECORD_ID_COLUMNS).agg(
            F.max("attempt").alias("attempts"),
            F.expr("any(status = 'success') AS is_stored"),
        )
        pending_df = incoming_df.join(history_df, RECORD_ID_COLUMNS, "left").filter(
            "is_stored IS NOT TRUE"
        )
        return pending_df.withColumn("attempt", F.expr("coalesce(attempts, 0) + 1"))


def get_quarantine_log(root: Location) -> RecordLog:
    """Return the log of records rejected by the consumer, with their raw payload and reason."""
    columns = {**RECORD_METADATA_COLUMNS, "reason": "string", "payload": "string"}
    return RecordLog(root / "quarantine", columns, clock="received_at")


def event_log(root: Location) -> RecordLog:
    """Return the log of message validation status and latency, sharded by processing date."""
    columns = {**_EVENT_COLUMNS, "status": "string", "error": "string"}
    return RecordLog(root / "event_log", columns, clock="received_at")


def summarize_errors(root: Location) -> DataFrame:
    """Count invalid messages and failed writes by topic and error, with the latest error time."""
    entries_df = (
        event_log(root)
        .read()
        .unionByName(AttemptLog(root).read(), allowMissingColumns=True)
    )
    grouped_errors = entries_df.filter("status = 'error'").groupBy("topic", "error")
    return grouped_errors.agg(
        F.count("*").alias("errors"), F.max("received_at").alias("last_error_at")
    )


def event_mirror(root: Location) -> RecordLog:
    """Return the log of order events with their full JSON after-image, sharded by publish date."""
    return RecordLog(
        root / "event_mirror", {**_EVENT_COLUMNS, "after": "string"}, clock="event_ts"
    )


def start_event_log(
    records_df: DataFrame, root: Location, runner: StreamRunner
) -> StreamingQuery:
    """Start the ``event_log`` stream. Payloads that are not JSON objects are only quarantined."""
    entries_df = (
        decode_envelope(records_df)
        .filter("is_object")
        .withColumn("latency_ms", elapsed_ms("event_ts", "received_at").cast("double"))
        .withColumn("status", processing_status())
        .withColumn("error", F.expr("IF(status = 'error', reason, NULL)"))
    )
    return _start_log_stream("event_log", entries_df, event_log(root), runner)


def start_event_mirror(
    records_df: DataFrame, root: Location, runner: StreamRunner
) -> StreamingQuery:
    """Start the ``event_mirror`` stream.

    It has its own checkpoint, so it also captures events that a consumer misses.
    """
    events_df = order_events(records_df).withColumn(
        "after", F.get_json_object("payload", "$.after")
    )
    return _start_log_stream("event_mirror", events_df, event_mirror(root), runner)


def _start_log_stream(
    name: str, entries_df: DataFrame, log: RecordLog, runner: StreamRunner
) -> StreamingQuery:
    return runner.start(name, entries_df.select(*log.columns), log.add)

"""CDC topics backed by Kafka, or by Parquet folders when no cluster is available."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal, utc_now
from starloom.sources.messages import TOPICS
from starloom.sources.readers import read_file_stream
from starloom.sources.schemas import TABLE_SCHEMAS
from starloom.storage.checkpoints import MaterializedFrame
from starloom.storage.files import Location
from starloom.storage.journal import JournalEntry, Journal
from starloom.storage.parquet import to_ddl

RECORD_COLUMNS = TABLE_SCHEMAS["cdc_messages"]

_COMMIT_ORDER = ("lsn", "sequence")


class Topics(ABC):
    """Message transport with at-least-once delivery to any number of consumers."""

    @abstractmethod
    def send(self, messages: MaterializedFrame) -> None:
        """Publish encoded messages, preserving commit order per key."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream all topics from the earliest record, with the ``RECORD_COLUMNS`` schema."""


@dataclass(frozen=True)
class FolderTopics(Topics):
    """Topics stored as one Parquet folder each. Offsets increase per partition but may have gaps."""

    folder: Location
    partitions: int = 64
    files_per_batch: int | None = None

    def send(self, messages: MaterializedFrame) -> None:
        base_offset = Journal(self.folder / "_offsets").update(
            lambda entry: self._reserve_offsets(entry, messages.count)
        )
        partition_window = Window.partitionBy("topic", "partition_no").orderBy(
            *_COMMIT_ORDER
        )
        records = (
            messages.rows.withColumn(
                "partition_no", F.pmod(F.hash("msg_key"), self.partitions)
            )
            .withColumn(
                "offset_no",
                F.row_number().over(partition_window).cast("long") + (base_offset - 1),
            )
            .withColumn("received_at", timestamp_literal(utc_now()))
        )
        writer = records.select(*RECORD_COLUMNS).write
        writer.parquet(self.folder.path, "append", "topic", compression="zstd")

    def stream(self) -> DataFrame:
        if not self.folder.exists():
            self.folder.make_folder()
        return read_file_stream(self.folder, RECORD_COLUMNS, self.files_per_batch)

    def read(self) -> DataFrame:
        """Read all published records as a batch DataFrame."""
        self.folder.make_folder()
        return self.folder.spark.read.schema(to_ddl(RECORD_COLUMNS)).parquet(
            self.folder.path
        )

    def _reserve_offsets(self, entry: JournalEntry, count: int) -> int:
        base_offset = entry.state.get("next_offset", 0)
        Journal(self.folder / "_offsets").publish(
            entry, {"next_offset": base_offset + count}
        )
        return base_offset


@dataclass(frozen=True)
class KafkaTopics(Topics):
    """Topics backed by Kafka. Spark's Kafka connector must be on the classpath."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, messages: MaterializedFrame) -> None:
        to_kafka(messages.rows).write.save(format="kafka", **self._options())

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(
                format="kafka",
                subscribe=",".join(TOPICS.values()),
                startingOffsets="earliest",
                includeHeaders=True,
                **self._options(),
            )
        )

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert encoded messages to the Kafka sink schema.

    Kafka only preserves order per producer, so a single task sends all messages for a given key
    in the batch.
    """
    return (
        messages.repartition("topic", "msg_key")
        .sortWithinPartitions(*_COMMIT_ORDER)
        .selectExpr(
            "topic",
            "binary(msg_key) AS key",
            "binary(payload) AS value",
            "array(struct('sequence' AS key, binary(sequence) AS value)) AS headers",
        )
    )


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the ``RECORD_COLUMNS`` schema.

    ``received_at`` is the micro-batch start time, which Spark preserves on replay. Kafka's own
    timestamp is set by the producer and would hide a stalled consumer.
    """
    batch_time_utc = "TIMESTAMP_NTZ'1970-01-01' + unix_micros(current_timestamp()) * INTERVAL 1 MICROSECOND"
    return df.selectExpr(
        "offset AS offset_no",
        "partition AS partition_no",
        "string(key) AS msg_key",
        "string(value) AS payload",
        f"{batch_time_utc} AS received_at",
        "string(get(filter(headers, header -> header.key = 'sequence'), 0).value) AS sequence",
        "topic",
    )

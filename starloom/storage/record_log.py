"""Logs of broker records, partitioned by day and deduplicated across redeliveries."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.storage.files import Location
from starloom.storage.parquet import Columns
from starloom.storage.table import TableLayout, Snapshot, Table

RECORD_ID_COLUMNS = ["topic", "partition_no", "offset_no"]
RECORD_METADATA_COLUMNS = {
    "topic": "string",
    "partition_no": "int",
    "offset_no": "bigint",
    "received_at": "timestamp_ntz",
}


class RecordLog:
    """Records with ``RECORD_METADATA_COLUMNS``, sharded by the ``clock`` column as yyyymmdd."""

    def __init__(
        self,
        folder: Location,
        columns: Columns,
        clock: str,
        key: Sequence[str] = RECORD_ID_COLUMNS,
    ):
        self.columns = columns
        self._clock = clock
        shard_expr = f"year({clock}) * 10000 + month({clock}) * 100 + day({clock})"
        layout = TableLayout(
            {**columns, "version": "bigint"}, key, shard=shard_expr, order=["offset_no"]
        )
        self.table = Table(folder, layout)

    def read(
        self, since: datetime | None = None, days: Collection[date] = ()
    ) -> DataFrame:
        """Return records, optionally only those at or after ``since`` and on the given ``days``."""
        shards = set(map(_date_to_shard, days)) or range(
            _date_to_shard(since or date.min), _date_to_shard(date.max) + 1
        )
        df = self.table.snapshot().read(shards).drop("version")
        return (
            df.filter(F.col(self._clock) >= timestamp_literal(since)) if since else df
        )

    def add(self, records_df: DataFrame) -> int:
        """Append records not already in the log and return the number added.

        The log tracks a high-water mark per topic partition and checks for stored duplicates only
        when incoming offsets are at or below it. Records are shuffled once, by offset range, so
        each deduplication task covers only a few days.
        """
        records_df = (
            records_df.select(
                *self.columns, F.shiftright("offset_no", 14).alias("_run")
            )
            .repartition("topic", "partition_no", "_run")
            .dropDuplicates([*RECORD_ID_COLUMNS, "_run"])
        )

        def append_new_records(snapshot: Snapshot) -> int:
            part = snapshot.write(records_df, in_place=True)
            last_offsets = snapshot.notes.get("last_offsets", {})
            incoming_df = snapshot.log(parts=[part])
            by_partition = incoming_df.groupBy(
                F.concat_ws("/", "topic", "partition_no")
            )
            offset_ranges = by_partition.agg(
                F.min("offset_no"), F.max("offset_no")
            ).collect()
            overlaps = [
                (low, high)
                for name, low, high in offset_ranges
                if low <= last_offsets.get(name, low - 1)
            ]
            if overlaps:
                offset_filter = F.col("offset_no").between(
                    min(map(min, overlaps)), max(map(max, overlaps))
                )
                part = snapshot.write(
                    self._entries(incoming_df, snapshot.log().filter(offset_filter))
                )
            new_offsets = {
                name: max(high, last_offsets.get(name, high))
                for name, _, high in offset_ranges
            }
            return snapshot.append(part, last_offsets=last_offsets | new_offsets)

        added_count = self.table.update(append_new_records)
        self.table.tidy()
        return added_count

    def expire(self, cutoff_date: date) -> None:
        """Drop shards dated before ``cutoff_date`` from the table, without deleting their files."""
        expired_shards = range(_date_to_shard(cutoff_date))
        self.table.update(
            lambda snapshot: snapshot.commit(
                [part.without(expired_shards) for part in snapshot.parts]
            )
        )

    def _entries(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the rows to append for incoming records that may already be in the log."""
        return incoming_df.join(existing_df, RECORD_ID_COLUMNS, "left_anti")


def _date_to_shard(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day

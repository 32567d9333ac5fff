"""Hash bucketing for records that are too small and numerous to be individual Spark rows.

A corpus has about as many shingles as words, so one row per shingle would shuffle several times the
corpus size. Instead, each task packs all its records for a hash bucket into a single compressed
blob, and Spark groups the blobs by bucket.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import Runs
from starloom.llm.batches import BATCH_BYTES

PACKED_BUCKET_SCHEMA = "bucket int, records binary"


def estimate_bucket_count(spark: SparkSession, text_bytes: int) -> int:
    """Return a bucket count of at least one per shuffle partition and one per batch of text."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, math.ceil(text_bytes / BATCH_BYTES))


@dataclass(frozen=True)
class HashBuckets:
    """Partitions records of dtype ``layout`` into ``count`` buckets by the high bits of ``key``."""

    layout: np.dtype
    key: Callable[[np.ndarray], np.ndarray]
    count: int
    fan_out: int = 8192

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack a task's records into at most ``fan_out`` rows of ``PACKED_BUCKET_SCHEMA``."""
        return self._parcels(records, self._bucket(records) // self._sharing)

    def apply(
        self,
        packed_df: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to all records of each bucket and return the combined results.

        When ``count`` exceeds ``fan_out``, adjacent buckets share a blob to avoid blobs of only a
        record or two. An extra shuffle then merges blobs from many tasks and splits them by bucket.
        """

        def split_by_bucket(group: pa.Table) -> pa.Table:
            records = self._unpack(group)
            return pa.table(self._parcels(records, self._bucket(records)))

        def process_bucket(bucket: pa.Table) -> pa.Table:
            return pa.table(func(self._unpack(bucket)))

        if self._sharing > 1:
            salted_df = packed_df.withColumn(
                "pool", F.spark_partition_id() % self._sharing
            )
            packed_df = salted_df.groupBy("bucket", "pool").applyInArrow(
                split_by_bucket, PACKED_BUCKET_SCHEMA
            )
        # Hash partitioning would assign several buckets to some tasks and none to others.
        partitioned_df = packed_df.repartitionById(self.count, "bucket")
        return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)

    @property
    def _sharing(self) -> int:
        return math.ceil(self.count / self.fan_out)

    def _bucket(self, records: np.ndarray) -> np.ndarray:
        return ((self.key(records) >> 32) * self.count >> 32).astype(
            np.min_scalar_type(self.count)
        )

    def _parcels(self, records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        record_bytes = (
            records.take(order)
            .view(np.uint8)
            .reshape(len(records), self.layout.itemsize)
        )
        runs = Runs(buckets)
        compressor = zstandard.ZstdCompressor(level=1)
        # Transpose into byte planes so that bytes shared across records compress to almost nothing.
        blobs = [
            compressor.compress(record_bytes[start : start + size].T.tobytes())
            for start, size in zip(runs.starts, runs.sizes)
        ]
        bucket_ids = pa.array(buckets[runs.starts], pa.int32())
        return pa.record_batch(
            {"bucket": bucket_ids, "records": pa.array(blobs, pa.binary())}
        )

    def _unpack(self, packed_table: pa.Table) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = [
            np.frombuffer(decompress(blob), np.uint8).reshape(self.layout.itemsize, -1)
            for blob in packed_table["records"].to_pylist()
        ]
        return np.frombuffer(
            b"".join(part.T.tobytes() for part in byte_planes), self.layout
        )

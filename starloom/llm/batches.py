"""Helpers that limit Arrow batch sizes in Python tasks, regardless of text length."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(BATCH_BYTES))


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield evenly sized slices of about ``target_bytes`` each, without splitting any text."""
    if not len(texts):
        return
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    slice_ids = (
        (end_offsets - 1)
        * max(1, round(end_offsets[-1] / target_bytes))
        // end_offsets[-1]
    )
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop)


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    target_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of about ``target_bytes`` of ``text``, which can't be null."""
    configure_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], target_bytes):
                yield batch_fn(batch[row_slice])

    return df.mapInArrow(process_partition, schema)

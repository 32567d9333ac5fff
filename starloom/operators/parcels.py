"""Compressed columnar shuffle for large numbers of narrow rows.

Spark's row-based shuffle takes several times as many bytes as the same rows in Parquet. Here each
task serializes its rows into Parquet blobs per destination task, and Spark shuffles those instead.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = 500_000
# With more tasks than this, unsorted input yields blobs too small to justify the Parquet overhead.
MAX_TASKS = 8192

_BUFFER_BYTES = 48 << 20


def apply_by_task(
    dfs: Sequence[DataFrame],
    num_tasks: int,
    func: Callable[..., pa.Table],
    schema: StructType,
    combine: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Shuffle ``dfs`` by ``task`` and call ``func`` for each task with one Arrow table per input.

    The ``task`` column holds zero-based task ids, and each task's rows must fit in memory.
    ``combine`` is an optional map-side combiner that reduces rows before the shuffle. Both
    functions must be defined locally, because executors may not have this package installed.
    """
    input_schemas = [to_arrow_schema(df.drop("task").schema) for df in dfs]

    def deserialize_and_apply(group: pa.Table) -> pa.Table:
        def deserialize(side: int, input_schema: pa.Schema) -> pa.Table:
            blobs = group["rows"].filter(pc.equal(group["side"], side))
            tables = [
                pq.ParquetFile(blob.as_buffer()).read(use_threads=False)
                for blob in blobs
            ]
            return pa.concat_tables(tables or [input_schema.empty_table()])

        return func(
            *(
                deserialize(side, input_schema)
                for side, input_schema in enumerate(input_schemas)
            )
        )

    serialized_dfs = (
        _serialize_by_task(df, combine).withColumn("side", F.lit(side))
        for side, df in enumerate(dfs)
    )
    shuffled_df = reduce(DataFrame.union, serialized_dfs).repartitionById(
        num_tasks, "task"
    )
    return shuffled_df.groupBy("task").applyInArrow(
        deserialize_and_apply, schema.toNullable()
    )


def _serialize_by_task(
    rows: DataFrame, combine: Callable[[pa.Table], pa.Table] | None
) -> DataFrame:
    def serialize_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        table = (combine(table) if combine else table).combine_chunks().sort_by("task")
        task_ids, row_counts = table["task"].value_counts().flatten()
        table, blobs, offset = table.drop_columns("task"), [], 0
        # Ids differ only in their low bytes, so they compress best with byte stream split encoding.
        integer_cols = [
            field.name for field in table.schema if pa.types.is_integer(field.type)
        ]
        options = {
            "compression": "zstd",
            "use_byte_stream_split": integer_cols,
            "use_dictionary": table.drop_columns(integer_cols).column_names,
            "write_statistics": False,
        }
        for row_count in row_counts.to_pylist():
            sink = pa.BufferOutputStream()
            pq.write_table(table.slice(offset, row_count), sink, **options)
            blobs.append(sink.getvalue().to_pybytes())
            offset += row_count
        return pa.record_batch({"task": task_ids, "rows": pa.array(blobs, pa.binary())})

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BUFFER_BYTES:
                yield serialize_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield serialize_batches(buffer)

    return rows.withColumn("task", F.expr("int(task)")).mapInArrow(
        serialize_partition, "task int, rows binary"
    )

"""Read and write Parquet directories using explicit schemas instead of schema inference."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

Columns = Mapping[str, str]

WRITERS_PER_SHARD = 8
_ROWS_PER_FILE = 30_000
# One split of a compressed file can hold several times more rows than a task can sort in memory.
_ROWS_PER_SORT = 1_000_000
# Small row groups and pages let a filter on the leading sort column skip nearly all rows.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 2048,
}
# In-place writes do not hash-distribute rows across files, so a lookup reads fewer pages.
_LARGE_PAGE_OPTIONS = {
    **_DATA_SKIPPING_OPTIONS,
    "parquet.page.row.count.limit": 2048 * WRITERS_PER_SHARD,
}


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def conform_to_schema(
    df: DataFrame, columns: Columns, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the declared columns, filling missing ones with their SQL default or null."""
    exprs = {**(defaults or {}), **{name: name for name in df.columns}}
    return df.selectExpr(
        *(
            f"CAST({exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def read_folders(
    spark: SparkSession, columns: Columns, paths: Sequence[str]
) -> DataFrame:
    """Read all Parquet files under ``paths``, or return an empty DataFrame if given no paths."""
    if not paths:
        return conform_to_schema(spark.range(0).limit(0), columns)
    return spark.read.schema(to_ddl(columns)).parquet(*paths, recursiveFileLookup=True)


def is_clustered(df: DataFrame, shard_expr: str) -> bool:
    """Return whether writing ``df`` without a shuffle would avoid spills and many small files."""
    assignments_df = df.selectExpr(
        f"{shard_expr} AS shard", "spark_partition_id() AS task"
    )
    task_rows_expr = "sum(count) OVER (PARTITION BY task) AS held"
    counts_df = (
        assignments_df.groupBy("shard", "task").count().selectExpr("*", task_rows_expr)
    )
    few_files_expr = f"count(*) <= {WRITERS_PER_SHARD} * count(DISTINCT shard)"
    no_spill_expr = f"count_if(held > {_ROWS_PER_SORT}) = 0"
    return counts_df.selectExpr(
        f"({few_files_expr} OR avg(count) >= {_ROWS_PER_FILE}) AND {no_spill_expr}"
    ).first()[0]


def write_folder(
    df: DataFrame,
    path: str,
    shard_expr: str | None,
    sort_cols: Sequence[str],
    measures: Mapping[str, Column],
    in_place: bool = False,
    plain_encoded_cols: Sequence[str] = (),
) -> dict[str, Any]:
    """Write a new directory of files sorted by ``sort_cols`` and return the observed ``measures``.

    The output is partitioned by the SQL expression ``shard_expr``. Each shard is written by a few
    tasks to limit its file count; Spark splits oversized partitions across more tasks.

    With ``in_place``, rows are written without a shuffle. In that case, a ``df`` that has a
    ``shard`` column must already be sorted by that column and then by ``sort_cols``.
    Dictionary encoding is disabled for ``plain_encoded_cols``.
    """
    partition_cols = ["shard"] if shard_expr else []
    is_sorted = in_place and "shard" in df.columns
    if shard_expr and not is_sorted:
        salt_expr = f"pmod(hash({sort_cols[0]}), {WRITERS_PER_SHARD}) AS _lane"
        df = df.selectExpr("*", salt_expr, f"{shard_expr} AS shard")
        df = df if in_place else df.hint("rebalance", "shard", "_lane")
    if sort_cols and not is_sorted:
        df = df.drop("_lane").sortWithinPartitions(*partition_cols, *sort_cols)
    observation = Observation()
    observed_df = df.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in plain_encoded_cols
    }
    options = {
        **(_LARGE_PAGE_OPTIONS if in_place else _DATA_SKIPPING_OPTIONS),
        **encoding_options,
    }
    observed_df.write.options(**options).partitionBy(*partition_cols).parquet(
        path, compression="zstd"
    )
    return dict(observation.get)

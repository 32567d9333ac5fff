"""Exact distinct and duplicate counts that avoid shuffling one row per value."""

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators import parcels


def aggregate_with_distinct_count(
    rows: DataFrame,
    group_cols: Sequence[str],
    name: str,
    count_alias: str,
    **additive_aggs: Column,
) -> DataFrame:
    """Count the distinct integers in column ``name`` and compute ``additive_aggs`` per group.

    Ids are packed into 64-bit bitmaps, and each task shuffles one row per bitmap. Sparse ids still
    cost one row each, as in ``count_distinct``.
    """
    bitmaps = rows.groupBy(*group_cols, F.shiftright(name, 6)).agg(
        F.expr(f"bit_or(shiftleft(1L, int({name} & 63))) AS _bits"),
        *(agg.alias(alias) for alias, agg in additive_aggs.items()),
    )
    return bitmaps.groupBy(*group_cols).agg(
        F.expr(f"coalesce(sum(bit_count(_bits)), 0) AS {count_alias}"),
        *(F.sum(alias).alias(alias) for alias in additive_aggs),
    )


def find_invalid_keys(keys: DataFrame, row_count: int, nullable: bool) -> DataFrame:
    """Return duplicate keys and, unless ``nullable``, keys with nulls, each with its ``count``."""
    key_cols = keys.columns
    num_tasks = math.ceil(row_count / parcels.ROWS_PER_TASK)
    required_cols = [] if nullable else key_cols
    if not 1 < num_tasks <= parcels.MAX_TASKS:
        invalid_conditions = [
            "count > 1",
            *(f"{name} IS NULL" for name in required_cols),
        ]
        return keys.groupBy(*key_cols).count().filter(" OR ".join(invalid_conditions))

    def sum_counts(table: pa.Table) -> pa.Table:
        group_cols = table.drop_columns("count").column_names
        counts = table.group_by(group_cols, use_threads=False).aggregate(
            [("count", "sum")]
        )
        return counts.rename_columns({"count_sum": "count"})

    def select_invalid_keys(table: pa.Table) -> pa.Table:
        is_invalid = pc.field("count") > 1
        for name in required_cols:
            is_invalid |= pc.field(name).is_null()
        return sum_counts(table).filter(is_invalid)

    unit_counts = keys.selectExpr("*", "1L AS count")
    assigned_df = unit_counts.withColumn("task", F.pmod(F.hash(*key_cols), num_tasks))
    return parcels.apply_by_task(
        [assigned_df],
        num_tasks,
        select_invalid_keys,
        unit_counts.schema,
        combine=sum_counts,
    )

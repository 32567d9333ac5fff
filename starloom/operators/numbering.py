"""Row numbers and running aggregates over data of any size.

A regular window processes a whole group in one task. Here the rows are range-partitioned into
roughly equal partitions that are processed independently, and one summary row per partition carries
the result across partition boundaries. The partitions are checkpointed first, because their bounds
come from a sample and must not change when a failed task is retried.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.lookups import lookup
from starloom.storage.checkpoints import MaterializedFrame, freeze

_CARRY_EXPRESSIONS = {
    "sum": "coalesce(_local + _carry, _local, _carry)",
    "max": "greatest(_local, _carry)",
    "min": "least(_local, _carry)",
}


def with_running_aggregate(
    df: DataFrame,
    agg_func: str,
    value_expr: str,
    output_col: str,
    order: Sequence[str | Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the running 'sum', 'max' or 'min' of the SQL expression ``value_expr``.

    The aggregate includes the current row and resets for each group of ``group_cols``. ``order``
    should be unique within a group.
    """
    agg_expr = F.expr(f"{agg_func}({value_expr})")
    partitioned_df = freeze(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).rows
    local_keys = ["_slice", *group_cols]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each keeps at most one row.
    carry_df = (
        partitioned_df.groupBy(*local_keys)
        .agg(agg_expr.alias("_total"))
        .select(
            *local_keys,
            F.expr(f"{agg_func}(_total)").over(preceding_window).alias("_carry"),
        )
        .filter("_carry IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*local_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup(
            partitioned_df.withColumn("_local", agg_expr.over(running_window)),
            F.broadcast(carry_df),
            local_keys,
        )
        .withColumn(output_col, F.expr(_CARRY_EXPRESSIONS[agg_func]))
        .drop("_slice", "_local", "_carry")
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from 1, in the given unique ``order``.

    The rows are shuffled once: Spark's ids are consecutive within a partition, so each partition
    only needs an offset. The input is read twice, first to sample the partition bounds, so it
    should be materialized beforehand.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    partitioned_df = freeze(df.orderBy(*order).withColumns(position_cols)).rows
    partition_stats = (
        partitioned_df.groupBy("_slice").agg(F.count("*"), F.min("_id")).collect()
    )
    offsets, preceding_count = [], 0
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets.append(f"{partition_id}, {preceding_count + 1 - first_id}L")
        preceding_count += row_count
    offset_expr = f"CAST(map({', '.join(offsets)}) AS map<int, bigint>)[_slice]"
    return partitioned_df.selectExpr(
        *df.columns, f"_id + {offset_expr} AS {output_col}"
    )


def assign_surrogate_keys(
    materialized: MaterializedFrame, key: str, order: Sequence[str], after: int
) -> DataFrame:
    """Fill null ``key`` values with consecutive keys from ``after + 1``, in the given order."""
    numbered_df = with_row_numbers(
        materialized.rows, [F.expr(f"{key} IS NOT NULL"), *order], "_number"
    )
    return numbered_df.withColumn(
        key, F.expr(f"coalesce({key}, _number + {after})")
    ).drop("_number")

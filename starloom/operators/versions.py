"""Deduplicate a log of row versions to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``precedence`` for each key; nulls rank lowest.

    Spark plans this as a window group limit on both sides of the shuffle: each task emits one row
    per key, so a skewed key never sends all its versions to one task. Unlike ``max_by`` over a
    struct, it also lets Spark prune the columns that the caller does not use.
    """
    order_by = ", ".join(f"{name} DESC" for name in precedence)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by}) AS _rank"
    return df.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def get_latest_records_with_count(
    df: DataFrame, key_cols: Sequence[str], precedence: Sequence[str], count_alias: str
) -> DataFrame:
    """Like ``get_latest_records``, plus a row count per key, in one partial aggregation."""
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(
            F.max_by(values, F.struct(*precedence)).alias("_row"),
            F.count("*").alias(count_alias),
        )
        .select(*key_cols, "_row.*", count_alias)
    )

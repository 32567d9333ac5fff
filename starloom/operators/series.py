"""Report post-processing: gap filling, rankings, running totals and first appearances."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import explode_minutes


def build_minute_spine(
    spark: SparkSession, start: datetime | None, num_minutes: int
) -> DataFrame:
    """Return one row per ``minute``, for filling gaps in a time series."""
    return spark.range(1, numPartitions=1).select(
        explode_minutes(start, num_minutes).alias("minute")
    )


def top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows, ranked by ``position``. Each task emits only its local top N."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def so_far(aggregate: Column, period_col: str, *partition_by: str) -> Column:
    """Return a running aggregate through the current period. Expects one row per period."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return aggregate.over(window)


def over_all_rows(aggregate: Column) -> Column:
    """Aggregate over an unpartitioned window, for reports with one row per period or category."""
    return aggregate.over(Window.partitionBy())


def find_first_periods(
    df: DataFrame,
    period_col: str,
    columns: Collection[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct value of each column with its earliest period, in a single pass.

    Each period also gets a row in which ``columns`` are null. Only those rows hold the totals of
    ``sum_cols``.
    """
    group_cols = [*columns, "_period"]
    period_sums = [
        F.expr(f"IF(_period IS NULL, NULL, sum({name})) AS {name}") for name in sum_cols
    ]
    return (
        df.withColumn("_period", F.col(period_col))
        .groupingSets([[name] for name in group_cols], *group_cols)
        .agg(F.min(period_col).alias(period_col), *period_sums)
        .drop("_period")
    )


def count_first_appearances(
    df: DataFrame,
    period_col: str,
    count_aliases: Mapping[str, str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Count each column's distinct non-null values by the period in which they first appear.

    ``count_aliases`` maps each input column to the name of its count column. ``sum_cols`` are
    summed per period in the same pass.
    """
    counts = [F.count(name).alias(alias) for name, alias in count_aliases.items()]
    first_periods = find_first_periods(df, period_col, count_aliases, sum_cols)
    return first_periods.groupBy(period_col).agg(
        *counts, *(F.sum(name).alias(name) for name in sum_cols)
    )

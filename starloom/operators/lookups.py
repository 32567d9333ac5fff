"""Dimension joins that tolerate skewed join keys.

None of them forces a broadcast of the dimension by default. Spark broadcasts it if it is small and
otherwise shuffles both sides. Spark splits a skewed partition only if each side comes directly from
its own shuffle and no later step reuses that partitioning. Null-safe join keys guarantee both,
because nothing else is ever partitioned by them.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_IN_LIST_VALUES = 100
# Spark pushes longer IN lists to Parquet in a form that skips no pages between their min and max.
_VALUES_PER_LIST = 10
_MAX_BLOOM_FILTER_WORDS = 1 << 20


def lookup(df: DataFrame, dim_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join ``dim_df``, which must be unique on ``on``. Unmatched rows get nulls."""
    return _join(df, dim_df, on, "left")


def prunable_lookup(
    df: DataFrame, dim_df: DataFrame, key: str, broadcast: bool = False
) -> DataFrame:
    """Look up by a non-null key, letting Spark prune the join if no ``dim_df`` column is used.

    Spark can eliminate a left join whose right side is known to be unique. Rebalancing discards the
    partitioning left by the deduplication that proves this.
    """
    deduped_df = dim_df.dropDuplicates([key])
    return df.join(
        deduped_df.hint("broadcast" if broadcast else "rebalance"), key, "left"
    )


def lookup_as_of(
    df: DataFrame, versions: DataFrame, on: Sequence[str], date_col: str
) -> DataFrame:
    """Like ``lookup``, but match the version that was valid on the row's ``date_col``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null bound is
    open-ended. A null date matches the current version.
    """
    started = f"(valid_from IS NULL OR {date_col} IS NULL OR valid_from <= {date_col})"
    not_ended = f"(valid_to IS NULL OR {date_col} < valid_to)"
    return _join(df, versions, on, "left", started, not_ended).drop(
        "valid_from", "valid_to"
    )


def without(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys are not in ``other_df`` (null-safe anti join)."""
    return _join(df, other_df, on, "left_anti")


def semi_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys are in ``other_df`` (null-safe semi join)."""
    return _join(df, other_df, on, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches on ``key`` and non-matches.

    The Bloom filter is capped at about a million words regardless of the size of ``other_df``. A
    saturated filter only passes more false positives to the caller's exact join. The key must have
    the same type on both sides.
    """
    hash_expr = f"xxhash64({key})"
    word_index = f"pmod(shiftright({hash_expr}, 18), {_MAX_BLOOM_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {n}) & 63))" for n in (0, 6, 12)
    )
    bloom_filter = other_df.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    candidate_df, unmatched_df = (
        df.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("semi", "anti")
    )
    return candidate_df, unmatched_df


def anti_join_large(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti join on non-null keys when ``other_df`` may be too large to broadcast.

    Only rows that pass a Bloom filter on the first key column are shuffled.
    """
    candidate_df, unmatched_df = split_by_bloom_filter(df, other_df, on[0])
    return unmatched_df.unionByName(candidate_df.join(other_df, list(on), "left_anti"))


def build_pushdown_filters(
    df: DataFrame, col_names: Sequence[str], brief: bool = False
) -> list[Column]:
    """Build a Parquet pushdown predicate per column that matches all of its values in ``df``.

    Each predicate lists the smallest values and covers any others with an open-ended range. Ids
    increase over time, so this selects the few old ones exactly and the many recent ones as a
    range. A long IN list slows the scan of data that cannot be skipped, so set ``brief`` to use a
    shorter list when there are very many values.
    """
    max_values = _VALUES_PER_LIST if brief else _MAX_IN_LIST_VALUES
    smallest_dfs = (
        df.orderBy(name).limit(max_values).select(F.struct(name).alias(name))
        for name in col_names
    )
    smallest_rows = reduce(
        lambda acc, x: acc.unionByName(x, True), smallest_dfs
    ).collect()

    def build_predicate(name: str) -> Column:
        raw_values = [row[name][0] for row in smallest_rows if row[name] is not None]
        column = F.col(name)
        values = sorted(set(raw_values) - {None})
        predicates = [
            column.isin(*chunk) for chunk in batched(values, _VALUES_PER_LIST)
        ]
        if None in raw_values:
            predicates.append(column.isNull())
        if len(raw_values) == max_values:
            predicates.append(column > values[-1] if values else column.isNotNull())
        return reduce(operator.or_, predicates, F.lit(False))

    return [build_predicate(name) for name in col_names]


def _join(
    df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str,
    *extra_conditions: str,
) -> DataFrame:
    key_aliases = {name: f"_other_{name}" for name in on}
    key_conditions = [f"{name} <=> {alias}" for name, alias in key_aliases.items()]
    condition = F.expr(" AND ".join([*key_conditions, *extra_conditions]))
    joined_df = df.join(other_df.withColumnsRenamed(key_aliases), condition, how)
    return joined_df.drop(*key_aliases.values()) if how == "left" else joined_df

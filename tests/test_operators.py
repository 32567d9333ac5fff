"""Test numbering, hierarchy and lookup operators against brute-force results."""

import operator
from datetime import date
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.operators import hierarchy, numbering
from starloom.operators.lookups import (
    semi_join,
    build_pushdown_filters,
    lookup,
    lookup_as_of,
    without,
)
from starloom.storage.checkpoints import freeze
from tests.comparison import collect_sorted_rows


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so small test data stays in multiple partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_new_surrogate_keys_continue_without_gaps(spark, many_slices):
    ids = Random(1).sample(range(10_000), 500)
    existing_rows = [(natural_key, key) for key, natural_key in enumerate(ids[:40], 1)]
    df = spark.createDataFrame(
        existing_rows + [(n, None) for n in ids[40:]], "id bigint, key bigint"
    )
    keyed_df = numbering.assign_surrogate_keys(
        freeze(df.repartition(5)), "key", ["id"], after=40
    )
    new_rows = [
        (natural_key, key) for key, natural_key in enumerate(sorted(ids[40:]), 41)
    ]
    assert collect_sorted_rows(keyed_df) == sorted(existing_rows + new_rows)
    assert collect_sorted_rows(keyed_df, "spark_partition_id()")[-1] > (0,)
    assert (
        collect_sorted_rows(numbering.with_row_numbers(df.limit(0), ["id"], "number"))
        == []
    )


@pytest.mark.parametrize(
    "name, combine", [("sum", operator.add), ("max", max), ("min", min)]
)
def test_running_aggregates_accumulate_across_partitions(
    spark, many_slices, name, combine
):
    rng = Random(2)
    groups = ["hot"] * 6 + ["a", "z", None]
    rows = [(rng.choice(groups), n, rng.choice([None, n % 37, -n])) for n in range(400)]

    def combine_ignoring_nulls(acc, value):
        return value if acc is None else acc if value is None else combine(acc, value)

    expected = {}
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
    ):
        _, row_ids, values = zip(*group_rows)
        expected.update(zip(row_ids, accumulate(values, combine_ignoring_nulls)))
    df = spark.createDataFrame(rows, "grp string, n int, value int")
    result_df = numbering.with_running_aggregate(
        df, name, "value", "so_far", ["n"], ["grp"]
    )
    assert dict(collect_sorted_rows(result_df, "n", "so_far")) == expected


@pytest.fixture(scope="module")
def parents():
    """Map nodes to parents: a deep chain, cycles with descendants, a wide tree and a random graph."""
    rng = Random(4)
    return {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        100: 100,
        101: 100,
        **{110 + n: 110 + (n + 1) % 2 for n in range(2)},
        **{200 + n: 200 + (n + 1) % 37 for n in range(37)},
        **{n: n + 1 for n in range(180, 200)},
        **{300 + n: 300 + (n + 1) % 8 for n in range(8)},
        400: -1,
        **dict.fromkeys(range(401, 480), 400),
        **{n: rng.randrange(500, 565) for n in range(500, 560)},
    }


def get_ancestors(parents, node):
    """Return the node followed by its ancestors, stopping before any node repeats."""
    ancestors = [node]
    while parents[ancestors[-1]] in parents and parents[ancestors[-1]] not in ancestors:
        ancestors.append(parents[ancestors[-1]])
    return ancestors


def test_resolve_hierarchy_matches_brute_force_traversal(spark, parents):
    parents = {**parents, **{n: n - 1 for n in range(1000, 1300)}}

    def build_expected_row(node):
        ancestors = get_ancestors(parents, node)
        child_count = sum(parent == node != child for child, parent in parents.items())
        if parents[ancestors[-1]] not in parents:
            path = "/".join(map(str, reversed(ancestors)))
            return node, "rooted", ancestors[-1], len(ancestors) - 1, path, child_count
        status = "in_ring" if parents[ancestors[-1]] == node else "under_ring"
        return node, status, None, None, None, child_count

    resolved_df = hierarchy.resolve_hierarchy(
        spark.createDataFrame(parents.items(), "id bigint, parent bigint")
    )
    assert collect_sorted_rows(resolved_df.drop("parent")) == [
        build_expected_row(node) for node in sorted(parents)
    ]


@pytest.mark.parametrize(
    "only", [range(1000), range(200, 237)], ids=["forest", "one_ring"]
)
def test_roll_up_counts_each_descendant_once(spark, parents, only):
    parents = {node: parent for node, parent in parents.items() if node in only}
    nodes_df = spark.createDataFrame(parents.items(), "id bigint, parent bigint")
    subtrees = {
        node: [n for n in parents if node in get_ancestors(parents, n)]
        for node in sorted(parents)
    }
    assert collect_sorted_rows(
        hierarchy.roll_up(nodes_df.withColumn("value", F.col("id") * 2))
    ) == [
        (node, 2 * node, len(subtree), 2 * sum(subtree))
        for node, subtree in subtrees.items()
    ]


def test_joins_use_null_safe_equality(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", ""), (None, None)], "x string, y string"
    )
    lookup_df = spark.createDataFrame(
        [("a", None, 1), ("", "", 2)], "x string, y string, key int"
    )
    join_keys = ["x", "y"]
    assert collect_sorted_rows(lookup(df, lookup_df, join_keys), "key") == [
        (None,),
        (None,),
        (1,),
    ]
    assert collect_sorted_rows(semi_join(df, lookup_df, join_keys)) == [("a", None)]
    assert collect_sorted_rows(without(df, lookup_df, join_keys)) == [
        (None, None),
        ("a", ""),
    ]


def test_pushdown_filters_match_all_keys_and_limit_false_positives(spark):
    column_exprs = {
        "few": "id % 3 * 50",
        "many": "id * 2",
        "text": "nullif(string(id % 2), '0')",
    }
    df = spark.range(150).selectExpr(
        *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )
    target_df = spark.range(400).selectExpr(
        "id AS few", "id AS many", "nullif(string(id), '0') AS text"
    )
    for keys_df, expected_counts in (
        (df.filter("id < 6"), [3, 6, 2]),
        (df, [351, 301, 400]),
    ):
        filters = build_pushdown_filters(keys_df, list(column_exprs))
        assert [keys_df.filter(predicate).count() for predicate in filters] == [
            keys_df.count()
        ] * 3
        assert [
            target_df.filter(predicate).count() for predicate in filters
        ] == expected_counts


def test_as_of_lookup_includes_valid_from_and_excludes_valid_to(spark):
    days = [date(1999, 1, n) for n in (1, 2, 3, 4)]
    df = spark.createDataFrame([(1, day) for day in (None, *days)], "id int, day date")
    versions_df = spark.createDataFrame(
        [(1, "old", days[1], days[3]), (1, "new", days[3], None)],
        "id int, name string, valid_from date, valid_to date",
    )
    actual = collect_sorted_rows(
        lookup_as_of(df, versions_df, ["id"], "day"), "day", "name"
    )
    assert [name for _, name in actual] == ["new", None, "old", "old", "new"]

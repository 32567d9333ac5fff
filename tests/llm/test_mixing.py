"""Tests for source mixing against iterative reallocation, and for the quota-splitting tree."""

from collections import Counter, defaultdict
from itertools import cycle
from math import comb, sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.llm import mixing, queries
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    edge_case_rows,
    generate_words,
    with_conflicting_columns,
    split_words,
)

RECIPE = mixing.MixConfig(block_words=50, shard_words=4000)


def reference_targets(sizes):
    """Compute each source's weighted target, capping it at 3x its size and reallocating excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, cycle(queries.SOURCE_WEIGHTS))), {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {source: weights[source] for source in weights.keys() - newly_capped}


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["hot"] * 30 + ["B"] + ["a"] * 6 + ["é", "𝒳", "ﬁ", None] * 3
    generated_rows = [
        (n, " ".join(generate_words(rng, rng.randint(1, 30)))) for n in range(1200)
    ]
    short_edge_cases = [
        row for row in edge_case_rows() if len(split_words(row[1])) < 30
    ]
    empty_text_row = (-1, "", None, "void")
    return [
        (*row, None, rng.choice(sources)) for row in generated_rows + short_edge_cases
    ] + [empty_text_row]


def build_mix_plan(docs):
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, queries.SOURCE_WEIGHTS), RECIPE
    )


def test_mix_meets_targets_with_balanced_shards_regardless_of_partitioning(spark, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    plan = build_mix_plan(docs)
    source_sizes = Counter()
    sampled_sizes = Counter()
    shard_sizes = Counter()
    sampled_rows = plan.draw(docs).collect()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in sampled_rows:
        sampled_sizes[row.source] += len(split_words(row.text))
        shard_sizes[row.shard] += len(split_words(row.text))

    targets = reference_targets(source_sizes)
    assert dict(
        collect_sorted_rows(plan.sources.rows, "source", "target")
    ) == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= 15 for source, target in targets.items()
    )
    assert sampled_sizes["B"] == 3 * source_sizes["B"] and {
        row.epoch for row in sampled_rows
    } == {0, 1, 2}
    # Shards get the same number of blocks, but the word count per block varies randomly.
    stddev = sqrt(sum(len(split_words(row.text)) ** 2 for row in sampled_rows) / 5)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(5), shard_sizes.total() / 5), abs=3 * stddev
    )
    first_shard_sources = [row.source for row in sampled_rows if row.shard == 0]
    assert len(set(first_shard_sources[:20])) > 2

    repartitioned_df = docs.repartition(5)
    assert plan.shuffled(repartitioned_df).dtypes == docs.dtypes
    resampled_rows = collect_multiset(
        build_mix_plan(repartitioned_df).draw(repartitioned_df),
        "doc_id",
        "epoch",
        "shard",
    )
    assert resampled_rows == Counter(
        (row.doc_id, row.epoch, row.shard) for row in sampled_rows
    )


def test_excludes_source_with_zero_weight(spark):
    docs = create_documents_df(
        spark, [(n, "two words", None, "ab"[n % 2]) for n in range(20)]
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("absent", 9.0)], "source string, weight double"
    )
    sampled_df = mixing.plan_mix(
        mixing.compute_document_sizes(docs), weights_df
    ).shuffled(docs)
    assert collect_multiset(sampled_df, "doc_id") == Counter(
        {(n,): 2 for n in range(0, 20, 2)}
    )


def test_split_quotas_assigns_balanced_disjoint_ranges_to_shards(spark):
    quotas = {"a": 100_000, "b": 777, "c": 1, None: 50}
    total = sum(quotas.values())
    sources_df = spark.createDataFrame(
        [*quotas.items(), ("void", 0)], "source string, quota long"
    )
    blocks_per_shard = Counter()
    block_ids_by_source = defaultdict(list)
    for row in mixing.split_quotas(sources_df, total, 7, seed=1).collect():
        blocks_per_shard[row.shard] += row.blocks
        block_ids_by_source[row.source] += range(row.first, row.first + row.blocks)
    assert {
        source: sorted(block_ids) for source, block_ids in block_ids_by_source.items()
    } == {source: list(range(quota)) for source, quota in quotas.items()}
    assert len(blocks_per_shard) == 7 and set(blocks_per_shard.values()) <= {
        total // 7,
        total // 7 + 1,
    }


def test_samples_follow_hypergeometric_distribution(spark):
    population = 20
    successes = 13
    draws = 9
    trials = 40_000
    params = (F.lit(value).cast("long") for value in (population, successes, draws))
    counts_df = (
        spark.range(trials)
        .groupBy(mixing.sample_hypergeometric(*params, F.col("id")))
        .count()
    )
    frequencies = {k: count / trials for k, count in counts_df.collect()}
    combination_counts = {
        k: comb(successes, k) * comb(population - successes, draws - k)
        for k in range(2, 10)
    }
    assert frequencies == pytest.approx(
        {k: n / comb(population, draws) for k, n in combination_counts.items()},
        abs=0.008,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no_documents", "no_words"]
)
def test_empty_or_blank_input_yields_no_rows(spark, rows):
    assert (
        build_mix_plan(create_documents_df(spark, rows))
        .draw(create_documents_df(spark, rows))
        .collect()
        == []
    )


def test_query_reports_every_input_row(spark, rows, tmp_path):
    all_rows = rows + edge_case_rows()
    create_documents_df(spark, all_rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.source_mix(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (row[0], len(split_words(row[1]))) for row in all_rows
    )
    targets = reference_targets({row.source: row.source_size for row in report})
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken in range(0, 3 * row.size + 1, row.size or 1)
            for row in source_rows
        )

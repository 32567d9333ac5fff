"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from starloom.llm import jaccard_join, queries, queries_sql
from starloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_documents,
    link_documents,
    choose_required_matches,
)
from tests.llm.corpus import (
    assert_matches_sql,
    collect_multiset,
    create_documents_df,
    edge_case_rows,
    generate_words,
    with_conflicting_columns,
)


def brute_force_matches(rows, similarity):
    shingles = defaultdict(set)
    width = similarity.width
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] |= {tuple(words[start : start + width]) for start in starts}
    neighbors = {doc_id: set() for doc_id in shingles if doc_id is not None}
    for left, right in combinations(neighbors, 2):
        overlap = len(shingles[left] & shingles[right])
        union = len(shingles[left] | shingles[right])
        if overlap and 100 * overlap >= similarity.percent * union:
            neighbors[left].add(right)
            neighbors[right].add(left)
    roots = {}
    for root in sorted(neighbors):
        frontier = {root}
        while frontier := frontier - roots.keys():
            roots |= dict.fromkeys(frontier, root)
            frontier = set().union(*(neighbors[doc_id] for doc_id in frontier))
    results = {n: (n, len(shingles[n]), roots[n], len(neighbors[n])) for n in neighbors}
    return Counter(results.get(doc_id, (None,) * 4) for doc_id, _ in rows)


def make_near_duplicate_rows():
    """Build a near-threshold cluster, a chain of edits, exact duplicates and prefixes of a text."""
    rng = Random(5)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(
                ["x", "y", *generate_words(rng, 1)]
            )
        return words

    cluster_words, chain_words, prefix_words = (
        generate_words(rng, 103) for _ in range(3)
    )
    texts = [apply_random_edits(cluster_words, rng.randrange(4)) for _ in range(120)]
    for _ in range(12):
        texts.append(chain_words := apply_random_edits(chain_words, 1))
    texts += [
        prefix_words[:count] for count in (2, 3, 4, 5, 19, 20, 23, 24, 87, 88, 103)
    ]
    texts += [[word.upper() for word in prefix_words], ["É"], ["é"]]
    texts += [generate_words(rng, 30) for _ in range(20)]
    ids = rng.sample(range(-50, 2000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@pytest.mark.parametrize(
    "similarity, hot_shingles",
    [
        (SimilarityConfig(4, 85), 1000),
        (SimilarityConfig(5, 80, tile_shingles=6000), 20),
        (SimilarityConfig(1, 40), 0),
    ],
    ids=["one_tile", "many_tiles", "single_words"],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, similarity, hot_shingles
):
    monkeypatch.setattr(jaccard_join, "_MAX_HOT_SHINGLES", hot_shingles)
    rows = make_near_duplicate_rows() + edge_case_rows()
    linked_df = link_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), similarity
    )
    assert collect_multiset(linked_df, *linked_df.columns) == brute_force_matches(
        rows, similarity
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """A function that returns the total number of rows assigned to tiles so far."""
    forests_spy = Mock(wraps=jaccard_join._forests)
    monkeypatch.setattr(jaccard_join, "_forests", forests_spy)
    return lambda: sum(
        row.faces for call in forests_spy.mock_calls for row in call.args[1].collect()
    )


def extract_components(matches):
    return Counter(row[:3] for row in matches.elements())


def test_templated_documents_are_compared_once_whether_or_not_they_link(
    spark, tile_rows
):
    rng = Random(7)
    similar_template, dissimilar_template, hub_template = (
        generate_words(rng, 100) for _ in range(3)
    )
    texts = [hub_template]
    for template, n_fields in (
        (similar_template, 2),
        (dissimilar_template, 14),
        (hub_template, 14),
    ):
        for _ in range(50):
            texts.append(
                [*template, *(f"{len(texts)}-{field}" for field in range(n_fields))]
            )
    rows = list(enumerate(map(" ".join, texts)))
    similarity = SimilarityConfig(4, 85)
    linked_df = link_documents(create_documents_df(spark, rows), similarity)
    assert collect_multiset(linked_df, *linked_df.columns) == brute_force_matches(
        rows, similarity
    )
    assert collect_multiset(linked_df, "n_links") == {
        (49,): 50,
        (0,): 50,
        (1,): 50,
        (50,): 1,
    }
    assert tile_rows() == 2


def test_clustering_matches_brute_force(spark):
    rows = make_near_duplicate_rows() + edge_case_rows()
    similarity = SimilarityConfig(5, 85, tile_shingles=1500)
    clustered_df = cluster_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), similarity
    )
    assert collect_multiset(clustered_df, *clustered_df.columns) == extract_components(
        brute_force_matches(rows, similarity)
    )


def test_clustering_work_is_linear_in_cluster_size(spark, tile_rows):
    words = generate_words(Random(8), 200)
    cluster = [words[start : 200 - trim] for start in range(20) for trim in range(20)]
    rows = list(enumerate(map(" ".join, cluster)))
    similarity = SimilarityConfig(tile_shingles=9000)
    assert collect_multiset(
        cluster_documents(create_documents_df(spark, rows), similarity), "component_id"
    ) == {(0,): 400}
    assert tile_rows() < 4 * len(cluster)


def test_prefix_is_extended_only_while_next_shingle_is_rare():
    assert (
        choose_required_matches(np.array([2, 2, 900_000, 900_000]), size=100, prefix=2)
        == 1
    )
    assert (
        choose_required_matches(np.array([50, 50, 50, 50, 900_000]), size=100, prefix=2)
        == 3
    )


def test_keeps_one_document_per_component(spark):
    words = generate_words(Random(6), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-2])
    rows = [
        (3, text),
        (2, near_duplicate),
        (2, near_duplicate),
        (7, text),
        (4, "far"),
        (5, ""),
        (6, ""),
        (None, text),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        [(2,), (4,), (5,), (6,), (None,)]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_folder):
    result_df = queries.similar_documents(spark, sample_folder)
    assert_matches_sql(result_df, queries_sql.SIMILAR_DOCUMENTS, sample_folder)

"""Tests for exact deduplication against a group-by reference implementation."""

from collections import Counter, defaultdict
from hashlib import sha256
from unittest.mock import Mock

import pytest

from starloom.llm import exact_dedup, queries, queries_sql
from starloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_matches_sql,
    collect_multiset,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)

ROWS = [
    *edge_case_rows(),
    (1, "only"),
    (2, "Only"),
    (3, "only "),
    *[(None, "lost"), (4, "tie")] * 3,
]


def expected_rows():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


def test_marked_duplicates_match_reference(spark):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, ROWS))
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert collect_multiset(marked_df, *columns) == Counter(expected_rows())


def test_deduplication_preserves_input_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = Counter(
        (doc_id, "my kept") for doc_id, _, _, is_kept, _ in expected_rows() if is_kept
    )
    assert collect_multiset(deduped_df, "doc_id", "kept") == expected


@pytest.mark.parametrize(
    "filter_bytes, texts, repeated, suspects",
    [
        (1 << 20, 19_000, 1000, range(2000, 2010)),
        (1, 199_000, 1000, range(2000, 2300)),
        (1, 60_000, 40_000, range(90_000, 100_001)),
    ],
    ids=["roomy", "far_more_rows_than_cells", "full"],
)
def test_groups_only_candidates_and_stays_exact_with_saturated_filter(
    spark, monkeypatch, filter_bytes, texts, repeated, suspects
):
    grouped_spy = Mock(wraps=exact_dedup._grouped)
    monkeypatch.setattr(exact_dedup, "_grouped", grouped_spy)
    docs = spark.range(texts + repeated).selectExpr(
        "id AS doc_id", f"string(id % {texts}) AS text"
    )
    deduped_df = drop_exact_duplicates(docs, filter_bytes)
    assert collect_sorted_rows(deduped_df, "count(*)", "min(doc_id)") == [
        (texts, repeated)
    ]
    assert grouped_spy.call_args.args[0].count() in suspects


def test_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_folder):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_folder),
        queries_sql.EXACT_DUPLICATES,
        sample_folder,
    )

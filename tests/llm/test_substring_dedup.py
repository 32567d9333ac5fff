"""Test substring deduplication against a brute-force index of all word n-grams."""

from collections import Counter
from random import Random

import pytest

from starloom.llm import queries, queries_sql
from starloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    assert_matches_sql,
    create_documents_df,
    edge_case_rows,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows, window):
    """Yield each row's document ID, removed word positions and remaining words."""

    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(
            split_words(text) if doc_id is not None else []
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + window)
        }
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, tuple(sorted(removed_positions)), tuple(kept_words)


def make_duplicate_passage_rows(window):
    """Build rows with duplicates near the window size at every offset, plus one hot passage."""
    random, texts = Random(window), []
    for offset in range(window):
        passage = generate_words(random, window + offset % 3 - 1)
        texts += [
            generate_words(random, prefix_length) + passage + generate_words(random, 3)
            for prefix_length in (offset, 7)
        ]
    hot_passage = generate_words(random, 3 * window)
    for _ in range(90):
        excerpt = hot_passage[
            random.randrange(window) : -random.randrange(1, window + 2)
        ]
        texts.append(
            generate_words(random, random.randrange(9))
            + excerpt
            + generate_words(random, 2)
        )
    ids = random.sample(range(-50, 2000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@pytest.mark.parametrize("window", [50, 5])
def test_removed_words_match_brute_force(spark, window):
    rows = make_duplicate_passage_rows(window) + edge_case_rows()
    result = remove_duplicate_substrings(
        with_conflicting_columns(create_documents_df(spark, rows)), window
    ).collect()

    def get_removed_positions(row):
        return tuple(position for span in row.repeats for position in range(*span))

    actual = [
        (row.doc_id, get_removed_positions(row), tuple(split_words(row.kept_text)))
        for row in result
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, window))
    for row in result:
        assert (row.n_removed, row.cut) == (len(get_removed_positions(row)), "my cut")
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.repeats, row.repeats[1:])
        )
        assert row.repeats or row.kept_text == (row.text or "")


def test_kept_text_preserves_whitespace(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c"), (2, " Title\n\na  b\tc\nend.\n")]
    )
    (row,) = remove_duplicate_substrings(docs_df, 3).filter("doc_id = 2").collect()
    assert row.kept_text == " Title\n\nend.\n"


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_folder):
    result_df = queries.repeated_passages(spark, sample_folder)
    assert_matches_sql(result_df, queries_sql.REPEATED_PASSAGES, sample_folder)

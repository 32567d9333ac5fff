"""Test quality metrics against brute force, and the false rejection bound of calibrated cutoffs."""

from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.quality import (
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    compute_quality_metrics,
)
from starloom.llm.scratch import materialize_to_scratch
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    edge_case_rows,
    generate_words,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_brute_force(spark):
    random = Random(1)
    fragments = ["a", "b", "c#", "<é>", " ", " ", "\n", "\n", "\r\n"]
    texts = ["".join(random.choices(fragments, k=size)) for size in range(0, 400, 7)]
    texts += [" ".join(generate_words(random, count)) for count in (49, 50)] + [
        "a a a",
        "a a a a",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    metrics_df = compute_quality_metrics(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = Counter(
        (doc_id, "my words", *brute_force_counts(text)) for doc_id, text in rows
    )
    assert collect_multiset(metrics_df, "doc_id", "words", *COUNT_COLUMNS) == expected


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (1, 1), (0, 90), (3, 200), (10, 200), (40, 1500), (200, 200)]
    cases_df = spark.createDataFrame(cases, "k long, n long")
    probability = Fraction(1, 20)
    for k, n, actual in cases_df.withColumn(
        "p", binomial_cdf(F.col("k"), F.col("n"), 0.05)
    ).collect():
        expected = sum(
            comb(n, i) * probability**i * (1 - probability) ** (n - i)
            for i in range(k + 1)
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_calibration_selects_strictest_certifiable_cutoffs_per_stratum(spark):
    """Good texts in 'code' have many more symbols than in other strata; 'rare' has few labels."""
    random, rows, is_good_by_id = Random(2), [], {}
    for lang, count, max_symbols in (
        (None, 1500, 4),
        ("code", 900, 34),
        ("rare", 40, 4),
    ):
        for _ in range(count):
            is_good = is_good_by_id[len(rows)] = random.random() < 0.7
            symbol_count = (
                random.randint(0, max_symbols) if is_good else random.randint(20, 60)
            )
            words = [
                word + "#" * (position < symbol_count)
                for position, word in enumerate(generate_words(random, 60))
            ]
            rows.append((len(rows), " ".join(words), lang))
    labels = [
        (doc_id, int(is_good))
        for doc_id, is_good in is_good_by_id.items()
        if doc_id % 2
    ]
    metrics_df = materialize_to_scratch(
        compute_quality_metrics(create_documents_df(spark, rows))
    )
    labels_df = spark.createDataFrame(
        [*labels * 2, (0, None), (None, 1)], LABELS_SCHEMA
    )
    cutoffs_df = materialize_to_scratch(calibrate_cutoffs(metrics_df, labels_df))

    cutoff_levels = {
        row.stratum.lang: row.rung
        for row in cutoffs_df.filter("p_value <= 0.05 / 3").collect()
    }
    assert (
        cutoff_levels.keys() == {None, "code"}
        and cutoff_levels["code"] > cutoff_levels[None]
    )
    holdout_rows = (
        apply_cutoffs(metrics_df, cutoffs_df).filter("doc_id % 2 = 0").collect()
    )

    def rejection_rate(lang, is_good):
        kept_flags = [
            row.kept
            for row in holdout_rows
            if (row.lang, is_good_by_id[row.doc_id]) == (lang, is_good)
        ]
        return kept_flags.count(False) / len(kept_flags)

    assert max(rejection_rate(lang, True) for lang in cutoff_levels) <= 0.05
    assert rejection_rate(None, False) > 0.9 and rejection_rate("code", False) > 0.3
    assert rejection_rate("rare", False) == 0


@pytest.mark.parametrize(
    "rows",
    [[], [(1, " ".join(map(str, range(60)))), *edge_case_rows()]],
    ids=["empty", "odd"],
)
def test_only_base_rule_applies_without_labels(spark, rows):
    metrics_df = compute_quality_metrics(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    result_df = apply_cutoffs(
        metrics_df,
        calibrate_cutoffs(metrics_df, spark.createDataFrame([], LABELS_SCHEMA)),
    )
    assert collect_multiset(result_df, "doc_id", "kept") == Counter(
        (doc_id, doc_id == 1) for doc_id, _ in rows
    )


def test_query_computes_metrics_for_every_document(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents").collect()
    result_df = queries.document_quality(spark, sample_folder).withColumn(
        "both", F.expr("kept AND base_failed")
    )
    expected = Counter(
        (row.doc_id, *brute_force_counts(row.text), False) for row in docs
    )
    assert collect_multiset(result_df, "doc_id", *COUNT_COLUMNS, "both") == expected

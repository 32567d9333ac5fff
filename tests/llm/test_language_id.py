"""Tests for language identification using held-out accuracy. The languages are synthetic."""

from random import Random

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.language_id import (
    TrainingConfig,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

# The second language is written in two scripts, so a single centroid cannot represent it.
LANGUAGE_SYLLABLES = [
    ("aa", "ta ri mo ne lu"),
    ("bb", "sch ung keit ver"),
    ("bb", "ще на ро ви"),
]


def generate_documents(rng, count):
    for doc_id in range(count):
        lang, syllables = LANGUAGE_SYLLABLES[doc_id % len(LANGUAGE_SYLLABLES)]
        yield doc_id, " ".join(
            generate_words(rng, rng.choice([5, 40, 300]), syllables)
        ), lang


@pytest.fixture(scope="module")
def labelled(spark):
    ignored_rows = [(1, None, "aa"), (2, "123", "cc"), (3, "unlabelled", None)]
    return create_documents_df(
        spark, [*generate_documents(Random(1), 90), *ignored_rows]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(
        with_conflicting_columns(labelled), TrainingConfig(sample_size=40)
    )


def test_unseen_texts_are_classified_correctly_and_accepted(spark, model):
    predictions_df = identify_languages(
        create_documents_df(spark, generate_documents(Random(2), 60)), model
    )
    assert set(collect_sorted_rows(predictions_df, "lang_pred = lang", "rejected")) == {
        (True, False)
    }
    assert collect_sorted_rows(
        predictions_df.filter("length(text) > 1000"), "min(score) > 0.9"
    ) == [(True,)]
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("bb") > 1


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_language_model(
        labelled.repartition(2), TrainingConfig(sample_size=40)
    )
    assert (
        np.array_equal(refit_model.centroids, model.centroids)
        and refit_model.floors == model.floors
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    unknown_language_text = " ".join(generate_words(Random(3), 200, "αλ φα βη τα"))
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [(1, unknown_language_text), (2, "tari mone luta"), *edge_case_rows()],
        )
    )
    for row in identify_languages(docs, model).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in model.languages) == has_letter and 0 <= row.score <= 1
        assert has_letter or (row.lang_pred, row.score, row.rejected) == (
            "und",
            0,
            True,
        )
    identified_df = drop_unidentified(docs, model)
    assert identified_df.dtypes == docs.dtypes and collect_sorted_rows(
        identified_df.filter("doc_id < 9"), "doc_id"
    ) == [(2,)]


def test_prediction_uses_full_text(spark, model):
    rng = Random(4)
    text = " ".join(
        generate_words(rng, 300, "ta ri")
        + generate_words(rng, 20_000, LANGUAGE_SYLLABLES[1][1])
    )
    predictions_df = identify_languages(create_documents_df(spark, [(1, text)]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred") == [("bb",)]


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = fit_language_model(create_documents_df(spark, []))
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "word"), (2, "42")]), untrained_model
    )
    actual = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected")
    assert actual == [(1, "und", False), (2, "und", True)]
    assert (
        identify_languages(create_documents_df(spark, []), untrained_model).collect()
        == []
    )


def test_fit_raises_on_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(labelled, TrainingConfig(max_languages=1))


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents")
    predictions_df = queries.document_languages(spark, sample_folder)
    held_out_df = predictions_df.filter("held_out").join(docs, "doc_id")
    ((accuracy, rejection_rate),) = collect_sorted_rows(
        held_out_df, "avg(int(lang_pred = lang))", "avg(int(rejected))"
    )
    assert accuracy >= 0.95 and rejection_rate <= 0.1

"""Tests for each stage of the corpus pipeline."""

from collections import Counter
from random import Random

import corpus_pipeline
from starloom.llm.scratch import materialize_to_scratch
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

FOREIGN, EXACT_COPY, NEAR_COPY = 100, -1, 101


def test_each_stage_transforms_previous_stage_output(spark):
    random = Random(1)
    clean_rows = [
        (n, " ".join(generate_words(random, 120)), "aa", "abc"[n % 3])
        for n in range(60)
    ]
    injected_rows = [
        (FOREIGN, " ".join(generate_words(random, 120, "αλ φα βη τα")), None, "a"),
        (EXACT_COPY, *clean_rows[0][1:]),
        (NEAR_COPY, clean_rows[1][1] + " ta", "aa", "b"),
        clean_rows[2],
    ]
    docs_df = input_df = with_conflicting_columns(
        create_documents_df(spark, clean_rows + injected_rows + edge_case_rows())
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_to_scratch(stage(spark, docs_df, ""))
        ids_by_stage[name] = Counter(
            row.doc_id
            for row in docs_df.filter("doc_id < 1000").select("doc_id").collect()
        )

    assert ids_by_stage["language_id"] == Counter(
        [*range(60), 2, EXACT_COPY, NEAR_COPY]
    )
    assert ids_by_stage["exact_dedup"] == Counter([*range(60), NEAR_COPY])
    assert ids_by_stage["jaccard_join"] == Counter(range(60))
    assert (
        ids_by_stage["mixing"].keys() < set(range(60))
        and 1 < max(ids_by_stage["mixing"].values()) <= 3
    )
    assert ids_by_stage["byte_bpe"] == ids_by_stage["mixing"]
    assert docs_df.filter("NOT round_trips OR n_tokens <> size(token_ids)").isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

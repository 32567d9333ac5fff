"""Tests for packed shuffles, fingerprints and connected components."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.arrays import build_structured_array, hash_uint64
from starloom.llm.batches import slice_by_bytes
from starloom.llm.buckets import PACKED_BUCKET_SCHEMA, HashBuckets
from starloom.llm.components import connected_components
from starloom.llm.fingerprints import TokenizedTexts
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, split_words


@pytest.mark.parametrize("fan_out", [3, 100], ids=["pooled", "direct"])
def test_records_with_same_key_go_to_same_bucket(spark, fan_out):
    dtype = np.dtype([("key", "<i8"), ("value", "<i4")])
    buckets = HashBuckets(
        dtype, lambda records: hash_uint64(records["key"]), 10, fan_out
    )

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield buckets.pack(
                build_structured_array(dtype, key=ids % 50 - 7, value=ids)
            )

    def sum_by_key(records):
        keys, key_indices = np.unique(records["key"], return_inverse=True)
        return pa.record_batch(
            {"key": keys, "total": np.bincount(key_indices, records["value"])}
        )

    packed_df = spark.range(1000, numPartitions=5).mapInArrow(
        pack_batches, PACKED_BUCKET_SCHEMA
    )
    totals_df = buckets.apply(packed_df, sum_by_key, "key long, total double")
    assert packed_df.count() <= 5 * fan_out
    assert collect_sorted_rows(totals_df) == [
        (key - 7, sum(range(key, 1000, 50))) for key in range(50)
    ]


def test_fingerprints_are_equal_iff_ngrams_are_equal():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        " ".join(generate_words(Random(1), 400, "a b"))
    ] * 2
    tokenized = TokenizedTexts(pa.array(["left out", *texts])[1:])
    rows, starts = tokenized.windows(3)
    ngrams = [
        tuple(split_words(texts[row])[start : start + 3])
        for row, start in zip(rows, starts)
    ]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    for lane in (0, 1):
        fingerprints = tokenized.fingerprints(rows, starts, 3, lane).tolist()
        assert (
            len(set(ngrams))
            == len(set(fingerprints))
            == len(set(zip(ngrams, fingerprints)))
        )


def test_slices_cover_batch_and_stay_near_target_size():
    texts = pa.array(["x" * 9] * 50 + ["y" * 1000] + [""] * 300)
    chunks = [texts[row_slice] for row_slice in slice_by_bytes(texts, 100)]
    assert pa.concat_arrays(chunks) == texts and max(map(len, chunks)) <= 150
    assert list(slice_by_bytes(texts[:0], 100)) == []


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (-5, -5),
        (1, 0),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(roots_df) == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in range(101, 201)
    ]

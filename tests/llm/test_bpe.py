"""Tests for the BPE transducer against tiktoken, and streaming decoding against Python's codec."""

import tracemalloc
from collections import Counter
from hashlib import sha256
from random import Random
from struct import pack

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import bpe, queries
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
UTF8_EDGES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xff"
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def build_tiktoken_encoding(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.Transducer(ranks, max_moves=50), build_tiktoken_encoding(ranks)


@deterministic_settings
@given(st.text() | st.text(" \n\t'sdtaeé0-=.\x1c\x85\xa0"))
def test_token_ids_match_tiktoken_for_any_text(encoders, text):
    transducer, reference = encoders
    pieces = regex.findall(bpe.SPLIT_PATTERN, text)
    ids = [
        token_id for piece in pieces for token_id in transducer.encode(piece.encode())
    ]
    assert ids == reference.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_token_ids_match_tiktoken_for_any_vocabulary(seed):
    """Use randomly ordered ranks, including tokens that no merge can produce."""
    rng = Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    transducer = bpe.Transducer(ranks)
    reference = build_tiktoken_encoding(ranks, ".+")
    for size in range(1, 80):
        piece = "".join(rng.choices("abc", k=size))
        assert transducer.encode(piece.encode()) == reference.encode_ordinary(piece)


def test_state_count_does_not_grow_with_repetitive_input(ranks):
    transducer = bpe.Transducer(ranks)
    transducer.encode(b"ab" * 100)
    state_count = len(transducer._states)
    transducer.encode(b"ab" * 10_000)
    assert len(transducer._states) == state_count < 20


def test_memory_is_bounded_for_piece_with_many_distinct_states(ranks):
    piece = "".join(Random(0).choices("etaoinshr", k=60_000))
    transducer = bpe.Transducer(ranks)
    ids, peak = measure_peak_memory(lambda: transducer.encode(piece.encode()))
    assert ids == build_tiktoken_encoding(ranks).encode_ordinary(piece)
    assert peak < 150 * len(piece)


@pytest.mark.parametrize("rows, sentences", [(500, 100), (1, 50_000)])
def test_codec_peak_memory_is_close_to_output_size(ranks, rows, sentences):
    text = "The café's 12 tables aren't   taken yet.\n" * sentences
    texts = pa.array([text] * rows)
    codec = bpe._Codec(ranks, bpe.SPLIT_PATTERN)
    ids, encoding_peak = measure_peak_memory(lambda: codec.encode(texts))
    decoded, decoding_peak = measure_peak_memory(lambda: codec.decode(ids, 4096))
    assert (
        ids.to_pylist() == [build_tiktoken_encoding(ranks).encode_ordinary(text)] * rows
    )
    assert decoded == texts
    assert encoding_peak < 1.5 * ids.nbytes + 3 * len(text)
    assert decoding_peak < 1.5 * decoded.nbytes


@pytest.mark.parametrize("pattern", [r"\w+", r"(\w+)", r"(\w+)|\s"])
def test_long_and_short_texts_are_split_consistently(pattern):
    short_ids, long_ids = bpe._Codec(BYTE_RANKS, pattern).encode(
        pa.array(["ab c ", "ab c " * 10_000])
    )
    assert short_ids.as_py() == list(b"abc")
    assert long_ids.as_py() == list(b"abc") * 10_000


@deterministic_settings
@given(st.lists(st.lists(st.sampled_from(UTF8_EDGES))))
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = bpe.StreamDecoder({byte: token for token, byte in BYTE_RANKS.items()})
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_decoder_emits_character_on_its_last_byte():
    decoder = bpe.StreamDecoder({byte: token for token, byte in BYTE_RANKS.items()})
    assert [decoder.feed([byte]) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]


def test_edge_case_documents_round_trip(spark, ranks, encoders):
    rows = [*edge_case_rows(), (1, "<|endoftext|> isn't special")]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, rows)), ranks
    )
    result = bpe.decode(encoded_df, ranks, step=3).collect()
    assert len(result) == len(rows)
    expected = {
        text: encoders[1].encode_ordinary(text or "")
        for text in {text for _, text in rows}
    }
    for row in result:
        assert (row.token_ids, row.decoded) == (expected[row.text], row.text or "")
    assert bpe.encode(create_documents_df(spark, []), ranks).collect() == []


def test_invalid_ids_decode_to_replacement_characters(spark):
    df = spark.createDataFrame(
        [(None,), ([97, None, 999, 0xC3],)], "token_ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode(df, BYTE_RANKS), "decoded") == [
        ("",),
        ("a" + "�" * 3,),
    ]


def test_query_digests_match_tiktoken(spark, sample_folder, encoders):
    def expected_row(doc_id, text):
        ids = encoders[1].encode_ordinary(text)
        digests = [
            sha256(data).hexdigest()
            for data in (pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        return doc_id, len(ids), *digests

    docs = queries.read_table(spark, sample_folder, "documents").select(
        "doc_id", "text"
    )
    result_df = queries.token_round_trip(spark, sample_folder)
    assert collect_multiset(result_df, *result_df.columns) == Counter(
        expected_row(*row) for row in docs.collect()
    )

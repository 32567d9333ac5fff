"""Byte-level BPE encoding with a lazily determinised transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the
encoding of its own bytes. The merges therefore compile into a nondeterministic transducer that
traverses the vocabulary trie and may end a token wherever it is compatible with the previous one.
A state of the deterministic transducer is the set of active paths, each with its pending tokens.
A token is emitted once all paths agree on it, so the lookahead depends on the vocabulary and not on
the text. States are built on demand.

Token ids match the tiktoken library for the same ranks, without special tokens. Each input row,
including duplicates, produces one output row. Texts are processed in linear time without
truncation. Other columns pass through, null or not, unless they share an output column's name.
"""

import base64
import math
import os
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import configure_arrow_batch_size
from starloom.llm.text import valid_utf8_text

# Pre-tokenize into separately encoded pieces: contractions, words, numbers, punctuation, spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# UTF-8: the number of continuation bytes for each range of leading bytes, and the leading bytes
# that restrict the second byte's range to rule out overlong encodings and surrogates.
_UTF8_CONTINUATION_RANGE = range(0x80, 0xC0)
_UTF8_CONTINUATION_COUNTS = (
    (range(0xC2, 0xE0), 1),
    (range(0xE0, 0xF0), 2),
    (range(0xF0, 0xF5), 3),
)
_UTF8_SECOND_BYTE_RANGES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_IDS_PER_STEP = 4096
_PIECES_PER_STEP = 1 << 14
_MAX_CACHED_PIECES = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 64


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load ranks from a ``.tiktoken`` file (default: ``DEFAULT_RANKS_FILE`` in ``$TOKENIZER_DIR``)."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    lines = (line.split() for line in file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{file} lacks a token for some byte")
    return ranks


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column. Null or empty text yields an empty array."""
    get_codec = _broadcast_codec(docs.sparkSession, ranks, pattern)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return get_codec().encode(texts)

    return docs.withColumn("token_ids", encode_texts(valid_utf8_text()))


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], step: int = _IDS_PER_STEP
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, streaming ``step`` ids at a time.

    A null array yields an empty string. Null or unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    get_codec = _broadcast_codec(df.sparkSession, ranks, SPLIT_PATTERN)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists, step)

    return df.withColumn("decoded", decode_ids("token_ids"))


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode ``text`` in a single UDF, adding a ``tokens`` struct (ids, decoded)."""
    get_codec = _broadcast_codec(docs.sparkSession, ranks, pattern)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        decoded = get_codec().decode(ids, _IDS_PER_STEP)
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return docs.withColumn("tokens", encode_and_decode(valid_utf8_text()))


class Transducer:
    """Byte-by-byte BPE encoder that clears its cache once it exceeds ``max_moves`` entries.

    Each Python worker has its own instance, so the representation is compact. A state is keyed by
    its pending bytes and stores only their token ids. Its active paths are implicit: each ended its
    last token at a prefix of those bytes, which is also a state. A transition with no output just
    extends the key. Any other is stored as the number of bytes it consumes, followed by their ids.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_moves: int = 1 << 19):
        self._ranks = ranks
        self._tokens = dict(zip(ranks.values(), ranks))
        self._inner_nodes = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_moves = max_moves
        self._states: dict[bytes, tuple[int, ...]] = {}
        self._moves: dict[bytes, tuple[int, ...]] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for a piece. A piece in the vocabulary always maps to that token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids = []
        state = b""
        states = self._states
        transitions = self._moves
        for byte in piece:
            state += _SINGLE_BYTES[byte]
            if state not in states:
                transition = transitions.get(state) or self._add_move(state)
                state = state[transition[0] :]
                ids += transition[1:]
        ids += states[state]
        return ids

    def _forget(self) -> None:
        self._moves.clear()
        self._states.clear()
        self._states[b""] = ()

    def _add_move(self, buffer: bytes) -> tuple[int, ...]:
        """Build the transition for ``buffer``, a state's pending bytes plus the next byte.

        The transition emits the longest token prefix common to all active paths.
        """
        paths = {
            end: self._states[buffer[:end]]
            for end in range(len(buffer))
            if buffer[end:] in self._inner_nodes
        }
        paths[len(buffer)] = common_prefix = self._ended_walk(buffer)
        for pending_ids in paths.values():
            while pending_ids[: len(common_prefix)] != common_prefix:
                common_prefix = common_prefix[:-1]
        num_consumed = sum(len(self._tokens[rank]) for rank in common_prefix)

        if len(self._states) + len(self._moves) > self._max_moves:
            self._forget()
        for end, pending_ids in paths.items():
            self._states.setdefault(
                buffer[num_consumed:end], pending_ids[len(common_prefix) :]
            )
        transition = (num_consumed, *common_prefix)
        if common_prefix:
            self._moves[buffer] = transition
        return transition

    def _ended_walk(self, buffer: bytes) -> tuple[int, ...]:
        """Return the ids of the path that completes a token at the end of ``buffer``.

        There is exactly one such path, because a BPE encoding is unique.
        """
        for start in range(len(buffer)):
            if (rank := self._ranks.get(buffer[start:])) is not None:
                ids = (*self._states[buffer[:start]], rank)
                if self._is_encoding(ids[-2:]):
                    return ids
        raise ValueError(f"the ranks lack a token for the byte {buffer[-1]}")

    def _is_encoding(self, ids: tuple[int, ...]) -> bool:
        """Check whether BPE-merging the bytes of one or two tokens reproduces those tokens."""
        tokens = [self._tokens[rank] for rank in ids]
        get_rank = self._ranks.get
        parts = [_SINGLE_BYTES[byte] for byte in b"".join(tokens)]
        ranks = [get_rank(left + right, math.inf) for left, right in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < math.inf:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], math.inf)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], math.inf)
        return parts == tokens


class StreamDecoder:
    """Incremental token decoder that buffers incomplete UTF-8 sequences between calls."""

    def __init__(self, tokens: Mapping[int, bytes]):
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(n, _REPLACEMENT_CHAR_BYTES) for n in range(self._unknown + 1)]
        )
        self._held = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode the next token ids and return the characters they complete."""
        indices = np.minimum(np.asarray(ids, np.int64).view(np.uint64), self._unknown)
        *_, token_bytes = self._tokens.take(indices).buffers()
        data = self._held + token_bytes
        complete_length = len(data) - _count_incomplete_utf8_bytes(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if the stream ended mid-character."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")


def _count_incomplete_utf8_bytes(data: bytes) -> int:
    """Count the trailing bytes that form an incomplete UTF-8 sequence.

    UTF-8 is self-synchronising, so the state machine only needs the last three bytes.
    """
    consumed = 0
    remaining = 0
    allowed = _UTF8_CONTINUATION_RANGE
    for byte in data[-3:]:
        if remaining and byte in allowed:
            consumed = consumed + 1
            remaining = remaining - 1
            allowed = _UTF8_CONTINUATION_RANGE
        else:
            remaining = next(
                (
                    count
                    for leading, count in _UTF8_CONTINUATION_COUNTS
                    if byte in leading
                ),
                0,
            )
            consumed = 1
            allowed = _UTF8_SECOND_BYTE_RANGES.get(byte, _UTF8_CONTINUATION_RANGE)
    return consumed if remaining else 0


class _Codec(dict):
    """Batch encoder and decoder. The dict caches the packed token ids of recent short pieces.

    Rows are written one at a time to a buffer that is handed to Arrow without copying.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._pattern = regex.compile(pattern)
        self._transducer = Transducer(ranks)
        self._decoder = StreamDecoder(dict(zip(ranks.values(), ranks)))

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self._transducer.encode(piece.encode())).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed_ids
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        for text in texts:
            for pieces in self._pieces_of(text.as_py()):
                ids.frombytes(b"".join(map(self.__getitem__, pieces)))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def decode(self, id_lists: pa.ListArray, step: int) -> pa.Array:
        texts, offsets = bytearray(), array("i", [0])
        for ids in id_lists:
            token_ids = ids.values.fill_null(-1).to_numpy() if ids.is_valid else ()
            for start in range(0, len(token_ids), step):
                texts += self._decoder.feed(token_ids[start : start + step]).encode()
            texts += self._decoder.finish().encode()
            offsets.append(len(texts))
        return pa.StringArray.from_buffers(
            len(id_lists), pa.py_buffer(offsets), pa.py_buffer(texts)
        )

    def _pieces_of(self, text: str) -> Iterable[Sequence[str]]:
        """Split text into batches of pieces. One list would use many times the text's memory."""
        if len(text) <= _PIECES_PER_STEP:
            return [self._pattern.findall(text, concurrent=False)]
        # Like ``findall``, use the capture group if there is one, otherwise the whole match.
        group = self._pattern.groups
        matches = self._pattern.finditer(text, concurrent=False)
        return batched((match[group] or "" for match in matches), _PIECES_PER_STEP)


def _broadcast_codec(
    spark: SparkSession, ranks: Mapping[bytes, int], pattern: str
) -> Callable[[], _Codec]:
    """Broadcast the ranks and return a getter for a lazily created, per-worker codec.

    Workers cache broadcast values, so the transducer states are reused across tasks.
    """
    configure_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast({"ranks": dict(ranks)})

    def get_codec() -> _Codec:
        if "codec" not in broadcast.value:
            # In a reused worker, Arrow retains memory freed by earlier jobs that Python cannot use.
            pa.default_memory_pool().release_unused()
            broadcast.value["codec"] = _Codec(broadcast.value["ranks"], pattern)
        return broadcast.value["codec"]

    return get_codec

"""Cross-document substring deduplication using fixed-size blocks as anchors.

Each document is split into blocks of half the window size, so any duplicate window contains a full
block of the earlier document. These blocks are indexed, and every word n-gram of the same length
probes the index. A hit creates an anchor in both documents.

Extending hits pairwise would be quadratic in the number of documents that share a passage. Instead,
each anchor is extended independently to all windows that contain it. Windows are compared by
128-bit fingerprint, and matches are merged into maximal spans. Unanchored text is never compared.
"""

import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    Runs,
    distinct,
    build_structured_array,
    hash_uint64,
    sort_by,
)
from starloom.llm.batches import BATCH_BYTES, map_text_batches, slice_by_bytes
from starloom.llm.buckets import (
    PACKED_BUCKET_SCHEMA,
    HashBuckets,
    estimate_bucket_count,
)
from starloom.llm.fingerprints import TokenizedTexts
from starloom.llm.scratch import materialize_to_scratch
from starloom.llm.text import SPACE, WORD, valid_utf8_text, text_or_empty

# An entry records an n-gram in a document. ``indexed`` entries can be matched by later documents.
# ``settled`` entries are known matches, so they are partitioned by document instead of by key.
_ANCHOR_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("indexed", "?"), ("settled", "?")]
)
_WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("check", "<u8"), ("doc_id", "<i8"), ("settled", "?")]
)
_MATCH_DTYPE = np.dtype([("doc_id", "<i8"), ("key", "<u8")])

# A false positive only costs a comparison. With 48-bit keys, under 1% of probes collide at 100 TB.
_ANCHOR_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)
# Keys that occur more often than this in a batch are resolved locally to avoid bucket skew.
_HOT_KEY_THRESHOLD = 8
_SENTINEL_DOC_ID = np.iinfo(np.int64).max

_DEDUP_RESULT_SCHEMA = (
    "struct<repeats: array<struct<start: long, end: long>>, text: string>"
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_WORD_AND_SPACE = re.compile(f"{SPACE}*{WORD}{SPACE}*")


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Adds ``repeats`` (maximal duplicate spans as zero-based word offsets, end exclusive),
    ``n_removed`` and ``kept_text``. Words are removed with their trailing whitespace; the rest of
    the text is unchanged. Matching uses the original input and ignores repeats within a document.

    Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Null text is treated as empty, long texts are not truncated, and empty
    input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    block = (window + 1) // 2
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = estimate_bucket_count(docs.sparkSession, total_bytes)

    probe_buckets = HashBuckets(_ANCHOR_DTYPE, _partition_key, num_buckets)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    anchors = materialize_to_scratch(
        _find_matching_keys(
            texts_with_id,
            partial(_build_probes, block),
            probe_buckets,
            _find_anchor_hits,
        )
    )

    keyed_docs = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("doc"))
    text = valid_utf8_text("doc.text")
    anchored_texts = keyed_docs.join(anchors, "doc_id").select(
        "doc_id", text.alias("text"), "keys"
    )
    window_buckets = HashBuckets(_WINDOW_DTYPE, _partition_key, num_buckets)
    duplicate_keys = materialize_to_scratch(
        _find_matching_keys(
            anchored_texts,
            partial(_extend_anchors, block, window),
            window_buckets,
            _find_duplicate_windows,
        )
    )

    @F.arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return _remove_spans_from_batch(window, texts, keys)

    has_duplicates = F.col("keys").isNotNull()
    num_removed = F.expr(
        "aggregate(cut.repeats, 0L, (words, span) -> words + span.end - span.start)"
    )
    result = (
        F.col("doc")
        .withField("repeats", F.col("cut.repeats"))
        .withField("n_removed", num_removed)
        .withField("kept_text", F.coalesce("cut.text", text_or_empty("doc.text")))
    )
    return (
        keyed_docs.join(duplicate_keys, "doc_id", "left")
        .select(
            "doc",
            remove_spans_udf(F.when(has_duplicates, text).otherwise(""), "keys").alias(
                "cut"
            ),
        )
        .select(result.alias("doc"))
        .select("doc.*")
    )


def _find_matching_keys(
    texts: DataFrame,
    build_entries: Callable[[pa.RecordBatch], np.ndarray],
    buckets: HashBuckets,
    find_matches: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Shuffle entries by key and return the matching ``keys`` for each ``doc_id``."""
    doc_buckets = HashBuckets(
        _MATCH_DTYPE, lambda rows: hash_uint64(rows["doc_id"]), buckets.count
    )

    def match_bucket(entries: np.ndarray) -> pa.RecordBatch:
        matches = find_matches(entries)
        matches = build_structured_array(
            _MATCH_DTYPE, doc_id=matches["doc_id"], key=matches["key"]
        )
        return doc_buckets.pack(distinct(matches, "key", "doc_id"))

    # Hot key handling depends on batch contents, so sort to give retried tasks the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    entries = map_text_batches(
        sorted_texts,
        lambda batch: buckets.pack(build_entries(batch)),
        PACKED_BUCKET_SCHEMA,
    )
    packed_matches = buckets.apply(entries, match_bucket, PACKED_BUCKET_SCHEMA)
    return doc_buckets.apply(
        packed_matches, _group_keys_by_document, "doc_id long, keys array<long>"
    )


def _partition_key(entries: np.ndarray) -> np.ndarray:
    return np.where(entries["settled"], hash_uint64(entries["doc_id"]), entries["key"])


def _build_probes(block: int, batch: pa.RecordBatch) -> np.ndarray:
    """Build a probe for every n-gram of ``block`` words, marking block-aligned ones as indexed.

    Entries with a hot key are treated as hits. Each hot key is represented in the index by the
    first document that indexes it and the last document that contains it.
    """
    tokenized = TokenizedTexts(batch["text"])
    rows, positions = tokenized.windows(block)
    keys = tokenized.fingerprints(rows, positions, block) & _ANCHOR_MASK
    doc_ids = batch["doc_id"].to_numpy()[rows]
    entries = sort_by(
        build_structured_array(
            _ANCHOR_DTYPE, key=keys, doc_id=doc_ids, indexed=positions % block == 0
        ),
        "key",
    )
    runs = Runs(entries["key"])
    entries["settled"] = runs.spread(runs.sizes > _HOT_KEY_THRESHOLD)

    hot_entries = entries.compress(entries["settled"])
    min_indexed_id, max_id = _get_doc_id_bounds(hot_entries)
    doc_ids = hot_entries["doc_id"]
    first_indexed = distinct(
        hot_entries[hot_entries["indexed"] & (doc_ids == min_indexed_id)],
        "key",
        "doc_id",
    )
    representatives = np.concatenate(
        [first_indexed, distinct(hot_entries[doc_ids == max_id], "key", "doc_id")]
    )
    representatives["settled"] = False
    return np.concatenate([entries, representatives])


def _get_doc_id_bounds(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum indexed ``doc_id`` and maximum overall ``doc_id`` for each entry's key."""
    runs = Runs(entries["key"])
    doc_ids = entries["doc_id"]
    min_indexed_id = runs.reduce(
        np.minimum, np.where(entries["indexed"], doc_ids, _SENTINEL_DOC_ID)
    )
    return runs.spread(min_indexed_id), runs.spread(runs.reduce(np.maximum, doc_ids))


def _find_anchor_hits(entries: np.ndarray) -> np.ndarray:
    """Return probes that match an earlier document's block, along with the matched blocks."""
    entries = sort_by(entries, "key")
    min_indexed_id, max_id = _get_doc_id_bounds(entries)
    doc_ids = entries["doc_id"]
    return entries[
        entries["settled"]
        | (min_indexed_id < doc_ids)
        | (entries["indexed"] & (doc_ids < max_id))
    ]


def _extend_anchors(block: int, window: int, batch: pa.RecordBatch) -> np.ndarray:
    """Build an entry for every window that contains one of its document's anchors.

    For a hot key, only the first document's window is looked up; later ones are known duplicates.
    """
    tokenized = TokenizedTexts(batch["text"])
    rows, positions = tokenized.windows(block)
    keys = tokenized.fingerprints(rows, positions, block) & _ANCHOR_MASK
    anchor_prefix_sum = np.concatenate(
        [[0], np.cumsum(_is_in_row_list(batch["keys"], rows, keys))]
    )
    starts = np.flatnonzero(positions + window <= tokenized.counts[rows])
    starts = starts[
        anchor_prefix_sum[starts + window - block + 1] > anchor_prefix_sum[starts]
    ]
    rows, positions = rows[starts], positions[starts]

    key_hash, check_hash = (
        tokenized.fingerprints(rows, positions, window, lane) for lane in (0, 1)
    )
    entries = build_structured_array(
        _WINDOW_DTYPE,
        key=key_hash,
        check=check_hash,
        doc_id=batch["doc_id"].to_numpy()[rows],
    )
    entries, runs, is_duplicate = _compare_windows(entries)
    entries["settled"] = is_duplicate & runs.spread(runs.sizes > _HOT_KEY_THRESHOLD)
    return entries


def _compare_windows(entries: np.ndarray) -> tuple[np.ndarray, Runs, np.ndarray]:
    """Sort and group windows by fingerprint, flagging those that occur in an earlier document."""
    entries = sort_by(entries, "key", "check")
    runs = Runs(entries[["key", "check"]])
    doc_ids = entries["doc_id"]
    return entries, runs, doc_ids > runs.spread(runs.reduce(np.minimum, doc_ids))


def _find_duplicate_windows(entries: np.ndarray) -> np.ndarray:
    entries, _, is_duplicate = _compare_windows(entries)
    return entries[entries["settled"] | is_duplicate]


def _group_keys_by_document(matches: np.ndarray) -> pa.RecordBatch:
    matches = sort_by(matches, "doc_id")
    starts = Runs(matches["doc_id"]).starts
    offsets = pa.array(np.append(starts, len(matches)), pa.int32())
    keys = pa.ListArray.from_arrays(offsets, matches["key"].astype(np.int64))
    return pa.record_batch({"doc_id": matches["doc_id"][starts], "keys": keys})


def _is_in_row_list(
    key_lists: pa.ListArray, rows: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return whether each key is in its row's key list. ``rows`` must be sorted ascending."""
    mask = np.zeros(len(keys), bool)
    runs = Runs(rows)
    for start, size in zip(runs.starts, runs.sizes):
        sorted_keys = np.sort(key_lists[rows[start]].values.to_numpy().view(np.uint64))
        query_keys = keys[start : start + size]
        mask[start : start + size] = (
            sorted_keys.take(np.searchsorted(sorted_keys, query_keys), mode="clip")
            == query_keys
        )
    return mask


def _remove_spans_from_batch(
    window: int, texts: pa.Array, key_lists: pa.ListArray
) -> pa.Array:
    """Return each row's duplicate spans and remaining text. The text is null if unchanged."""
    results = [{"repeats": [], "text": None}] * len(texts)
    for batch_slice in slice_by_bytes(texts, BATCH_BYTES):
        tokenized = TokenizedTexts(texts[batch_slice])
        rows, positions = tokenized.windows(window)
        is_duplicate = _is_in_row_list(
            key_lists[batch_slice],
            rows,
            tokenized.fingerprints(rows, positions, window),
        )
        rows = rows[is_duplicate] + batch_slice.start
        positions = positions[is_duplicate]
        runs = Runs(rows)
        for start, size in zip(runs.starts, runs.sizes):
            row = rows[start]
            results[row] = _remove_spans(
                texts[row].as_py(), positions[start : start + size], window
            )
    return pa.array(
        results, pa.struct({"repeats": pa.list_(_SPAN_TYPE), "text": pa.string()})
    )


def _remove_spans(text: str, positions: np.ndarray, window: int) -> dict:
    gaps = np.flatnonzero(np.diff(positions) > window)
    starts = positions[np.append(0, gaps + 1)]
    ends = positions[np.append(gaps, -1)] + window
    spans = [
        {"start": start, "end": end}
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    tokens = _WORD_AND_SPACE.findall(text)
    for span in reversed(spans):
        del tokens[span["start"] : span["end"]]
    return {"repeats": spans, "text": "".join(tokens)}

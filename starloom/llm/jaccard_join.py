"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Shingles are ordered by ascending document frequency. If two sets are similar, their first ``k``
common shingles lie within the first ``size - overlap + k`` of each, where ``overlap`` is the
minimum the threshold requires. Each document picks its own ``k`` by estimated cost: a longer prefix
has more postings to scan, but only candidates that share ``k`` of its shingles are verified (Wang,
Li and Feng, 2012).

1. Compute document frequencies. Shingles unique to one document are reduced to a count.
2. Deduplicate equivalent sets: those of equal size that differ only in unique shingles, such as
   exact copies or a template filled with serial numbers. They overlap any other set equally.
3. Block on each prefix shingle, using the smallest id of a document containing it as the blocking
   key (``home``). A pair is verified only in the block of its rarest common shingle. Large blocks
   are hash-partitioned into sides, and each pair of sides forms a tile.
4. Each tile returns link counts and a spanning forest instead of pairs. The forests are merged
   into connected components.

Shingles are compared by 64-bit fingerprints. Counting every link in a near-duplicate cluster takes
a number of tiles quadratic in its deduplicated sets. Finding only the components needs just the
tiles between sets that are not yet connected, which grow linearly with the cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    Runs,
    distinct,
    concat_ranges,
    build_structured_array,
    hash_uint64,
    sort_by,
)
from starloom.llm.batches import map_text_batches
from starloom.llm.buckets import (
    PACKED_BUCKET_SCHEMA,
    HashBuckets,
    estimate_bucket_count,
)
from starloom.llm.components import connected_components
from starloom.llm.fingerprints import TokenizedTexts
from starloom.llm.scratch import materialize_to_scratch
from starloom.llm.text import text_or_empty
from starloom.operators.lookups import semi_join, lookup, without
from starloom.storage.checkpoints import freeze

_POSTING_DTYPE = np.dtype([("shingle", "<u8"), ("doc_id", "<i8")])
# ``shingles`` is 1, except in the summary record that counts a document's unique shingles.
_COUNTED_POSTING_DTYPE = np.dtype(
    [
        *_POSTING_DTYPE.descr,
        ("frequency", "<i8"),
        ("first_doc", "<i8"),
        ("shingles", "<i4"),
    ]
)
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, twins_link boolean, "
    "shared array<long>, homes array<long>, matches int"
)

# A shingle is hot if it occurs in more than this many documents of one batch. To avoid skew, the
# most frequent hot shingles are pre-counted and salted. The rest are counted in their hash bucket.
_HOT_SHINGLE_THRESHOLD = 8
_MAX_HOT_SHINGLES = 1 << 18
_MAX_PREFIX_MATCHES = 8
# Fixed per-document overhead in a tile, measured in shingles.
_DOCUMENT_COST = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link if their ``width``-word shingles reach ``percent`` Jaccard similarity.

    ``tile_shingles`` bounds the shingles on each side of a tile and does not affect the result.
    """

    width: int = 5
    percent: int = 80
    tile_shingles: int = 1 << 18

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size needs to meet the threshold."""
        return -(-sizes * self.percent // 100)

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the threshold, given its overlap and set sizes."""
        return 100 * overlaps >= self.percent * (sizes + other_sizes - overlaps)


# Maps the sets and their side assignments to linked ``node`` rows with a ``root`` and link count.
_SearchStrategy = Callable[[DataFrame, DataFrame, SimilarityConfig], DataFrame]


def link_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Only ASCII letters are lower-cased. A text shorter than the shingle width is a single shingle;
    a text without words has no shingles or links. ``component_id`` is the smallest id in the
    connected component. Rows with the same id form one document with the union of their shingles.
    Rows with a null id are excluded from matching and get null results. Null text is treated as
    empty, long text is not truncated, and the threshold is inclusive. Other columns are ignored,
    and empty input produces empty output.
    """
    return _run_similarity_join(docs, similarity, _search_all_tiles)


def cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``link_documents`` output without ``n_links``; much cheaper for very large clusters."""
    return _run_similarity_join(docs, similarity, _search_until_connected).drop(
        "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each component's lowest-id document, deduplicated by text, and all null-id rows."""
    duplicate_ids = freeze(
        cluster_documents(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(doc_id = component_id) AS stays"), F.count("*").alias("rows"))
        .filter("NOT stays OR rows > 1"),
        repeated=F.count_if("stays"),
    )
    rows = docs.select("doc_id", F.struct("*").alias("doc"))
    result = without(rows, duplicate_ids.join_side(duplicate_ids.rows), ["doc_id"])
    if duplicate_ids.measures["repeated"]:
        repeated = semi_join(
            rows,
            duplicate_ids.join_side(duplicate_ids.rows.filter("stays")),
            ["doc_id"],
        )
        deduplicated = repeated.withColumn(
            "text", text_or_empty("doc.text")
        ).dropDuplicates(["doc_id", "text"])
        result = result.union(deduplicated.drop("text"))
    return result.select("doc.*")


def choose_required_matches(frequencies: np.ndarray, size: int, prefix: int) -> int:
    """Choose the cheapest number of prefix matches to require, given ascending frequencies.

    The cost is the number of postings scanned plus one pass over the set per candidate. Each
    candidate takes one posting per required match, which bounds the number of candidates.
    """
    posting_counts = np.cumsum(frequencies[: prefix + _MAX_PREFIX_MATCHES - 1] - 1)[
        prefix - 1 :
    ]
    matches = np.arange(1, len(posting_counts) + 1)
    return int(matches[np.argmin(posting_counts + posting_counts / matches * size)])


def _run_similarity_join(
    docs: DataFrame, similarity: SimilarityConfig, search: _SearchStrategy
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    profiles = materialize_to_scratch(
        _build_profiles(texts.filter("doc_id IS NOT NULL"), similarity)
    )
    linkable = profiles.filter("digest IS NOT NULL")
    links_by_digest = _link_distinct_sets(linkable, similarity, search)
    linked = lookup(linkable.select("doc_id", "digest"), links_by_digest, ["digest"])
    default_count = F.when(F.col("doc_id").isNotNull(), F.lit(0).cast("long"))
    return (
        docs.select("doc_id")
        .join(profiles.select("doc_id", "n_shingles"), "doc_id", "left")
        .join(linked, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("n_shingles", default_count).alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", default_count).alias("n_links"),
        )
    )


def _build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's set size, plus the join metadata for documents that can link."""
    spark = texts.sparkSession
    n_buckets = estimate_bucket_count(
        spark, texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    build_postings = partial(_build_postings, similarity.width)
    hot_shingles = spark.sparkContext.broadcast(
        _find_hot_shingles(texts, similarity.width)
    )

    def salt_hot_keys(rows: np.ndarray) -> np.ndarray:
        return np.where(
            _lookup_hot_indices(hot_shingles.value, rows) < 0,
            rows["shingle"],
            hash_uint64(rows["doc_id"]),
        )

    def count_and_bucket_by_doc(rows: np.ndarray) -> pa.RecordBatch:
        return doc_buckets.pack(_count_postings(hot_shingles.value, rows))

    shingle_buckets = HashBuckets(_POSTING_DTYPE, salt_hot_keys, n_buckets)
    doc_buckets = HashBuckets(
        _COUNTED_POSTING_DTYPE, lambda rows: hash_uint64(rows["doc_id"]), n_buckets
    )
    postings = map_text_batches(
        texts,
        lambda batch: shingle_buckets.pack(build_postings(batch)),
        PACKED_BUCKET_SCHEMA,
    )
    counted = shingle_buckets.apply(
        postings, count_and_bucket_by_doc, PACKED_BUCKET_SCHEMA
    )
    return doc_buckets.apply(
        counted, partial(_build_profile_batch, similarity), _PROFILE_SCHEMA
    )


def _build_postings(width: int, batch: pa.RecordBatch) -> np.ndarray:
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    widths = np.clip(words.counts, 1, width)
    rows, offsets = words.places(words.counts - widths + 1)
    shingles = words.fingerprints(rows, offsets, widths[rows])
    ids = batch["doc_id"].to_numpy()[rows]
    return distinct(
        build_structured_array(_POSTING_DTYPE, shingle=shingles, doc_id=ids),
        "shingle",
        "doc_id",
    )


def _find_hot_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Return the most frequent shingles, sorted by fingerprint.

    Frequencies exclude batches in which the shingle is not hot. Undercounting only affects the
    global shingle order, and any order produces the same links.
    """

    def count_hot_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        postings = _build_postings(width, batch)
        runs = Runs(postings["shingle"])
        is_hot = runs.sizes > _HOT_SHINGLE_THRESHOLD
        first_postings = postings[runs.starts[is_hot]]
        columns = [
            first_postings["shingle"].astype(np.int64),
            runs.sizes[is_hot],
            first_postings["doc_id"].copy(),
        ]
        return pa.record_batch(columns, names=["shingle", "frequency", "first_doc"])

    top_shingles = (
        map_text_batches(
            texts, count_hot_shingles, "shingle long, frequency long, first_doc long"
        )
        .groupBy("shingle")
        .agg(
            F.sum("frequency").alias("frequency"), F.min("first_doc").alias("first_doc")
        )
        .orderBy(F.desc("frequency"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    fields = {name: top_shingles[name].to_numpy() for name in top_shingles.schema.names}
    return sort_by(build_structured_array(_COUNTED_POSTING_DTYPE, **fields), "shingle")


def _lookup_hot_indices(hot_shingles: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Return the index of each posting's shingle in ``hot_shingles``, or -1 if absent."""
    indices = pc.index_in(
        postings["shingle"].copy(), value_set=pa.array(hot_shingles["shingle"].copy())
    )
    return indices.fill_null(-1).to_numpy()


def _count_postings(hot_shingles: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Return a bucket's shared postings with frequencies, and unique shingle counts per document."""
    postings = distinct(postings, "shingle", "doc_id")
    runs = Runs(postings["shingle"])
    frequency = runs.spread(runs.sizes)
    first_doc = runs.spread(postings["doc_id"][runs.starts])
    hot_indices = _lookup_hot_indices(hot_shingles, postings)
    is_hot = hot_indices >= 0
    frequency[is_hot] = hot_shingles["frequency"][hot_indices[is_hot]]
    first_doc[is_hot] = hot_shingles["first_doc"][hot_indices[is_hot]]

    is_shared = frequency > 1
    doc_ids, unique_counts = np.unique(
        postings["doc_id"][~is_shared], return_counts=True
    )
    shared_postings = build_structured_array(
        _COUNTED_POSTING_DTYPE,
        shingle=postings["shingle"][is_shared],
        doc_id=postings["doc_id"][is_shared],
        frequency=frequency[is_shared],
        first_doc=first_doc[is_shared],
        shingles=1,
    )
    unique_summaries = build_structured_array(
        _COUNTED_POSTING_DTYPE, doc_id=doc_ids, frequency=1, shingles=unique_counts
    )
    return np.concatenate([shared_postings, unique_summaries])


def _build_profile_batch(
    similarity: SimilarityConfig, counted: np.ndarray
) -> pa.RecordBatch:
    """Build one profile per document from a bucket of counted postings.

    Unique shingles are the rarest, so they fill the start of a prefix. ``shared`` lists the rest by
    ascending frequency, and ``homes`` holds the blocking keys of those in the base prefix. Requiring
    ``matches`` common shingles extends the base prefix by ``matches - 1``.
    """
    counted = sort_by(counted, "doc_id")
    runs = Runs(counted["doc_id"])
    ids = counted["doc_id"][runs.starts]
    sizes = runs.reduce(np.add, counted["shingles"].astype(np.int64))
    n_shared = runs.reduce(np.add, (counted["frequency"] > 1).astype(np.int64))
    prefix_lengths = n_shared - similarity.overlap(sizes) + 1

    digests, shared, block_keys, matches = ([None] * len(ids) for _ in range(4))
    for doc in np.flatnonzero(prefix_lengths > 0):
        postings = counted[runs.starts[doc] : runs.starts[doc] + runs.sizes[doc]]
        postings = postings.take(
            np.lexsort((postings["shingle"], postings["frequency"]))[-n_shared[doc] :]
        )
        shared[doc] = postings["shingle"].astype(np.int64)
        block_keys[doc] = postings["first_doc"][: prefix_lengths[doc]].copy()
        matches[doc] = choose_required_matches(
            postings["frequency"], sizes[doc], prefix_lengths[doc]
        )
        digests[doc] = xxhash.xxh3_128_digest(
            shared[doc].tobytes() + sizes[doc].tobytes()
        )
    return pa.record_batch(
        {
            "doc_id": ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "twins_link": similarity.links(n_shared, sizes, sizes),
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "homes": pa.array(block_keys, pa.list_(pa.int64())),
            "matches": pa.array(matches, pa.int32()),
        }
    )


def _link_distinct_sets(
    profiles: DataFrame, similarity: SimilarityConfig, search: _SearchStrategy
) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for each equivalence class, keyed by ``digest``.

    ``component_id`` is null if the members link neither to each other nor to any other set.
    """
    representative = F.min("doc_id").alias("node")
    copies = F.count("*").alias("copies")
    classes = materialize_to_scratch(
        profiles.groupBy("digest", "twins_link").agg(representative, copies)
    )
    sets = profiles.drop("digest", "twins_link").join(
        classes.selectExpr("node AS doc_id", "copies"), "doc_id"
    )
    members = sets.selectExpr(
        "doc_id", "n_shingles", "explode(array_distinct(homes)) AS home"
    )
    linked = search(
        sets, _assign_tile_sides(members, F.lit(False), similarity), similarity
    )
    return classes.join(linked, "node", "left").selectExpr(
        "digest",
        "coalesce(root, if(twins_link, node, NULL)) AS component_id",
        "if(twins_link, copies - 1, 0) + coalesce(links, 0) AS n_links",
    )


def _search_all_tiles(
    sets: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return _merge_forests(_forests(sets, seats, similarity))


def _search_until_connected(
    sets: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find components in two passes, first comparing every set with side 0 of its block.

    Side 0 is a random sample, so it connects nearly all of a large cluster. The second pass checks
    all remaining pairs except those in the block's largest component, whose links are redundant.
    """
    seats = materialize_to_scratch(seats)
    first_pass_sides = seats.withColumn("faces", F.expr("if(side = 0, faces, 1)"))
    initial_forest = materialize_to_scratch(
        _search_all_tiles(sets, first_pass_sides, similarity)
    )
    remaining = (
        seats.filter("side > 0")
        .join(initial_forest.selectExpr("node AS doc_id", "root"), "doc_id", "left")
        .select(
            "doc_id", "n_shingles", "home", F.coalesce("root", "doc_id").alias("root")
        )
    )
    component_sizes = remaining.groupBy("home", "root").count()
    largest = component_sizes.groupBy("home").agg(
        F.expr("max(struct(count, root)).root AS largest")
    )
    second_pass_sides = _assign_tile_sides(
        lookup(remaining, largest, ["home"]), F.expr("root = largest"), similarity
    )
    if (second_pass_sides := materialize_to_scratch(second_pass_sides)).isEmpty():
        return initial_forest
    return _merge_forests(
        initial_forest.union(_forests(sets, second_pass_sides, similarity))
    )


def _assign_tile_sides(
    members: DataFrame, is_connected: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each block member a ``side``, to be compared with the first ``faces`` sides.

    Members are hash-partitioned into enough sides to fit their shingles. Members that are already
    connected go to the last sides, which are not compared with each other.
    """

    def count_sides(condition: Column) -> Column:
        cost = F.when(condition, F.col("n_shingles") + _DOCUMENT_COST).otherwise(0)
        return F.ceil(F.sum(cost) / similarity.tile_shingles)

    block_stats = members.groupBy("home").agg(
        count_sides(~is_connected).alias("open"),
        count_sides(is_connected).alias("closed"),
        F.count("*").alias("members"),
    )
    unconnected_side = F.expr(
        "struct(pmod(xxhash64(doc_id), open) AS side, open + closed AS faces)"
    )
    connected_side = F.expr(
        "struct(open + pmod(xxhash64(doc_id), closed) AS side, open AS faces)"
    )
    return (
        lookup(members, block_stats, ["home"])
        .filter("members > 1 AND open > 0")
        .withColumn(
            "seat", F.when(is_connected, connected_side).otherwise(unconnected_side)
        )
        .select("doc_id", "n_shingles", "home", "seat.*")
    )


def _forests(
    sets: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a spanning forest per (``low``, ``high``) tile, so each pair is compared only once."""
    return materialize_to_scratch(
        sets.join(seats.drop("n_shingles"), "doc_id")
        .withColumn("facing", F.explode(F.expr("sequence(0, faces - 1)")))
        .withColumns(
            {"low": F.least("side", "facing"), "high": F.greatest("side", "facing")}
        )
        .drop("faces", "facing")
        .groupBy("home", "low", "high")
        .applyInArrow(
            lambda tile: _join_tile(similarity, tile),
            "node long, root long, links long",
        )
    )


def _merge_forests(forests: DataFrame) -> DataFrame:
    """Merge the forests into one row per node, with its component ``root`` and total ``links``."""
    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
    with_roots = link_counts.join(
        connected_components(forests.select("node", "root")), "node", "left"
    )
    return with_roots.selectExpr("node", "coalesce(root, node) AS root", "links")


def _join_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Probe an index of the high side's prefixes with the low side's, and verify the candidates."""
    tile = tile.sort_by([("side", "ascending"), ("doc_id", "ascending")])
    block_key, low, high = (tile[name][0].as_py() for name in ("home", "low", "high"))
    ids, sides, sizes, copies, matches = (
        tile[name].to_numpy()
        for name in ("doc_id", "side", "n_shingles", "copies", "matches")
    )
    shingles, starts, lengths = _flatten_lists(tile["shared"])
    block_keys, key_starts, base_lengths = _flatten_lists(tile["homes"])
    prefix_lengths = base_lengths + matches - 1
    codes, bitsets = _build_bitsets(shingles, lengths)

    build_rows = np.flatnonzero(sides == high)
    index_codes = codes[concat_ranges(starts[build_rows], prefix_lengths[build_rows])]
    order = np.argsort(index_codes)
    index_codes = index_codes[order]
    index_docs = np.repeat(build_rows, prefix_lengths[build_rows])[order]

    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for doc in np.flatnonzero(sides[:-1] == low):
        prefix = codes[starts[doc] : starts[doc] + prefix_lengths[doc]]
        posting_starts = np.searchsorted(index_codes, prefix)
        posting_counts = np.searchsorted(index_codes, prefix, "right") - posting_starts
        matched_docs = index_docs[concat_ranges(posting_starts, posting_counts)]
        has_min_matches = np.bincount(matched_docs, minlength=len(ids)) >= np.minimum(
            matches, matches[doc]
        )
        first_match = np.full(len(ids), len(prefix))
        np.minimum.at(
            first_match, matched_docs, np.repeat(np.arange(len(prefix)), posting_counts)
        )

        candidates = (
            doc
            + 1
            + np.flatnonzero(
                (has_min_matches & (first_match < base_lengths[doc]))[doc + 1 :]
            )
        )
        candidates = candidates[
            block_keys[key_starts[doc] + first_match[candidates]] == block_key
        ]
        overlaps = np.bitwise_count(bitsets[candidates] & bitsets[doc]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            similarity.links(overlaps, sizes[doc], sizes[candidates])
        ]
        if len(candidates):
            link_counts[doc] += copies[candidates].sum()
            link_counts[candidates] += copies[doc]
            roots_to_merge = np.append(roots[candidates], roots[doc])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": ids[is_linked],
            "root": roots[is_linked],
            "links": link_counts[is_linked],
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), np.cumsum(lengths) - lengths, lengths


def _build_bitsets(
    shingles: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the shingles and build each set's bitset over those seen at least twice."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    bit_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]].astype(np.uint64)
    set_indices = np.repeat(np.arange(len(lengths)), lengths)[is_shared[codes]]
    bitsets = np.zeros((len(lengths), is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = set_indices * bitsets.shape[1] + (bit_indices >> 6).astype(np.int64)
    np.add.at(bitsets.ravel(), flat_indices, np.uint64(1) << (bit_indices & 63))
    return codes, bitsets

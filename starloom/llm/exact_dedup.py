"""Two-pass exact deduplication with a Bloom filter, using only Spark SQL functions.

The first pass builds a counting Bloom filter and keeps the cells with a count above one. A
duplicated text increments all its cells at least twice, so there are no false negatives. The counts
stay distributed and grow with the corpus. Only the retained cells are folded into a filter of
bounded size, so its fill rate depends on the duplicated texts and barely on the unique ones.

In the second pass, rows that do not match the filter are known to be unique and skip the shuffle.
The remaining candidates are grouped by SHA-256, which also eliminates false positives.

Texts are compared without normalization, and null equals the empty string. Each duplicate group
keeps the row with the largest ``doc_id``; null ids sort lowest. Exactly one of any identical rows
is kept. Long texts are hashed in full, and empty input yields empty output. Other columns pass
through unless they share an output column's name.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import text_or_empty
from starloom.operators.lookups import lookup
from starloom.storage.checkpoints import freeze

MAX_FILTER_BYTES = 256 << 20

# Counts are sparse, so empty cells are free. This size gives one collision per 900 unique texts.
_COUNTING_BITS_PER_ROW = 4096
_FILTER_BITS_PER_ROW = 16
_NUM_HASH_FUNCTIONS = 3
# The size of a Spark bitmap. All cells for a given text fall in the same block.
_BITS_PER_BLOCK = 32768


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text`` as lowercase hex."""
    return F.sha2(text_or_empty(), 256)


def mark_exact_duplicates(
    docs: DataFrame,
    digest: Column | None = None,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``text_sha256``, ``group_size``, ``keep_id`` (the retained row's id) and ``kept``.

    No text column is needed if a precomputed ``digest`` is passed. The filter is broadcast and
    capped at ``max_filter_bytes``. At two bytes per duplicated text, one unique row in 200 is a
    false positive and gets shuffled; a smaller filter raises that rate.
    """
    digest = text_digest() if digest is None else digest
    hashed_df = docs.select(F.struct("*").alias("doc"), digest.alias("digest"))
    num_rows = max(1, docs.count())
    blocks = max(
        1,
        math.ceil(
            min(num_rows * _FILTER_BITS_PER_ROW, max_filter_bytes * 8) / _BITS_PER_BLOCK
        ),
    )
    fold_factor = math.ceil(
        num_rows * _COUNTING_BITS_PER_ROW / (blocks * _BITS_PER_BLOCK)
    )

    bitmaps_df = freeze(_build_duplicate_bitmaps(hashed_df, blocks, fold_factor)).rows
    joined_df = hashed_df.join(
        F.broadcast(bitmaps_df), _block_index(blocks) == F.col("block"), "left"
    )
    is_candidate = F.coalesce(
        reduce(operator.and_, map(_is_bit_set, _bit_positions())), F.lit(False)
    )
    unique_df = joined_df.filter(~is_candidate).select(
        _with_dedup_fields(F.col("doc.doc_id"), F.lit(1), F.lit(True))
    )
    return unique_df.union(_grouped(joined_df.filter(is_candidate))).select("doc.*")


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one row per distinct text, with its columns unchanged."""
    wrapped_df = docs.select("doc_id", F.struct("*").alias("original"))
    marked_df = mark_exact_duplicates(
        wrapped_df, F.sha2(text_or_empty("original.text"), 256), max_filter_bytes
    )
    return marked_df.filter("kept").select("original.*")


def _block_index(blocks: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(blocks))


def _bit_positions() -> list[Column]:
    hashes = (F.xxhash64("digest", F.lit(salt)) for salt in range(_NUM_HASH_FUNCTIONS))
    return [F.pmod(hash_value, F.lit(_BITS_PER_BLOCK)) for hash_value in hashes]


def _build_duplicate_bitmaps(
    rows: DataFrame, blocks: int, fold_factor: int
) -> DataFrame:
    """Build a ``bitmap`` per ``block`` from a counting filter ``fold_factor`` times as large."""
    cells = F.explode(F.array_distinct(F.array(*_bit_positions())))
    return (
        rows.select(
            _block_index(blocks * fold_factor).alias("block"), cells.alias("cell")
        )
        .groupBy("block", "cell")
        .agg(F.count("*").alias("times"))
        .filter("times > 1")
        .groupBy((F.col("block") % blocks).alias("block"))
        .agg(F.bitmap_construct_agg("cell").alias("bitmap"))
    )


def _is_bit_set(cell: Column) -> Column:
    byte = F.substring("bitmap", (F.shiftright(cell, 3) + 1).cast("int"), 1)
    return (
        F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (cell % 8).cast("int")) == 1
    )


def _grouped(suspects: DataFrame) -> DataFrame:
    # Row ids break ties between identical rows. The checkpoint keeps them stable across reads.
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_df = freeze(suspects.select("doc", "digest", row_id)).rows
    groups_df = indexed_df.groupBy("digest").agg(
        F.max(F.struct("doc.doc_id", "serial")).alias("keeper"),
        F.count("*").alias("copies"),
    )
    is_retained = F.col("serial") == F.col("keeper.serial")
    marked_doc = _with_dedup_fields(
        F.col("keeper.doc_id"), F.col("copies"), is_retained
    )
    return lookup(indexed_df, groups_df, ["digest"]).select(marked_doc)


def _with_dedup_fields(
    keep_id: Column, group_size: Column, is_retained: Column
) -> Column:
    return (
        F.col("doc")
        .withField("keep_id", keep_id)
        .withField("group_size", group_size.cast("long"))
        .withField("kept", is_retained)
        .withField("text_sha256", F.col("digest"))
        .alias("doc")
    )

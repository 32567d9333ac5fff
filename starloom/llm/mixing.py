"""Mixing sources to target weights and dealing the mix into shards, with SQL functions only.

1. Each source gets a target in words, by its weight and up to a limit of epochs.
2. A source's documents, in a seeded order and epoch after epoch, form a stream. It ends where it
   comes nearest to the target, and is cut into an exact quota of blocks.
3. A binary tree over the shards splits the quotas, at each node by a multivariate hypergeometric
   draw. Shards get the composition that a shuffle of all blocks would give, without any sort.
4. Each shard takes its own range of every source's permuted blocks, and is shuffled locally.

Documents are taken whole, so a source misses its target by at most half a document. Rows that are
equal in id and text are taken equally often, and count as one document for that bound. Null is a
source like any other. A text without words has size 0, and a source without words gives nothing.
A null text is empty, a null id is an id like any other, and no documents give no mix. Other columns
stay, unless named like a result.

All draws are hashes of the seed, so reruns and retried tasks agree. Sources are meant to be
collections, not hosts: one task holds a row for each of them.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.scratch import materialize_to_scratch
from starloom.llm.text import text_or_empty, word_count
from starloom.operators.lookups import lookup
from starloom.storage.checkpoints import MaterializedFrame, freeze

# A prime above any quota, so that its multiples permute a source's blocks.
_STRIDE = 2**61 - 1
# A hypergeometric count lies within so many standard deviations, to double precision.
_MAX_STD_DEVIATIONS = 12


@dataclass(frozen=True)
class MixConfig:
    """A mix of ``volume`` times the corpus, using no source for over ``max_epochs``.

    Blocks and shards hold whole documents, and their sizes in words are averages.
    """

    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 1 << 12
    shard_words: int = 1 << 21
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Which documents a mix takes, how often, and into which shards.

    ``sources`` has each ``source`` with its ``source_size``, ``target``, ``quota`` of blocks and
    the ``reach`` of its stream in epochs. ``blocks`` has the ``shard`` of every block.
    """

    sources: MaterializedFrame
    blocks: MaterializedFrame
    shards: int
    seed: int

    def draw(self, docs: DataFrame, identity: Column | None = None) -> DataFrame:
        """One row per document and ``epoch`` taken. Each ``shard`` is one shuffled partition.

        ``identity`` names the column of ``inventory``, for rows that have it in place of a text.
        """
        dealt = self._deal(docs, _document_hash() if identity is None else identity)
        marked = (
            F.col("doc")
            .withField("epoch", F.col("epoch"))
            .withField("shard", F.col("shard"))
        )
        return dealt.select(marked.alias("doc")).select("doc.*")

    def shuffled(self, docs: DataFrame) -> DataFrame:
        """The rows of ``draw`` in the same order, with the documents' columns unchanged."""
        return self._deal(docs, _document_hash()).select("doc.*")

    def _deal(self, docs: DataFrame, identity: Column) -> DataFrame:
        rows = docs.select(
            F.struct("*").alias("doc"), "source", identity.alias("identity")
        )
        place = F.col("epoch") + _hash_to_uniform(self.seed, F.col("identity"))
        block = F.least(
            F.floor(place / F.col("reach") * F.col("quota")), F.col("quota") - 1
        )
        taken = (
            lookup(rows, self.sources.join_side(self.sources.rows), ["source"])
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.floor("reach").cast("int")))
            )
            .filter(place < F.col("reach"))
            .select("doc", "source", "identity", "epoch", block.alias("block"))
        )
        return (
            lookup(taken, self.blocks.join_side(self.blocks.rows), ["source", "block"])
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions(
                "shard", F.xxhash64("identity", "epoch", F.lit(self.seed))
            )
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """What a mix is planned on: ``doc_id``, ``source``, ``size`` in words and an ``identity``."""
    size = word_count(text_or_empty()).alias("size")
    return materialize_to_scratch(
        docs.select("doc_id", "source", size, _document_hash().alias("identity"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` for each source, going through ``cycle`` in code point order with null last."""
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(each) for each in cycle]), number % len(cycle))
    return sizes.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    sizes: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan the mix of an ``inventory``. A source without a positive ``weight`` has target 0."""
    targets = freeze(_compute_source_targets(sizes, weights, recipe))
    quota = F.ceil(F.col("target") / recipe.block_words)
    sources = freeze(
        _with_last_epoch_cutoff(sizes, targets, recipe.seed).withColumn("quota", quota),
        blocks=F.coalesce(F.sum("quota"), F.lit(0)),
    )
    total = sources.measures["blocks"]
    shards = max(1, math.ceil(total * recipe.block_words / recipe.shard_words))
    ranges = split_quotas(sources.rows, total, shards, recipe.seed)
    slots = ranges.withColumn(
        "slot", F.explode(F.expr("sequence(first, first + blocks - 1)"))
    )
    shift = F.xxhash64("source", F.lit(recipe.seed))
    permuted = F.pmod(
        F.col("slot").cast("decimal(18)") * _STRIDE + shift, F.col("quota")
    )
    blocks = slots.select("source", permuted.cast("long").alias("block"), "shard")
    return MixPlan(sources, freeze(blocks), shards, recipe.seed)


def split_quotas(sources: DataFrame, total: int, shards: int, seed: int) -> DataFrame:
    """Divide each source's ``quota`` of the ``total`` blocks among shards of even size.

    A row gives a ``shard`` so many ``blocks`` of a source, counted from its ``first``.
    """
    whole = F.expr("struct(source, quota, 0L AS first, quota AS blocks)")
    root = sources.filter("quota > 0").agg(
        F.sort_array(F.collect_list(whole)).alias("urn")
    )
    nodes = root.selectExpr("0 AS low", f"{shards} AS high", "urn")

    def blocks_before(shard: str) -> Column:
        return F.expr(f"CAST({shard} AS decimal(18)) * {total} DIV {shards}")

    for _ in range((shards - 1).bit_length()):
        room = blocks_before("middle") - blocks_before("low")
        drawn = _sample_multivariate_hypergeometric(
            F.col("urn"), room, F.xxhash64(F.lit(seed), "low", "high")
        )
        halves = F.array(
            _build_half_range("low", "middle", _drawn_part),
            _build_half_range("middle", "high", _remaining_part),
        )
        nodes = (
            nodes.withColumn("middle", F.expr("int((low + high) DIV 2)"))
            .withColumn("drawn", drawn)
            .select(F.inline(halves))
            .filter("low < high")
            .repartition("low")
        )
    return nodes.select(F.col("low").alias("shard"), F.inline("urn"))


def sample_hypergeometric(
    population: Column, marked: Column, draws: Column, key: Column
) -> Column:
    """How many ``marked`` items are among so many ``draws`` without replacement.

    The ratios of neighbouring probabilities give each count's log weight, and the count whose
    weight plus Gumbel noise is greatest has exactly the wanted distribution.
    """
    share = marked / F.greatest(population, F.lit(1))
    spread = _MAX_STD_DEVIATIONS * (F.sqrt(draws * share * (1 - share)) + 2)
    least = F.greatest(
        F.lit(0), draws + marked - population, F.floor(draws * share - spread)
    )
    most = F.least(marked, draws, F.ceil(draws * share + spread))

    def consider(so_far: Column, count: Column) -> Column:
        noisy = so_far["weight"] - F.log(-F.log(_hash_to_uniform(key, count)))
        best = F.greatest(
            so_far["best"], F.struct(noisy.alias("noisy"), count.alias("count"))
        )
        ratio = (marked - count) / (count + 1) * (draws - count)
        step = F.log(ratio / (population - marked - draws + count + 1))
        return F.struct((so_far["weight"] + step).alias("weight"), best.alias("best"))

    nothing = F.struct(F.lit(-math.inf).alias("noisy"), least.alias("count"))
    start = F.struct(F.lit(0.0).alias("weight"), nothing.alias("best"))
    return F.aggregate(F.sequence(least, most), start, consider)["best"]["count"]


def _document_hash() -> Column:
    return F.xxhash64("doc_id", text_or_empty())


def _hash_to_uniform(*keys: Column | int) -> Column:
    """A number strictly between 0 and 1. Its 44 bits stay exact when epochs are added."""
    return (F.shiftrightunsigned(F.xxhash64(*map(F.lit, keys)), 20) + 0.5) / float(
        1 << 44
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Share the words by weight, and share again what exceeds a source's limit.

    Sources fill up in the order of limit per weight. Taking the first few as full gives a level for
    the others, and the highest of these levels is the one at which repeated sharing ends.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs")
    )
    positive = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    limit = F.col("source_size") * float(recipe.max_epochs)
    filling = Window.orderBy(limit / F.col("weight"), "source")
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)

    def before(value: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("weight") > 0, value)).over(earlier), F.lit(0)
        )

    words_left = F.sum("source_size").over(everyone) * recipe.volume - before(limit)
    weight_left = F.sum("weight").over(everyone) - before(F.col("weight"))
    share = F.coalesce(F.max("level").over(everyone) * F.col("weight"), F.lit(0.0))
    return (
        lookup(totals, positive, ["source"])
        .withColumn("level", F.try_divide(words_left, weight_left))
        .select("source", "source_size", "docs", F.least(limit, share).alias("target"))
    )


def _with_last_epoch_cutoff(
    sizes: DataFrame, targets: MaterializedFrame, seed: int
) -> DataFrame:
    """Find the document of each source's last epoch whose middle lies beyond the target.

    A source of n documents is cut into the square root of n lanes. Sums over the lanes find the one
    in which the stream ends, and only that lane's documents are sorted.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    placed = lookup(sizes, targets.join_side(targets.rows), ["source"]).select(
        "source",
        "size",
        remainder.alias("wanted"),
        _hash_to_uniform(seed, F.col("identity")).alias("place"),
        F.floor(_hash_to_uniform(seed, F.col("identity")) * F.sqrt("docs")).alias(
            "lane"
        ),
    )

    def last_needed(rows: DataFrame, unit: str) -> DataFrame:
        """Each source's unit in which the wanted words run out, and how many it is to give."""
        passed = F.sum("size").over(Window.partitionBy("source").orderBy(unit)) - F.col(
            "size"
        )
        return (
            rows.groupBy("source", unit)
            .agg(F.sum("size").alias("size"), F.max("wanted").alias("wanted"))
            .withColumn("wanted", F.col("wanted") - passed)
            .filter("wanted > 0 AND wanted <= size")
        )

    lanes = freeze(last_needed(placed, "lane").drop("size"))
    inside = lookup(
        placed.drop("wanted"), lanes.join_side(lanes.rows), ["source", "lane"]
    )
    last_docs = last_needed(inside.filter("wanted IS NOT NULL"), "place")
    # Places are odd multiples of 2^-45, so this step passes one document and no other.
    past = F.when(F.col("wanted") * 2 > F.col("size"), 2.0**-45).otherwise(0.0)
    ends = last_docs.select("source", (F.col("place") + past).alias("end"))
    reach = (epochs + F.coalesce("end", F.lit(0.0))).alias("reach")
    return lookup(targets.rows, ends, ["source"]).select(
        "source", "source_size", "target", reach
    )


def _sample_multivariate_hypergeometric(
    urn: Column, draws: Column, key: Column
) -> Column:
    """The multivariate draw, as one conditional draw per source."""

    def draw_next(state: Column, part: Column) -> Column:
        source_key = F.xxhash64(key, F.size(state["drawn"]))
        count = sample_hypergeometric(
            state["left"], part["blocks"], state["wanted"], source_key
        )

        def advanced(drawn: Column) -> Column:
            counts = F.array_append(state["drawn"], drawn)
            return _urn_state(
                state["left"] - part["blocks"], state["wanted"] - drawn, counts
            )

        return F.transform(F.array(count), advanced)[0]

    population = F.aggregate(
        urn, F.lit(0).cast("long"), lambda total, part: total + part["blocks"]
    )
    start = _urn_state(population, draws, F.array().cast("array<long>"))
    return F.aggregate(urn, start, draw_next)["drawn"]


def _urn_state(left: Column, wanted: Column, drawn: Column) -> Column:
    return F.struct(left.alias("left"), wanted.alias("wanted"), drawn.alias("drawn"))


def _drawn_part(part: Column, drawn: Column) -> Column:
    return part.withField("blocks", drawn)


def _remaining_part(part: Column, drawn: Column) -> Column:
    after = part.withField("first", part["first"] + drawn)
    return after.withField("blocks", part["blocks"] - drawn)


def _build_half_range(
    low: str, high: str, share: Callable[[Column, Column], Column]
) -> Column:
    urn = F.filter(F.zip_with("urn", "drawn", share), lambda part: part["blocks"] > 0)
    return F.struct(
        F.col(low).alias("low"), F.col(high).alias("high"), urn.alias("urn")
    )

"""PII detection using rules and bootstrapped context patterns.

Identifiers of a known kind are the seeds. The tokens around each candidate identifier form its
context patterns, and identifiers and patterns form a bipartite graph over the corpus. Each
iteration scores a pattern by the fraction of its distinct identifiers labelled with a given kind.
Patterns that meet the confidence threshold propagate that label to their other identifiers, which
then provide evidence for further patterns. A score never exceeds the scores it was derived from,
which prevents semantic drift.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.batches import map_text_batches
from starloom.llm.pii_rules import RULE_KINDS, extract_mentions
from starloom.llm.scratch import materialize_to_scratch
from starloom.llm.text import valid_utf8_text
from starloom.operators.lookups import lookup, without
from starloom.storage.checkpoints import freeze

# Keep slices small: the mentions extracted from a numeric table can be 100x the size of its text.
_SLICE_BYTES = 1 << 20
_MENTION_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value": pa.string(),
        "kind": pa.string(),
        "proven": pa.bool_(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    ``steps`` is the maximum number of iterations and ``confidence`` is the minimum pattern score.
    ``doubt`` is a smoothing term: each pattern is scored as if it had that many extra unlabelled
    identifiers, so a few coincidental matches cannot reach the threshold.
    """

    steps: int = 3
    confidence: float = 0.7
    doubt: float = 2.0


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``pii_spans``: the ``start``, ``end``, ``kind``, ``score`` and ``proven`` of each match.

    Offsets are in code points, end exclusive. Spans are sorted by start and then by kind, and spans
    of different kinds may overlap. Rule matches are marked ``proven``, score 1 and are always
    included. An identifier discovered by a pattern is reported at every occurrence, with ties going
    to the kind whose name sorts last. ``seeds`` (``value``, ``kind``) can supply additional kinds.

    Duplicate texts get identical spans and count once as evidence. Null or empty texts have no
    spans. Long texts are not truncated, and each input row produces one output row. An existing
    ``pii_spans`` column is overwritten; all other columns are preserved, including nulls.
    """
    text_key = F.unhex(F.sha2(valid_utf8_text(), 256)).alias("text_key")
    texts = docs.select(text_key, valid_utf8_text().alias("text"))
    mentions = materialize_to_scratch(
        map_text_batches(
            texts,
            _extract_batch_mentions,
            from_arrow_schema(_MENTION_SCHEMA),
            _SLICE_BYTES,
        )
    )

    known_identifiers = mentions.select("value", "kind")
    if seeds is not None:
        known_identifiers = known_identifiers.union(seeds.select("value", "kind"))
    discovered = _discover_identifiers(mentions, known_identifiers.dropna(), bootstrap)
    candidates = mentions.where("NOT proven").drop("kind")
    spans = (
        mentions.where("proven")
        .withColumn("score", F.lit(1.0))
        .unionByName(
            lookup(candidates, discovered, ["value"]).where("score IS NOT NULL")
        )
    )
    kind_order = F.array_position(F.lit(list(RULE_KINDS)), F.col("kind")).alias("order")
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", kind_order, "end", "kind", "score", "proven"))
    )
    spans_by_text = freeze(
        spans.groupBy("text_key").agg(
            F.transform(sorted_spans, lambda span: span.dropFields("order")).alias(
                "spans"
            )
        )
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), text_key)
    annotated_doc = F.col("doc").withField("pii_spans", F.coalesce("spans", F.array()))
    joined = lookup(
        keyed_docs, spans_by_text.join_side(spans_by_text.rows), ["text_key"]
    )
    return joined.select(annotated_doc.alias("doc")).select("doc.*")


def redacted_text() -> Column:
    """Return ``text`` with each of its ``pii_spans`` replaced by ``[kind]``, merging overlaps.

    With the end offsets sorted independently, a span overlaps no earlier span if and only if it
    starts at or after the end offset at the previous index. Each character is therefore copied
    once, regardless of the number of spans.
    """

    def redact(inputs: Column) -> Column:
        characters = inputs["characters"]
        ends = inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            indices = F.sequence(start.cast("int"), end.cast("int") - 1)
            selected_chars = F.transform(
                indices, lambda index: F.get(characters, index)
            )
            return F.when(start < end, F.array_join(selected_chars, "")).otherwise("")

        def render_segment(span: Column, index: Column) -> Column:
            previous_end = F.get(ends, index)
            placeholder = F.format_string("[%s]", span["kind"])
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform("pii_spans", render_segment), ""), suffix
        )

    # Pass these as a lambda argument so they are evaluated once per row rather than once per span.
    row_inputs = F.struct(
        F.split(valid_utf8_text(), "").alias("characters"),
        F.expr("array_prepend(sort_array(pii_spans.end), 0L)").alias("ends"),
    )
    return F.transform(F.array(row_inputs), redact)[0]


def _extract_batch_mentions(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = zip(batch["text_key"].to_pylist(), batch["text"].to_pylist())
    rows = [
        {"text_key": key} | mention
        for key, text in texts
        for mention in extract_mentions(text)
    ]
    return pa.RecordBatch.from_pylist(rows, _MENTION_SCHEMA)


def _discover_identifiers(
    mentions: DataFrame, known_identifiers: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return each ``value`` matched by a trusted pattern, with its ``kind`` and ``score``."""
    kinds = known_identifiers.groupBy("value").agg(F.max("kind").alias("kind"))
    seeds = materialize_to_scratch(kinds.withColumn("score", F.lit(1.0)))
    edges = materialize_to_scratch(_build_pattern_graph(mentions, bootstrap))
    # Sum as decimals so the result does not depend on row order.
    score_sum = F.sum(F.col("score").cast("decimal(10, 9)")).cast("double")
    best_label = F.max(F.struct("score", "kind")).alias("best")

    discovered, total_score = seeds.limit(0), None
    for _ in range(bootstrap.steps):
        labelled = seeds.unionByName(
            without(discovered, seeds.select("value"), ["value"])
        )
        trusted_patterns = (
            lookup(edges, labelled, ["value"])
            .where("kind IS NOT NULL")
            .groupBy("pattern", "kind")
            .agg((score_sum / (F.max("degree") + bootstrap.doubt)).alias("score"))
            .where(F.col("score") >= bootstrap.confidence)
        )
        propagated = (
            edges.join(trusted_patterns, "pattern").groupBy("value").agg(best_label)
        )
        discovered = materialize_to_scratch(
            propagated.select("value", "best.kind", "best.score")
        )
        previous_score = total_score
        (total_score,) = discovered.agg(score_sum).first()
        if total_score == previous_score:
            break
    return discovered


def _build_pattern_graph(mentions: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return distinct pattern-value edges, pruning patterns too rare to reach the threshold."""
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    max_score = F.col("degree") / (F.col("degree") + bootstrap.doubt)
    return lookup(edges, degrees, ["pattern"]).where(max_score >= bootstrap.confidence)

"""Queries of the form ``query(spark, corpus_dir)`` that run each corpus operator on a full table.

Results contain counts and digests instead of text, so runs are cheap to store and compare.
"""

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, chat, mixing, quality, warc
from starloom.llm.exact_dedup import mark_exact_duplicates, text_digest
from starloom.llm.jaccard_join import SimilarityConfig, link_documents
from starloom.llm.language_id import fit_language_model, identify_languages
from starloom.llm.pii import detect_pii
from starloom.llm.pii_rules import RULE_KINDS
from starloom.llm.scratch import materialize_to_scratch
from starloom.llm.substring_dedup import remove_duplicate_substrings
from starloom.llm.text import split_words
from starloom.operators.lookups import lookup
from starloom.storage.checkpoints import new_temp_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set for language identification."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages that also occur in an earlier document."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("kept", split_words(F.col("kept_text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
        F.size("repeats").cast("long").alias("n_repeats"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_table(spark, corpus_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    held_out = F.coalesce(is_held_out(), F.lit(False)).alias("held_out")
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return quality metrics and filter results, with at most 5% false rejections per language."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "lang", "text")
    metrics = materialize_to_scratch(quality.compute_quality_metrics(docs).drop("text"))
    cutoffs = quality.calibrate_cutoffs(
        metrics, read_table(spark, corpus_dir, "labels")
    )
    return quality.apply_cutoffs(metrics, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Parse formatted chat examples and summarize each conversation's turns and training targets."""
    turns = F.when(F.col("is_whole"), chat.parse_turns(F.col("text")))
    transcript = F.expr(
        "transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    parsed = examples.withColumn("turns", turns).select(
        "conv_id",
        F.struct("n_turns", chat.extract_trained_text().alias("text")).alias("reply"),
        F.array_size("turns").cast("long").alias("turns_read"),
        F.sha2(F.array_join(transcript, ""), 256).alias("turns_sha256"),
        F.length("text").alias("chars"),
        (F.col("loss_end") > F.col("loss_start")).alias("is_trained"),
    )
    target_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max("turns_read").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(target_text).cast("long").alias("loss_chars"),
        F.sha2(target_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count_if("is_trained").alias("n_trained_examples"),
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def compute_digests(tokens: pa.Array) -> pa.Array:
        token_ids = [ids.values.to_numpy().astype("<u4") for ids in tokens.field("ids")]
        decoded_texts = tokens.field("decoded").cast(pa.binary()).to_pylist()
        columns = {
            "n_tokens": [len(ids) for ids in token_ids],
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in token_ids],
            "decoded_sha256": [
                hashlib.sha256(text).hexdigest() for text in decoded_texts
            ],
        }
        return pa.record_batch(columns).to_struct_array()

    tokenized = bpe.round_trip(
        read_table(spark, corpus_dir, "documents"), bpe.read_ranks()
    )
    return tokenized.select(
        "doc_id", compute_digests("tokens").alias("digests")
    ).select("doc_id", "digests.*")


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in shared storage and read back the record metadata."""
    archive_path = new_temp_path(spark, "archive")
    warc.write_archive(
        read_table(spark, corpus_dir, "pages"), archive_path, datetime.now(UTC)
    )
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    metadata_columns = [
        "page_id",
        payload_bytes,
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    ]
    records = materialize_to_scratch(
        warc.read_archive(spark, archive_path).select(*metadata_columns)
    )

    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original", "payload_bytes"
    )
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes")
    resolved = lookup(revisits, originals.distinct(), ["refers_to"])
    return responses.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original AS refers_to",
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the retained document."""
    docs = read_table(spark, corpus_dir, "documents")
    digests = materialize_to_scratch(
        docs.select("doc_id", text_digest().alias("text_sha256"))
    )
    marked = mark_exact_duplicates(digests, F.col("text_sha256"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate link count and connected component.

    Documents are linked if their four-word shingles have at least 85% Jaccard similarity.
    """
    return link_documents(
        read_table(spark, corpus_dir, "documents"),
        SimilarityConfig(width=4, percent=85),
    )


def document_pii(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's rule match counts and all its PII spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_rule_matches(kind: str) -> Column:
        return F.size(F.filter(rule_matches, lambda span: span.kind == kind)).cast(
            "long"
        )

    rule_matches = F.filter("pii_spans", lambda span: span.proven)
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return detect_pii(docs).select(
        "doc_id",
        *(count_rule_matches(kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    sizes = mixing.compute_document_sizes(read_table(spark, corpus_dir, "documents"))
    mix = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    key_columns = ["source", "identity"]
    sampled = mix.draw(sizes.select(*key_columns).distinct(), F.col("identity"))
    with_epochs = lookup(
        sizes,
        sampled.groupBy(*key_columns).agg(F.count("*").alias("epochs")),
        key_columns,
    )
    return lookup(
        with_epochs, mix.sources.join_side(mix.sources.rows), ["source"]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(epochs, 0) AS taken",
        "source",
    )

"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns, regardless of their names. Null text is treated as
empty, long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, mixing
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.language_id import drop_unidentified, fit_language_model
from starloom.llm.queries import SOURCE_WEIGHTS, is_held_out, read_table
from starloom.llm.scratch import materialize_to_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the labeled languages.

    Rows with a null id or language are classified but excluded from training. Duplicate rows get
    the same result.
    """
    return drop_unidentified(docs, fit_language_model(docs.filter(~is_held_out())))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null ids rank lowest."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's smallest id.

    Duplicate rows collapse to one. Rows with a null id or no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting one row each time a document is sampled (at most three).

    Null is treated as a separate source. Duplicate rows are sampled the same number of times.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    mix_plan = mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mix_plan.shuffled(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether they decode to the original text.

    An existing ``tokens`` column is dropped, and columns named like an output are overwritten.
    """
    output_columns = {
        "token_ids": F.col("tokens.ids"),
        "n_tokens": F.size("tokens.ids").cast("long"),
        "round_trips": F.expr("tokens.decoded = coalesce(text, '')"),
    }
    return (
        bpe.round_trip(docs, bpe.read_ranks())
        .withColumns(output_columns)
        .drop("text", "tokens")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result below ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs

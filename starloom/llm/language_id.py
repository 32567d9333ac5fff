"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalised TF-IDF vector of hashed character n-grams. Spherical k-means fits
several centroids per language, and a text is assigned the language of the centroid with the highest
cosine similarity. It is rejected if it scores well below training texts of similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import Runs
from starloom.llm.batches import configure_arrow_batch_size, slice_by_bytes
from starloom.llm.text import valid_utf8_text

UNDETERMINED = "und"

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
# An odd 32-bit multiplier with well mixed bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Small enough to fit in the CPU cache, and to pack a row index and a feature index into 32 bits.
_SLICE_BYTES = 40_000
_KMEANS_ITERATIONS = 8
_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, letters: long, rejected: boolean>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Centroids are fitted on at most ``sample_size`` full texts per language.

    Document frequencies and mean scores use all texts. ``max_languages`` limits the size of the
    broadcast model, at 256 KB per centroid. A text is rejected if it scores below ``tolerance``
    times the mean cosine similarity for its length.
    """

    centroids: int = 4
    sample_size: int = 1000
    max_languages: int = 256
    tolerance: float = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``languages`` labels each row of ``centroids``, so labels can repeat.

    ``floors`` holds the minimum accepted score at each log2 letter count in ``lengths``.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    lengths: tuple[float, ...] = (0.0,)
    floors: tuple[float, ...] = (0.0,)


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null label or no letters."""
    spark = labelled.sparkSession
    configure_arrow_batch_size(spark)
    texts = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = texts.select("lang", valid_utf8_text().alias("text"))
    lang_stats = texts.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct("text")
    )
    counts = lang_stats.limit(config.max_languages + 1).collect()
    if len(counts) > config.max_languages:
        raise ValueError(f"the labels name more than {config.max_languages} languages")

    frequencies = _document_frequencies(texts)
    n_texts = sum(count for _, count, _ in counts)
    idf = (np.log((1 + n_texts) / (1 + frequencies)) + 1).astype(np.float32)
    if not counts:
        return LanguageModel([], idf, np.zeros((0, _FEATURES), np.float32))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample_texts = sample.sort_by("draw")["text"][
            : config.sample_size
        ].combine_chunks()
        lang_centroids = _spherical_k_means(sample_texts, idf, config.centroids)
        return pa.table(
            {
                "lang": sample["lang"][: len(lang_centroids)],
                "centroid": list(lang_centroids),
            }
        )

    sample = _sample_per_language(
        texts, {lang: n_distinct for lang, _, n_distinct in counts}, config.sample_size
    )
    fitted = sample.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroid array<float>"
    )
    fitted = fitted.toArrow().sort_by("lang")
    centroids = pc.list_flatten(fitted["centroid"]).to_numpy().reshape(-1, _FEATURES)
    model = LanguageModel(fitted["lang"].to_pylist(), idf, centroids)

    log_length = F.log2(F.greatest("nearest.letters", F.lit(1)))
    thresholds_by_length = (
        texts.select(
            _predict_nearest_centroid(spark, model, F.col("text")).alias("nearest")
        )
        .groupBy(F.floor(log_length))
        .agg(
            F.round(F.avg(log_length), 6),
            F.round(F.avg("nearest.score") * config.tolerance, 6),
        )
    )
    _, log_lengths, thresholds = zip(*sorted(thresholds_by_length.collect()))
    return replace(model, lengths=log_lengths, floors=thresholds)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the cosine similarity ``score`` and a ``rejected`` flag.

    Predictions use only the text. Rejected texts keep their nearest language, and ties are broken
    by language name. A text without letters is labelled ``und``, scores 0 and is rejected. An empty
    model labels every text ``und`` and rejects only those without letters. Null text is treated as
    empty and long text is not truncated. Each input row, including duplicates, produces one output
    row. Other columns are preserved unless an output column has the same name.
    """
    prediction = _predict_nearest_centroid(docs.sparkSession, model, valid_utf8_text())
    annotated_doc = (
        F.col("doc")
        .withField("lang_pred", F.col("nearest.lang"))
        .withField("score", F.col("nearest.score"))
        .withField("rejected", F.col("nearest.rejected"))
    )
    rows = docs.select(F.struct("*").alias("doc"), prediction.alias("nearest"))
    return rows.select(annotated_doc.alias("doc")).select("doc.*")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving the columns unchanged."""
    return docs.filter(
        ~_predict_nearest_centroid(docs.sparkSession, model, valid_utf8_text())[
            "rejected"
        ]
    )


class _NgramCounts:
    """Hashed n-gram counts for a slice of texts, stored as a sparse matrix in row-major order."""

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts).to_pylist()
        code_points = np.frombuffer(
            "".join(f" {text} " for text in lowercased).encode("utf-32-le"), "<u4"
        )
        charset = np.flatnonzero(np.bincount(code_points))
        letter_lookup = np.zeros(charset[-1] + 1, np.uint32)
        letter_lookup[charset] = [
            code if chr(code).isalpha() else 0 for code in charset
        ]
        code_points = letter_lookup[code_points]
        sizes = np.array([len(text) + 2 for text in lowercased])
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, sizes
        )

        # Non-letters are word boundaries. An n-gram may start or end on one but not span it.
        is_letter = code_points > 0
        ngram_masks = (is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1])
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        flat_indices = []
        for offset, mask in enumerate(ngram_masks):
            hashes = (
                hashes[:-1] + code_points[offset:] + np.uint32(1)
            ) * _HASH_MULTIPLIER
            flat_indices.append(
                (row_offsets[offset:] | hashes >> (32 - _FEATURE_BITS)).compress(mask)
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        runs = Runs(flat_indices)

        self.letters = np.add.reduceat(
            is_letter, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        self.rows, self.features = np.divmod(
            flat_indices[runs.starts].astype(np.int64), _FEATURES
        )
        self.counts = runs.sizes

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return sublinear TF-IDF weights, L2-normalised per text."""
        weights = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        return (
            weights
            / np.sqrt(np.bincount(self.rows, weights**2)).astype(np.float32)[self.rows]
        )


def _cosine_similarities(
    ngrams: _NgramCounts, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return a cosine similarity matrix with one row per centroid and one column per text."""
    runs = Runs(ngrams.rows)
    similarities = np.zeros((len(centroids), len(ngrams.letters)))
    for scores, centroid in zip(similarities, centroids):
        scores[ngrams.rows[runs.starts]] = runs.reduce(
            np.add, centroid[ngrams.features] * weights
        )
    return similarities


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_FEATURES, np.int64)
        for batch in batches:
            for text_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                np.add.at(
                    doc_counts, _NgramCounts(batch["text"][text_slice]).features, 1
                )
        features = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": features, "texts": doc_counts[features]})

    partial_counts = texts.select("text").mapInArrow(
        count_features, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(_FEATURES, np.int64)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return frequencies


def _sample_per_language(
    texts: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` distinct texts per language by hash, before any shuffle."""
    fractions = [sample_size / count for count in distinct_counts.values()]
    fraction_by_lang = F.map_from_arrays(F.lit(list(distinct_counts)), F.lit(fractions))
    hashed_texts = texts.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    return hashed_texts.filter(
        F.col("draw") <= fraction_by_lang[F.col("lang")]
    ).distinct()


def _spherical_k_means(
    texts: pa.Array, idf: np.ndarray, max_clusters: int
) -> np.ndarray:
    """Fit up to ``max_clusters`` unit centroids to pre-shuffled texts, initialised round-robin."""
    chunks = [
        _NgramCounts(texts[text_slice])
        for text_slice in slice_by_bytes(texts, _SLICE_BYTES)
    ]
    weights = [ngrams.unit_weights(idf) for ngrams in chunks]
    assignments = [
        (n + np.arange(len(ngrams.letters))) % max_clusters
        for n, ngrams in enumerate(chunks)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((max_clusters, _FEATURES), np.float32)
        for ngrams, chunk_weights, cluster_ids in zip(chunks, weights, assignments):
            np.add.at(
                sums.ravel(),
                cluster_ids[ngrams.rows] * _FEATURES + ngrams.features,
                chunk_weights,
            )
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            _cosine_similarities(*pair, centroids).argmax(axis=0)
            for pair in zip(chunks, weights)
        ]
    return centroids


def _predict_nearest_centroid(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    configure_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def nearest_centroid(texts: pa.Array) -> pa.Array:
        model = LanguageModel(**broadcast_model.value)
        slices = slice_by_bytes(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [_classify(model, texts[text_slice]) for text_slice in slices]
        )

    return nearest_centroid(text)


def _classify(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    ngrams = _NgramCounts(texts)
    similarities = _cosine_similarities(
        ngrams, ngrams.unit_weights(model.idf), model.centroids
    )
    # Append a sentinel row that argmax selects only when the model has no centroids.
    similarities = np.vstack([similarities, np.full(len(texts), -1.0)])
    has_letter = ngrams.letters > 0
    label_indices = np.where(
        has_letter, similarities.argmax(axis=0), len(model.languages)
    )
    scores = similarities.max(axis=0).clip(0, 1)
    thresholds = np.interp(
        np.log2(np.maximum(ngrams.letters, 1)), model.lengths, model.floors
    )
    languages = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
    columns = [languages, scores, ngrams.letters, ~has_letter | (scores < thresholds)]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "letters", "rejected"])

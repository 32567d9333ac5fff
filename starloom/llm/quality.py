"""Quality filtering with a bounded false rejection rate, using only Spark SQL functions.

``compute_quality_metrics`` computes text statistics, ``calibrate_cutoffs`` fits cutoffs to labelled
data, and ``apply_cutoffs`` flags the documents to keep.

One third of the labelled texts is used to find the cutoff for each rule that best separates bad
texts from good ones. Relaxing all cutoffs in steps gives increasingly lenient rule sets. The
remaining texts form the holdout set: each relaxation level (the ``rung`` column) is evaluated per
stratum with an exact binomial test, and the strictest passing level is used. The levels are nested,
so this is fixed-sequence testing and needs no correction across levels. A Bonferroni correction is
applied across strata.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.scratch import materialize_to_scratch
from starloom.llm.text import WORD, text_or_empty, split_words
from starloom.operators.lookups import lookup
from starloom.storage.checkpoints import freeze

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule computes a ratio between 0 and 1 from the metrics. Higher values mean lower quality.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
    "long_words": "1 - n_words / greatest(word_chars, 1)",
}

_NUM_BINS = 1000
_LEVELS_PER_DOUBLING = 8
# The last level scales even the smallest possible cutoff above 1, so it rejects nothing.
_NUM_RELAXATION_LEVELS = _NUM_BINS.bit_length() * _LEVELS_PER_DOUBLING


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, plus ``base_failed`` and ``text_hash``.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``
    and ``n_capitals`` counts uppercase letters. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once.

    The base rule rejects short or mostly repetitive texts, including null and empty texts, whose
    counts are all 0. Long texts are not truncated. Each input row produces one output row, even
    duplicates and rows with a null id. Other columns are preserved unless an output column has the
    same name.
    """
    text = text_or_empty("doc.text")
    tokenized = docs.select(F.struct("*").alias("doc")).select(
        "doc", _evaluate_once(split_words(text), "words")
    )
    with_windows = tokenized.select(
        "*", _evaluate_once(F.sort_array(_sliding_windows(F.col("words"))), "windows")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "text_hash": F.xxhash64(text),
    }
    doc = F.col("doc")
    for name, expr in metric_exprs.items():
        doc = doc.withField(name, expr.cast("long"))
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics = with_windows.select(_evaluate_once(doc, "doc")).select("doc.*")
    return metrics.withColumn("base_failed", F.expr(base_failed_sql))


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return the ``cutoffs`` for each ``stratum``, with holdout counts and the test's ``p_value``.

    With the given ``confidence``, simultaneously across all strata, the cutoffs reject at most a
    fraction ``risk`` of the good texts that pass the base rule. Strata with too few labels to
    establish this bound are omitted. Null is treated as its own stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Null labels are ignored. Duplicate
    texts count once per stratum, and count as good if any copy is labelled good. The result is
    empty if there are no labels.
    """
    labelled = materialize_to_scratch(
        _join_quality_labels(metrics, labels, strata, rules)
    )
    is_train = F.pmod("text_hash", F.lit(3)) == 0
    initial_cutoffs = dict(_propose_cutoffs(labelled.filter(is_train)).collect())
    holdout = labelled.filter(~is_train & F.col("good"))
    alpha = (1 - confidence) / max(1, holdout.select("stratum").distinct().count())

    levels = F.sequence(F.lit(0), F.lit(_NUM_RELAXATION_LEVELS))
    rejecting_levels = F.filter(
        levels,
        lambda level: _exceeds_any_cutoff(
            F.col("shares"), _relax_cutoffs(initial_cutoffs, level)
        ),
    )
    rejected_count = F.when(
        F.col("rung") < F.col("rejecting_rungs"), F.col("texts")
    ).otherwise(0)
    test_results = (
        holdout.groupBy("stratum", F.size(rejecting_levels).alias("rejecting_rungs"))
        .agg(F.count("*").alias("texts"))
        .withColumn("rung", F.explode(levels))
        .groupBy("stratum", "rung")
        .agg(F.sum("texts").alias("n_good"), F.sum(rejected_count).alias("n_rejected"))
        .withColumn("p_value", binomial_cdf(F.col("n_rejected"), F.col("n_good"), risk))
    )
    strictest = F.min(F.struct("rung", "n_good", "n_rejected", "p_value"))
    selected_levels = (
        test_results.filter(F.col("p_value") <= alpha)
        .groupBy("stratum")
        .agg(strictest.alias("test"))
    )
    cutoffs = _relax_cutoffs(initial_cutoffs, F.col("test.rung")).alias("cutoffs")
    return selected_levels.select("stratum", "test.*", cutoffs)


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add ``failed_rules``, a sorted array of rule names, and the ``kept`` flag.

    A ratio equal to its cutoff passes. Only the base rule applies to strata without cutoffs.
    """
    strata = cutoffs.schema["stratum"].dataType.names
    cutoff_table = freeze(cutoffs.select("stratum", "cutoffs"))
    with_ratios = metrics.select(
        F.struct("*").alias("doc"),
        F.struct(*strata).alias("stratum"),
        _rule_ratios(rules).alias("shares"),
    )
    violations = F.map_filter(
        "shares", lambda rule, ratio: ratio > F.col("cutoffs")[rule]
    )
    annotated_doc = F.col("doc").withField(
        "failed_rules", F.sort_array(F.map_keys(violations))
    )
    return (
        lookup(with_ratios, cutoff_table.join_side(cutoff_table.rows), ["stratum"])
        .select(annotated_doc.alias("doc"))
        .select("doc.*")
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF using the regularized incomplete beta function."""
    shape_params = [(trials - successes).cast("double"), (successes + 1).cast("double")]
    # Spark SQL has no built-in beta function, so call the bundled Commons Math implementation.
    beta_method = [
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
    ]
    cdf = F.reflect(*beta_method, F.lit(1.0 - probability), *shape_params).cast(
        "double"
    )
    return F.when(successes < trials, cdf).otherwise(1.0)


def _evaluate_once(expr: Column, name: str) -> Column:
    """Evaluate ``expr`` once per row. Spark may inline a plain alias into every lambda call."""
    return F.explode(F.array(expr)).alias(name)


def _sliding_windows(words: Column) -> Column:
    num_windows = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [
        F.slice(words, shift + 1, num_windows).alias(f"word{shift}")
        for shift in range(3)
    ]
    starts = F.slice(F.sequence(F.lit(0), num_windows), 1, num_windows)
    return F.arrays_zip(*shifted, starts.alias("start"))


def _count_repeated_words(sorted_windows: Column) -> Column:
    def equals_neighbour(window: Column, index: Column) -> Column:
        prev_window, next_window = (
            F.get(sorted_windows, index + offset) for offset in (-1, 1)
        )
        return is_same_trigram(window, prev_window) | is_same_trigram(
            window, next_window
        )

    def is_same_trigram(left: Column, right: Column) -> Column:
        return (
            (left.word2 == right.word2)
            & (left.word1 == right.word1)
            & (left.word0 == right.word0)
        )

    repeated_windows = F.filter(sorted_windows, equals_neighbour)
    word_positions = F.transform(
        repeated_windows,
        lambda window: F.sequence(window["start"], window["start"] + 2),
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _rule_ratios(rules: Mapping[str, str]) -> Column:
    ratios = (F.expr(ratio_sql).cast("double") for ratio_sql in rules.values())
    return F.map_from_arrays(F.lit(list(rules)), F.array(*ratios))


def _join_quality_labels(
    metrics: DataFrame,
    labels: DataFrame,
    strata: Sequence[str],
    rules: Mapping[str, str],
) -> DataFrame:
    labels_by_doc = labels.filter("quality IS NOT NULL").groupBy("doc_id")
    texts = metrics.filter("NOT base_failed").select(
        "doc_id",
        "text_hash",
        F.struct(*strata).alias("stratum"),
        _rule_ratios(rules).alias("shares"),
    )
    return (
        texts.join(
            labels_by_doc.agg(F.max(F.col("quality") == 1).alias("good")), "doc_id"
        )
        .groupBy("stratum", "text_hash")
        .agg(F.max("good").alias("good"), F.first("shares").alias("shares"))
    )


def _propose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Return at most one cutoff per rule, maximizing bad texts rejected minus good texts rejected.

    Each cutoff is the midpoint between two non-empty bins. Ties go to the most lenient cutoff.
    """
    window_spec = Window.partitionBy("rule").orderBy(F.desc("bin"))
    midpoint = (F.col("bin") + F.lead("bin").over(window_spec) + 1) / (2 * _NUM_BINS)
    return (
        labelled.select("good", F.explode("shares").alias("rule", "share"))
        .groupBy("rule", F.floor(F.col("share") * _NUM_BINS).alias("bin"))
        .agg(F.sum(F.when(F.col("good"), -1).otherwise(1)).alias("gain"))
        .select(
            "rule",
            F.sum("gain").over(window_spec).alias("gain"),
            midpoint.alias("cutoff"),
        )
        .filter("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("rule")
        .agg(F.max(F.struct("gain", "cutoff"))["cutoff"])
    )


def _relax_cutoffs(initial_cutoffs: Mapping[str, float], level: Column) -> Column:
    factor = F.pow(2.0, level / _LEVELS_PER_DOUBLING)
    entries = (
        expr
        for rule, cutoff in initial_cutoffs.items()
        for expr in (F.lit(rule), factor * cutoff)
    )
    return F.create_map(*entries).cast("map<string, double>")


def _exceeds_any_cutoff(ratios: Column, cutoffs: Column) -> Column:
    return F.exists(
        F.map_entries(cutoffs), lambda entry: ratios[entry["key"]] > entry["value"]
    )

"""Reject documents that are outliers for their language and source.

A fixed threshold tuned for English news rejects German compounds or forum markup. Instead, each
metric is sketched per language and source over all documents, and its thresholds are derived from
that group's interquartile range (IQR). Unlike percentile cutoffs, IQR bounds drop nothing from a
clean source. Only column expressions are used; no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm import quantile_sketch
from tillroll.llm.columns import (
    WORD_PATTERN,
    let,
    text_hash,
    text_or_empty,
    drop_rejected,
    extract_words,
)
from tillroll.llm.tables import read_table
from tillroll.operators.lookup import Lookup
from tillroll.sources.folders import materialize

GROUP_COLUMNS = ["lang", "source"]
SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 5

# Base rules: shorter or more repetitive texts are not useful, regardless of source.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class QualityMetric(NamedTuple):
    """A per-text count or ratio of counts, and whether it has a lower and/or upper bound.

    ``min_spread`` is a floor on the IQR. Most texts contain no symbols, so without it a single
    symbol would make a text an outlier.
    """

    count: str
    per: str | None
    min_spread: float
    low: bool = False
    high: bool = True

    def value(self) -> Column:
        """Return the metric value, or null if the denominator is zero (no words or lines)."""
        return try_divide(self.count, col(self.per) if self.per else lit(1))


QUALITY_METRICS = {
    "length": QualityMetric("n_words", None, 50, low=True, high=False),
    "word_length": QualityMetric("word_chars", "n_words", 0.6, low=True),
    "symbols": QualityMetric("n_symbols", "word_chars", 0.01),
    "repeated_lines": QualityMetric("n_dup_lines", "n_lines", 0.125),
    "repeated_words": QualityMetric("n_repeat_words", "n_words", 0.06),
}


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Materialize each row's key, group columns and text counts. Null text yields zero counts."""
    metrics = docs.select(
        "doc_id",
        text_hash(),
        *GROUP_COLUMNS,
        _compute_text_counts(text_or_empty()).alias("counts"),
    )
    return materialize(
        metrics.select("doc_id", "text_hash", *GROUP_COLUMNS, "counts.*")
    )


def build_metric_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and ``measure``. Union results to merge them."""
    values = metrics.select(
        *GROUP_COLUMNS,
        *[metric.value().alias(name) for name, metric in QUALITY_METRICS.items()],
    )
    unpivoted = values.unpivot(GROUP_COLUMNS, list(QUALITY_METRICS), "measure", "value")
    return quantile_sketch.build_sketch(
        unpivoted, col("value"), [*GROUP_COLUMNS, "measure"]
    )


def compute_adaptive_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3, min_docs: int = 100
) -> DataFrame:
    """Return ``fences``, each metric's ``low`` and ``high`` bounds, per language and source.

    The bounds lie ``iqr_multiplier`` IQRs outside the quartiles. A group with fewer than
    ``min_docs`` documents falls back to its language's merged sketches, and a language with too
    few falls back to the whole corpus. A null language or source is treated as a regular value.
    """
    sketches = materialize(sketches.withColumn("corpus", lit(True)))

    def compute_bounds(
        group_columns: Sequence[str], output_column: str, min_size: int
    ) -> DataFrame:
        probabilities = {"lower": 0.25, "upper": 0.75}
        quartiles = quantile_sketch.estimate_quantiles(
            sketches, probabilities, [*group_columns, "measure"]
        )
        bounds = struct(
            *[_compute_iqr_bounds(name, iqr_multiplier) for name in QUALITY_METRICS]
        )
        return quartiles.groupBy(*group_columns).agg(
            when(F.max("size") >= min_size, bounds).alias(output_column)
        )

    groups = materialize(compute_bounds(["corpus", *GROUP_COLUMNS], "own", min_docs))
    for key, min_size in (("lang", min_docs), ("corpus", 0)):
        groups = Lookup(compute_bounds([key], f"of_{key}", min_size), [key]).attach(
            groups
        )
    return groups.select(
        *GROUP_COLUMNS, coalesce("own", "of_lang", "of_corpus").alias("fences")
    )


def apply_quality_rules(
    metrics: DataFrame, thresholds: DataFrame | None = None
) -> DataFrame:
    """Add the columns ``base_failed``, ``outside`` (names of out-of-bounds metrics) and ``kept``.

    By default, thresholds are computed from the input documents. Bounds are inclusive, and groups
    missing from ``thresholds`` are checked against the base rules only.
    """
    if thresholds is None:
        thresholds = compute_adaptive_thresholds(build_metric_sketches(metrics))
    violations = []
    for name, metric in QUALITY_METRICS.items():
        value = metric.value()
        bounds = col("fences")[name]
        violations.append(
            when((value < bounds["low"]) | (value > bounds["high"]), name)
        )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    evaluated = (
        Lookup(thresholds, GROUP_COLUMNS)
        .attach(metrics, "left")
        .select(
            *metrics.columns,
            ((col("n_words") < MIN_WORDS) | is_repetitive).alias("base_failed"),
            array_compact(array(*violations)).alias("outside"),
        )
    )
    return evaluated.withColumn("kept", ~col("base_failed") & (size("outside") == 0))


def filter_by_thresholds(
    docs: DataFrame, thresholds: DataFrame | None = None
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with all columns. Null and empty texts are
    dropped, duplicate rows get the same result, and empty input yields empty output."""
    return drop_rejected(
        docs,
        apply_quality_rules(compute_document_metrics(docs), thresholds),
        ~col("kept"),
    )


def _compute_iqr_bounds(name: str, iqr_multiplier: float) -> Column:
    metric = QUALITY_METRICS[name]
    q1, q3 = (F.max(when(col("measure") == name, col(q))) for q in ("lower", "upper"))
    margin = iqr_multiplier * greatest(q3 - q1, lit(metric.min_spread))
    lower_bound = when(lit(metric.low), q1 - margin).alias("low")
    return struct(lower_bound, when(lit(metric.high), q3 + margin).alias("high")).alias(
        name
    )


def _compute_text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(text)
            - length(regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        ngram_text = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(ngram_text.alias("words"), start.alias("at"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                *[get(ngrams, index + offset)["words"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(duplicate_starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(duplicate_starts, count_newly_covered),
            lit(0),
            lambda acc, x: acc + x,
        )

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
        .when(size(array_distinct(hashes)) == size(starts), 0).otherwise(
            let(
                let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and apply its group's quality rules."""
    evaluated = apply_quality_rules(
        compute_document_metrics(read_table(spark, data_dir, "documents"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    violations = array_join("outside", ",").alias("outside")
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", violations)

"""Find training documents that contain benchmark passages, using a positional index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
)

from tillroll.llm.columns import DOCUMENT_KEY, let, text_or_empty, drop_rejected
from tillroll.llm.positional_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
    extract_terms,
)
from tillroll.llm.tables import read_table
from tillroll.sources.folders import materialize

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the ``terms`` of each sliding window of ``size`` words; a shorter item yields one."""

    def build_windows(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(terms) - size + 1, lit(1)))
        return transform(starts, lambda start: F.slice(terms, start, size))

    window_terms = explode(let(extract_terms(text_or_empty()), build_windows))
    return benchmark.select("item_id", window_terms.alias("terms"))


def contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure benchmark overlap for each document in a materialized index.

    Returns the document key, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``. A word is a hit if
    it falls within a match of a benchmark window, allowing up to ``slop`` intervening words.
    ``spans`` holds the matched ranges as word offsets. Documents and items without words never
    match. Items with a null ID count towards hits but are omitted from ``item_ids``, which is
    deduplicated.
    """
    matches = find_phrases(
        index, build_benchmark_windows(benchmark, window_words), slop, merged=True
    )
    hits = matches.groupBy("segment", "ordinal").agg(
        collect_set("item_id").alias("item_ids"),
        collect_set(struct("start", "end")).alias("spans"),
    )
    item_ids, spans = (
        sort_array(coalesce(name, array())).alias(name)
        for name in ("item_ids", "spans")
    )
    joined = get_indexed_documents(index).join(
        materialize(hits), ["segment", "ordinal"], "left"
    )
    return joined.select(
        *DOCUMENT_KEY,
        "n_words",
        _count_covered_positions(spans).alias("n_hit"),
        item_ids,
        spans
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match the benchmark, preserving all columns. An empty benchmark drops none."""
    results = contamination(
        materialize(build_index(docs)), benchmark, window_words, slop
    )
    return drop_rejected(docs, results, F.size("spans") > 0)


def _count_covered_positions(spans: Column) -> Column:
    """Count the distinct positions covered by a sorted array of spans."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("end")
        )

    def add_span(acc: Column, span: Column) -> Column:
        start, end = (greatest(span[bound], acc["end"]) for bound in ("start", "end"))
        return make_state(acc["covered"] + end - start, end)

    return aggregate(spans, make_state(lit(0), lit(0)), add_span)["covered"]


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the count and hash of matched items."""
    index = materialize(build_index(read_table(spark, data_dir, "documents")))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )

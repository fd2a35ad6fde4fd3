"""Test quality metrics against a brute-force reference, and per-group thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.llm.support import (
    create_df,
    prose,
    read_rows,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, rows
from tillroll.llm import quantile_sketch
from tillroll.llm.quality_rules import (
    apply_quality_rules,
    filter_by_thresholds,
    compute_document_metrics,
    run_quality_rules,
)


def brute_force_quality_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)


def test_metrics_match_brute_force_without_python_udfs(spark, corpus, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: plans.append(get_physical_plan(df)) or original_init(self, df),
    )
    result_df = run_quality_rules(spark, corpus)
    actual = rows(result_df)
    expected = [
        brute_force_quality_metrics(*doc[:2]) for doc in read_rows(corpus, "documents")
    ]
    assert [row[:7] for row in actual] == rows(expected)
    assert not any(failed and kept for *_, failed, kept, _ in actual)
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*plans, get_physical_plan(result_df)]
    )


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_corpus):
    kept_by_doc_id = dict(
        rows(run_quality_rules(spark, sample_corpus).select("doc_id", "kept"))
    )
    labels = read_rows(sample_corpus, "labels")
    assert (
        np.mean([kept_by_doc_id[doc_id] for doc_id, is_good, _ in labels if is_good])
        > 0.95
    )
    assert (
        np.mean(
            [kept_by_doc_id[doc_id] for doc_id, is_good, _ in labels if not is_good]
        )
        < 0.1
    )


def test_thresholds_are_per_source_with_language_fallback(spark, as_if_large):
    def make_symbol_heavy_text(seed):
        return prose(seed, 80).replace(" ", "* ")

    docs = [(n, prose(n, 80), "en", "news") for n in range(400)]
    docs += [(1000 + n, make_symbol_heavy_text(n), None, "forum") for n in range(110)]
    docs += [
        (-1, make_symbol_heavy_text("a"), "en", "news"),
        (-2, make_symbol_heavy_text("b"), "en", "tiny"),
    ]
    docs += [
        (-3, make_symbol_heavy_text("c"), None, None),
        (-4, make_symbol_heavy_text("d"), "rare", "tiny"),
    ]
    result_df = apply_quality_rules(compute_document_metrics(create_df(spark, docs)))
    rejected_df = result_df.filter("NOT kept").select("doc_id", "outside")
    assert rows(rejected_df) == [
        (-4, ["symbols"]),
        (-2, ["symbols"]),
        (-1, ["symbols"]),
    ]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs_df = create_df(
        spark,
        [(1, prose(1, 50)), (1, prose(1, 50)), (1, "short"), (None, prose(2, 50))],
    )
    docs_df = with_conflicting_columns(docs_df)
    filtered_df = filter_by_thresholds(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df.select("doc_id", "goes")) == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]


def test_merged_sketches_approximate_overall_quantiles(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 4) for _ in range(1700)]
    values_df = spark.createDataFrame(
        [(i % 7, 1, x) for i, x in enumerate(values)], ["day", "g", "x"]
    )
    daily_sketches_df = quantile_sketch.build_sketch(values_df, col("x"), ["day", "g"])
    probabilities = {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    (actual,) = rows(
        quantile_sketch.estimate_quantiles(daily_sketches_df, probabilities, ["g"])
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert actual == pytest.approx(
        (1, 2000, *exact), rel=quantile_sketch.RELATIVE_ERROR
    )

"""Tests for the boosted-tree quality classifier and its accuracy on held-out documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_df, prose, read_rows, with_conflicting_columns
from tests.support import rows
from tillroll.llm.boosting import fit_boosted_trees
from tillroll.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    run_quality_classifier,
)
from tillroll.llm.text_statistics import compute_text_statistics


def held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0


def test_trees_learn_interaction_and_vectorized_predict_matches_loop():
    examples = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((examples[:, 0] > 0.5) ^ (examples[:, 2] > -0.5)).astype(float)
    model = fit_boosted_trees(examples[:2000], labels[:2000])
    predicted = model.predict(examples[2000:])
    assert np.mean((predicted > 0.5) == labels[2000:]) > 0.96

    def traverse_tree(example, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if example[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(*model[1:]))
    leaf_sums = [
        sum(traverse_tree(example, *tree) for tree in trees)
        for example in examples[2000:2020]
    ]
    assert predicted[:20] == pytest.approx(
        1 / (1 + np.exp(-model.prior - np.array(leaf_sums)))
    )


def test_text_statistics_match_known_values():
    stats = compute_text_statistics(pa.array(["", "Go go go\nGo go go\nend #1."]))
    assert not any(values[0] for values in stats.values())
    expected = {"repeated_lines": 1 / 3, "closed_lines": 1 / 3, "top_word": 4 / 8}
    expected |= {"repeated_words": 4 / 8, "repeated_2_grams": 2 / 7, "capitals": 2 / 25}
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)


def test_scores_every_row_and_meets_held_out_accuracy(spark, corpus, sample_corpus):
    scored = rows(run_quality_classifier(spark, corpus))
    expected = [(doc[0], held_out(doc[0])) for doc in read_rows(corpus, "documents")]
    assert [row[:2] for row in scored] == rows(expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scored
    )
    if corpus == sample_corpus:
        predicted = {
            doc_id: prediction
            for doc_id, is_held_out, _, prediction in scored
            if is_held_out
        }
        labels = [
            label for label in read_rows(corpus, "labels") if label[0] in predicted
        ]
        assert (
            np.mean([predicted[doc_id] == quality for doc_id, quality, _ in labels])
            > 0.96
        )


def test_training_ignores_held_out_labels_and_filter_preserves_columns(spark):
    texts = [(n, prose(n, 60) if n % 2 else "buy now " * 30) for n in range(200)]
    docs = with_conflicting_columns(create_df(spark, texts))
    models = [
        fit_quality_model(docs, create_df(spark, labels, "labels"), max_examples=60)
        for labels in (
            [(n, n % 2) for n in range(200)],
            [(n, (n + held_out(n)) % 2) for n in range(200)],
        )
    ]
    assert all(np.array_equal(left, right) for left, right in zip(*models))
    filtered_df = filter_by_quality(docs, models[0])
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df.select("doc_id", "score")) == [
        (n, "mine") for n in range(1, 200, 2)
    ]


def test_keeps_all_documents_and_warns_without_labels(spark, caplog):
    docs = create_df(spark, [(1, None), (2, "text")])
    assert (
        filter_by_quality(
            docs, fit_quality_model(docs, create_df(spark, [], "labels"))
        ).count()
        == 2
    )
    assert "no labelled document" in caplog.text

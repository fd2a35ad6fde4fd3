"""Score document quality with boosted trees trained on text statistics.

Scores depend only on the text. Features are computed on the executors; the model is trained on a
bounded sample and then scores each row within its partition, without a shuffle.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32

from tillroll.llm.arrays import list_array
from tillroll.llm.boosting import TreeEnsemble, fit_boosted_trees
from tillroll.llm.samples import bounded_sample
from tillroll.llm.tables import read_table
from tillroll.llm.text_statistics import compute_text_statistics
from tillroll.llm.words import limit_arrow_batch_size, map_texts

log = logging.getLogger(__name__)

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.3
FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TreeEnsemble:
    """Fit a model to ``labels.quality`` on at most ``max_examples`` non-holdout documents.

    Sampling uses a hash of the id, so it is deterministic. Null ids and labels are ignored, and
    multiple labels for the same id are averaged. If there are no training examples, a warning is
    logged and every text scores 0.5.
    """
    train_labels = labels.dropna(subset=["doc_id", "quality"]).filter(~is_held_out())
    mean_labels = train_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sample = bounded_sample(
        mean_labels, col("doc_id"), max_examples, mean_labels.count()
    )
    features = map_texts(col("text"), _compute_feature_lists, "array<double>")
    examples = (
        limit_arrow_batch_size(docs)
        .select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "label", features.alias("statistics"))
        .groupBy("doc_id", "label")
        # Deduplicate to one training example per id.
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not examples.num_rows:
        log.warning(
            "no labelled document to learn quality from; every text will score 0.5"
        )
    return fit_boosted_trees(
        np.array(examples["statistics"].to_pylist()), examples["label"].to_numpy()
    )


def quality_score(model: TreeEnsemble, text: Column) -> Column:
    """Return the probability that the full text is high quality. Null is scored as empty text."""
    return map_texts(
        text, lambda texts: pa.array(model.predict(_compute_features(texts))), "double"
    )


def filter_by_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score rows independently and keep those scoring at least ``min_score``, with all columns."""
    return limit_arrow_batch_size(docs).filter(
        quality_score(model, col("text")) >= min_score
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _compute_feature_lists(texts: pa.Array) -> pa.Array:
    features = _compute_features(texts)
    return list_array(np.arange(len(texts) + 1) * features.shape[1], features.ravel())


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on four of the five label folds and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    score = quality_score(model, col("text")).alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))

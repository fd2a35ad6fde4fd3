"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. All but the last preserve the ``documents`` schema. Every stage accepts nulls, empty
texts, duplicate rows and an empty table, and handles them as documented by its operator.

    spark-submit corpus_pipeline.py --corpus corpus --output out/sequences
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.packing import assemble_sequences, pack_documents
from tillroll.llm.quality_classifier import fit_quality_model, filter_by_quality
from tillroll.llm.secret_scan import fit_secret_tagger, redact_secrets
from tillroll.llm.simhash import deduplicate_by_group, group_near_duplicates
from tillroll.llm.tables import read_table
from tillroll.session import build_session
from tillroll.sources.folders import materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(docs, fit_quality_model(training_docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return deduplicate_by_group(docs, group_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No rows are dropped."""
    redacted = redact_secrets(docs, fit_secret_tagger(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into 16-bit ids and assign each piece a sequence and an offset."""
    return pack_documents(docs, id_bytes=2)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed pieces with their token ids.

    Each stage's output is materialized as Parquet and deleted once the next stage completes.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = PIPELINE_STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(PIPELINE_STAGES))


def main(arguments: Sequence[str] | None = None) -> None:
    """Write a corpus as training sequences, one per row, into a Parquet folder that is new."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="the folder to create")
    args = parser.parse_args(arguments)
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()

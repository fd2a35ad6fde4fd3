"""Readers for the three Parquet source tables. Each may be a single file or a folder of files.

``invoice_lines`` contains the historical export as unparsed strings, ``feed_lines`` contains the
lines that arrived after the export, and ``csv_files`` contains the raw bytes of delivered files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import build_stream_reader
from tillroll.sources.schema import DELIVERY_SCHEMA, FEED_SCHEMA, RAW_LINE_SCHEMA


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the historical export."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(
        f"{data_dir}/invoice_lines.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed lines received so far, with their chunk ID and arrival timestamp."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/feed_lines.parquet")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files, one row per file."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{data_dir}/csv_files.parquet")


def stream_feed(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the ``feed_lines`` table as a stream, picking up new files as they arrive."""
    return _stream_table(spark, data_dir, "feed_lines", FEED_SCHEMA, files_per_batch)


def stream_deliveries(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the ``csv_files`` table as a stream, picking up new files as they arrive."""
    return _stream_table(spark, data_dir, "csv_files", DELIVERY_SCHEMA, files_per_batch)


def _stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    glob = f"{data_dir}/{{{table_name}.parquet}}"
    return build_stream_reader(spark, files_per_batch).schema(schema).parquet(glob)

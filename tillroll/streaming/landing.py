"""Ingest incoming lines into landing tables: raw, validated by streaming rules, or fully cleaned."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans.cleaning.lines import clean_lines, stream_counted_lines
from tillroll.plans.deliveries.scan import parse_lines_by_position
from tillroll.sources.bucketed import BucketedTable
from tillroll.sources.folders import resolve_output_folder
from tillroll.sources.line_store import CLEAN_LINE_SCHEMA
from tillroll.sources.schema import LINE_COLUMNS
from tillroll.sources.tables import stream_deliveries, stream_feed
from tillroll.streaming.running import (
    DRAIN_TRIGGER,
    LIVE_TRIGGER,
    TriggerConfig,
    append_to_folder,
    for_each_batch,
)


def ingest_files(
    files_df: DataFrame, job_dir: str, trigger: TriggerConfig = LIVE_TRIGGER
) -> DataFrame:
    """Append each delivered file's lines exactly once, as raw strings with the fixed schema."""
    return append_to_folder(parse_lines_by_position(files_df), job_dir, trigger)


def ingest_valid_lines(
    feed_df: DataFrame, job_dir: str, trigger: TriggerConfig = LIVE_TRIGGER
) -> DataFrame:
    """Append the lines that pass streaming validation, with their unrounded ``amount``."""
    return append_to_folder(
        cast_decimals_to_double(stream_counted_lines(feed_df)), job_dir, trigger
    )


def ingest_clean_lines(
    feed_df: DataFrame, job_dir: str, trigger: TriggerConfig = LIVE_TRIGGER
) -> DataFrame:
    """Append the lines that pass batch cleaning, dropping duplicates however late they arrive.

    The query is stateless: each micro-batch is deduplicated against the matching table buckets.
    """
    table = BucketedTable(
        feed_df.sparkSession, f"{job_dir}/table", CLEAN_LINE_SCHEMA, LINE_COLUMNS
    )

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        table.admit(clean_lines(batch_df), batch_id)

    for_each_batch(
        feed_df.select(*LINE_COLUMNS), "append", append_new_lines, job_dir, trigger
    )
    return cast_decimals_to_double(table.read())


def run_stream_scan_csv(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Stream the table of delivered files into a landing folder of raw lines."""
    job_dir = resolve_output_folder(spark, output_root, "landed_files")
    return ingest_files(stream_deliveries(spark, data_dir), job_dir, trigger)


def run_stream_valid_lines(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Stream the feed table into a landing folder of the valid lines used in streaming metrics."""
    job_dir = resolve_output_folder(spark, output_root, "landed_valid_lines")
    return ingest_valid_lines(
        stream_feed(spark, data_dir).drop("arrived_at"), job_dir, trigger
    )


def run_stream_clean_lines(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Stream the feed table into a landing folder of deduplicated clean lines."""
    job_dir = resolve_output_folder(spark, output_root, "landed_clean_lines")
    return ingest_clean_lines(stream_feed(spark, data_dir), job_dir, trigger)

"""Monitor feed health: volume, rejected lines and arrival delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from tillroll.functions.dates import utc_day, utc_hour
from tillroll.plans.cleaning.lines import is_valid_for_streaming, parse_lines
from tillroll.sources.folders import resolve_output_folder
from tillroll.sources.tables import stream_feed
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.running import (
    DRAIN_TRIGGER,
    LIVE_TRIGGER,
    SMALL_STATE_SETTINGS,
    TriggerConfig,
    for_each_batch,
)

COLUMNS = """
    arrival_hour timestamp, line_count bigint, rejected_lines bigint, undated_lines bigint,
    late_lines bigint, early_lines bigint, max_delay int
"""


def health_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the output table of ``track_feed_health``."""
    return VersionedTable(spark, f"{job_dir}/table", COLUMNS, ["arrival_hour"])


def track_feed_health(
    feed_df: DataFrame, job_dir: str, trigger: TriggerConfig = LIVE_TRIGGER
) -> DataFrame:
    """Maintain metrics per ``arrived_at`` hour. Delay is in calendar days since the invoice date."""
    table = health_table(feed_df.sparkSession, job_dir)
    delay_days = col("delay")
    hourly_metrics_df = (
        parse_lines(feed_df)
        .withColumn("delay", datediff(utc_day("arrived_at"), utc_day()))
        .groupBy(utc_hour("arrived_at").alias("arrival_hour"))
        .agg(
            count("*").alias("line_count"),
            count_if(~is_valid_for_streaming()).alias("rejected_lines"),
            count_if(col("invoice_date").isNull()).alias("undated_lines"),
            count_if(delay_days > 0).alias("late_lines"),
            count_if(delay_days < 0).alias("early_lines"),
            F.max(delay_days).alias("max_delay"),
        )
    )
    for_each_batch(
        hourly_metrics_df,
        "update",
        table.upsert,
        job_dir,
        trigger,
        SMALL_STATE_SETTINGS,
    )
    return table.read()


def run_stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Stream the feed table into hourly volume, rejection and delay metrics."""
    job_dir = resolve_output_folder(spark, output_root, "live_feed_health")
    return track_feed_health(stream_feed(spark, data_dir), job_dir, trigger)

"""Streaming revenue aggregations by country, by day and by customer segment.

Lines are filtered by the streaming cleaning rules. Their unrounded amounts are summed exactly,
and totals are rounded to cents only when they are published.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillroll.functions.dates import utc_day
from tillroll.functions.money import round_to_cents
from tillroll.plans.cleaning.lines import load_clean_history, stream_counted_lines
from tillroll.plans.customers.rfm import rfm_segments
from tillroll.sources.bucketed import BucketedTable
from tillroll.sources.folders import materialize, resolve_output_folder
from tillroll.sources.tables import stream_feed
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.running import (
    DRAIN_TRIGGER,
    LIVE_TRIGGER,
    SMALL_STATE_SETTINGS,
    PublishCallback,
    TriggerConfig,
    for_each_batch,
)

TOTALS_SCHEMA = "revenue double, transactions bigint"
GUEST, UNSEGMENTED = "Guest", "Unsegmented"


def country_revenue_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the output table of ``track_revenue_by_country``; readable while the job is down."""
    return VersionedTable(spark, f"{job_dir}/table", f"country string, {TOTALS_SCHEMA}")


def daily_revenue_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the output table of ``track_daily_revenue``."""
    schema = f"sale_day date, country string, {TOTALS_SCHEMA}"
    return VersionedTable(spark, f"{job_dir}/table", schema, ["sale_day", "country"])


def segment_revenue_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the output table of ``track_revenue_by_segment``; ``amount`` is the unrounded sum."""
    schema = f"segment string, {TOTALS_SCHEMA}, amount decimal(38,10)"
    return VersionedTable(spark, f"{job_dir}/table", schema)


def track_revenue_by_country(
    feed_df: DataFrame,
    job_dir: str,
    trigger: TriggerConfig = LIVE_TRIGGER,
    on_publish: PublishCallback | None = None,
) -> DataFrame:
    """Maintain running revenue and line counts per country, publishing all totals every batch."""
    table = country_revenue_table(feed_df.sparkSession, job_dir)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df, batch_id)
        if on_publish:
            on_publish(table.read())

    totals_df = (
        stream_counted_lines(feed_df)
        .groupBy("country")
        .agg(*_build_revenue_aggregates())
    )
    for_each_batch(
        totals_df, "complete", publish_batch, job_dir, trigger, SMALL_STATE_SETTINGS
    )
    return table.read()


def resume_revenue_by_country(
    feed_df: DataFrame, job_dir: str, trigger: TriggerConfig = LIVE_TRIGGER
) -> DataFrame:
    """Resume ``track_revenue_by_country`` and return the totals before and after the restart."""
    snapshot_df = country_revenue_table(feed_df.sparkSession, job_dir).read()
    # Materialize the snapshot first, because an interrupted batch is rewritten on restart.
    snapshot_df = materialize(
        snapshot_df.toDF("country", "revenue_at_stop", "transactions_at_stop")
    )
    return snapshot_df.join(
        track_revenue_by_country(feed_df, job_dir, trigger), "country", "right"
    ).fillna(0)


def track_daily_revenue(
    feed_df: DataFrame, job_dir: str, trigger: TriggerConfig = LIVE_TRIGGER
) -> DataFrame:
    """Upsert revenue per invoice day and country; late-arriving lines update their invoice day."""
    table = daily_revenue_table(feed_df.sparkSession, job_dir)
    lines_df = stream_counted_lines(feed_df, dates=True)
    totals_df = lines_df.groupBy(utc_day().alias("sale_day"), "country").agg(
        *_build_revenue_aggregates()
    )
    for_each_batch(
        totals_df, "update", table.upsert, job_dir, trigger, SMALL_STATE_SETTINGS
    )
    return table.read()


def track_revenue_by_segment(
    feed_df: DataFrame,
    segments_df: DataFrame,
    job_dir: str,
    trigger: TriggerConfig = LIVE_TRIGGER,
) -> DataFrame:
    """Aggregate streaming revenue by the segments of a stored ``rfm_segments`` table.

    Lines without a customer are labeled "Guest", and customers without a segment "Unsegmented".
    A stream-static join would scan the large customer table on every trigger, so the segments are
    bucketed by customer at job start and each micro-batch reads only its customers' buckets.
    """
    spark = feed_df.sparkSession
    table = segment_revenue_table(spark, job_dir)
    segments_schema = "customer_id string, segment string"
    segments_table = BucketedTable(
        spark, f"{job_dir}/segments", segments_schema, ["customer_id"]
    )
    segments_table.replace(segments_df)
    sum_exprs = [
        F.sum("amount").alias("amount"),
        F.sum("transactions").alias("transactions"),
    ]
    default_segment = when(col("customer_id").isNull(), GUEST).otherwise(UNSEGMENTED)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        customer_totals_df = batch_df.groupBy("customer_id").agg(*sum_exprs)
        increment_df = customer_totals_df.join(
            segments_table.near(batch_df), "customer_id", "left"
        ).select(
            coalesce("segment", default_segment).alias("segment"),
            "amount",
            "transactions",
        )
        previous_totals_df = table.read(before=batch_id).select(*increment_df.columns)
        totals_df = (
            increment_df.unionByName(previous_totals_df)
            .groupBy("segment")
            .agg(*sum_exprs)
        )
        table.replace(
            totals_df.withColumn("revenue", round_to_cents(col("amount"))), batch_id
        )

    lines_df = stream_counted_lines(feed_df).select(
        "customer_id", "amount", lit(1).alias("transactions")
    )
    for_each_batch(lines_df, "append", publish_batch, job_dir, trigger)
    return table.read().drop("amount")


def _build_revenue_aggregates() -> list[Column]:
    return [
        round_to_cents(F.sum("amount")).alias("revenue"),
        count("*").alias("transactions"),
    ]


def run_stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Stream the feed table and aggregate revenue per invoice day and country."""
    job_dir = resolve_output_folder(spark, output_root, "live_daily_revenue")
    return track_daily_revenue(stream_feed(spark, data_dir), job_dir, trigger)


def run_stream_revenue_by_segment(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Stream the feed table and aggregate revenue by RFM segments computed from the history."""
    segments_df = rfm_segments(load_clean_history(spark, data_dir))
    job_dir = resolve_output_folder(spark, output_root, "live_revenue_by_segment")
    return track_revenue_by_segment(
        stream_feed(spark, data_dir), segments_df, job_dir, trigger
    )

"""Detect mistyped prices in incoming lines while the order can still be corrected."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_decimals_to_double
from tillroll.functions.parsing import PRICE_TYPE
from tillroll.operators.lookup import Lookup
from tillroll.plans.cleaning.lines import load_clean_history, clean_lines
from tillroll.plans.products.prices import is_price_outlier, compute_median_prices
from tillroll.sources.folders import resolve_output_folder
from tillroll.sources.line_store import CLEAN_LINE_SCHEMA
from tillroll.sources.schema import LINE_COLUMNS
from tillroll.sources.tables import stream_feed
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.running import (
    DRAIN_TRIGGER,
    LIVE_TRIGGER,
    TriggerConfig,
    for_each_batch,
)


def price_alert_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the output table of ``track_price_alerts``."""
    schema = f"{CLEAN_LINE_SCHEMA}, median_price {PRICE_TYPE}"
    return VersionedTable(spark, f"{job_dir}/table", schema, LINE_COLUMNS)


def track_price_alerts(
    feed_df: DataFrame,
    medians_df: DataFrame,
    job_dir: str,
    trigger: TriggerConfig = LIVE_TRIGGER,
) -> DataFrame:
    """Record incoming clean lines whose price is an outlier for their stock code.

    ``medians_df`` is the output of ``compute_median_prices``. The table is keyed by all line
    columns, so replays create no duplicate alerts and the query is stateless.
    """
    table = price_alert_table(feed_df.sparkSession, job_dir)
    median_lookup = Lookup(medians_df, ["stock_code"])

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            median_lookup.attach(clean_lines(batch_df)).filter(is_price_outlier()),
            batch_id,
        )

    for_each_batch(
        feed_df.select(*LINE_COLUMNS), "append", upsert_alerts, job_dir, trigger
    )
    return cast_decimals_to_double(table.read())


def run_stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Stream the feed table and flag price outliers against historical median prices."""
    medians_df = compute_median_prices(load_clean_history(spark, data_dir))
    job_dir = resolve_output_folder(spark, output_root, "live_price_alerts")
    return track_price_alerts(
        stream_feed(spark, data_dir), medians_df, job_dir, trigger
    )

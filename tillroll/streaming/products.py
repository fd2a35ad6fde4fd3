"""Streaming top products: exact by revenue, or approximate by line count with bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit

from tillroll.functions.money import MONEY_TYPE, cast_decimals_to_double, round_to_cents
from tillroll.operators.top import get_top_n
from tillroll.plans.cleaning.lines import drop_missing_stock_codes, stream_counted_lines
from tillroll.plans.products.bestsellers import PRODUCT_KEYS
from tillroll.sources.folders import resolve_output_folder
from tillroll.sources.tables import stream_feed
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.running import (
    DRAIN_TRIGGER,
    LARGE_STATE_SETTINGS,
    LIVE_TRIGGER,
    TriggerConfig,
    for_each_batch,
)

TOP_PRODUCTS_SCHEMA = f"""
    stock_code string, description string, revenue {MONEY_TYPE}, quantity bigint, pos int
"""
FREQUENT_PRODUCTS_SCHEMA = (
    "stock_code string, estimated_lines bigint, total_lines bigint"
)

# The sketch overcounts a stock code by at most 0.022% of all lines and never undercounts. A 0.15%
# threshold therefore reports every code with a share of at least 0.2% and none below 0.1%.
MAX_TRACKED_CODES = 10_000
MIN_REPORTED_SHARE = 0.0015
MAX_REPORTED_CODES = 1_000


def top_products_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the output table of ``track_top_products``."""
    return VersionedTable(spark, f"{job_dir}/table", TOP_PRODUCTS_SCHEMA)


def frequent_products_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the output table of ``track_frequent_products``."""
    return VersionedTable(spark, f"{job_dir}/table", FREQUENT_PRODUCTS_SCHEMA)


def track_top_products(
    feed_df: DataFrame, job_dir: str, trigger: TriggerConfig = LIVE_TRIGGER, n: int = 10
) -> DataFrame:
    """Maintain the top ``n`` products by cumulative revenue since the stream started.

    Revenue never decreases, so the only candidates are the previous top ``n`` and the top ``n``
    products updated in the micro-batch. All other totals remain in the state store, unread.
    """
    table = top_products_table(feed_df.sparkSession, job_dir)

    def update_top_products(updates_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            get_top_n(updates_df, n, "revenue", PRODUCT_KEYS)
            .unionByName(table.read(before=batch_id))
            .groupBy(*PRODUCT_KEYS)
            .agg(F.max("revenue").alias("revenue"), F.max("quantity").alias("quantity"))
        )
        table.replace(get_top_n(candidates_df, n, "revenue", PRODUCT_KEYS), batch_id)

    totals_df = (
        stream_counted_lines(feed_df)
        .groupBy(*PRODUCT_KEYS)
        .agg(
            round_to_cents(F.sum("amount")).alias("revenue"),
            F.sum("quantity").alias("quantity"),
        )
    )
    for_each_batch(
        totals_df, "update", update_top_products, job_dir, trigger, LARGE_STATE_SETTINGS
    )
    return cast_decimals_to_double(table.read())


def track_frequent_products(
    feed_df: DataFrame, job_dir: str, trigger: TriggerConfig = LIVE_TRIGGER
) -> DataFrame:
    """Track the most frequent stock codes, using a single frequent-items sketch as state.

    Each task builds a partial sketch of its lines, which is then merged into the stored sketch.
    """
    table = frequent_products_table(feed_df.sparkSession, job_dir)
    sketch = call_function(
        "approx_top_k",
        col("stock_code"),
        lit(MAX_REPORTED_CODES),
        lit(MAX_TRACKED_CODES),
    )
    frequent_products_df = (
        drop_missing_stock_codes(stream_counted_lines(feed_df))
        .agg(sketch.alias("codes"), count("*").alias("total_lines"))
        .select(inline("codes").alias("stock_code", "estimated_lines"), "total_lines")
        .filter(col("estimated_lines") >= col("total_lines") * MIN_REPORTED_SHARE)
    )
    for_each_batch(frequent_products_df, "complete", table.replace, job_dir, trigger)
    return table.read()


def run_stream_top_products(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Stream the feed table and maintain the top ten products by revenue."""
    job_dir = resolve_output_folder(spark, output_root, "live_top_products")
    return track_top_products(stream_feed(spark, data_dir), job_dir, trigger)


def run_approx_frequent_products(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Stream the feed table and estimate line counts for the most frequent stock codes."""
    job_dir = resolve_output_folder(spark, output_root, "live_frequent_products")
    return track_frequent_products(stream_feed(spark, data_dir), job_dir, trigger)

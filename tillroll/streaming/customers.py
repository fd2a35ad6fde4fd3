"""Bootstrap a customer table from historical data and update it incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillroll.functions.money import MONEY_TYPE, cast_decimals_to_double
from tillroll.plans.cleaning.lines import clean_lines
from tillroll.plans.customers.rfm import compute_customer_totals
from tillroll.session import CONCURRENT_WRITER_SETTINGS, overridden, run_concurrently
from tillroll.sources.bucketed import BucketedTable
from tillroll.sources.folders import (
    materialize,
    resolve_output_folder,
    short_lived_work_tables,
)
from tillroll.sources.line_store import PARSED_LINE_SCHEMA
from tillroll.sources.schema import LINE_COLUMNS
from tillroll.sources.tables import read_history, stream_feed
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.running import (
    DRAIN_TRIGGER,
    LIVE_TRIGGER,
    TriggerConfig,
    for_each_batch,
)

COLUMNS = f"customer_id string, last_purchase timestamp, frequency bigint, monetary {MONEY_TYPE}"
ORDER_KEYS = ["customer_id", "invoice_no"]
ORDER_SCHEMA = "customer_id string, invoice_no string"


def customer_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the output table of ``track_customers``. Version 0 contains only historical data."""
    return VersionedTable(spark, f"{job_dir}/table", COLUMNS, ["customer_id"])


def track_customers(
    feed_df: DataFrame,
    history_df: DataFrame,
    job_dir: str,
    trigger: TriggerConfig = LIVE_TRIGGER,
) -> DataFrame:
    """Maintain each customer's last purchase, order count and spend using batch cleaning rules.

    The feed can replay lines of any age, so deduplication needs the full history. Lines, orders
    and totals are stored in bucketed tables instead of the state store. The first run backfills
    them from the raw ``history_df``; each micro-batch then reads only the buckets it touches.
    """
    spark = feed_df.sparkSession
    output_table = customer_table(spark, job_dir)
    lines_table = BucketedTable(
        spark, f"{job_dir}/lines", PARSED_LINE_SCHEMA, LINE_COLUMNS
    )
    orders_table = BucketedTable(spark, f"{job_dir}/orders", ORDER_SCHEMA, ORDER_KEYS)
    totals_table = BucketedTable(spark, f"{job_dir}/totals", COLUMNS, ["customer_id"])
    if output_table.next_version() == 0:
        with short_lived_work_tables(spark), overridden(
            spark, CONCURRENT_WRITER_SETTINGS
        ):
            # Aggregate before bucketing, while an order's lines are colocated for partial aggregation.
            clean_df = materialize(clean_lines(history_df))
            initial_totals_df = materialize(compute_customer_totals(clean_df))
            backfill_tasks = {
                "lines": lambda: lines_table.replace(clean_df),
                "orders": lambda: orders_table.replace(_get_distinct_orders(clean_df)),
                "totals": lambda: totals_table.replace(initial_totals_df),
            }
            run_concurrently(spark, backfill_tasks)
            output_table.upsert(initial_totals_df, 0)

    def upsert_customers(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        new_lines_df = lines_table.admit(clean_lines(batch_df), version)
        new_orders_df = orders_table.admit(_get_distinct_orders(new_lines_df), version)
        # Totals never decrease, so each customer's maximum values are also the latest.
        previous_df = (
            totals_table.near(new_lines_df, before=version)
            .join(
                new_lines_df.select("customer_id").distinct(),
                "customer_id",
                "left_semi",
            )
            .groupBy("customer_id")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("last_purchase", "frequency", "monetary")
                ]
            )
        )
        updates_df = materialize(
            _merge_customer_totals(previous_df, new_lines_df, new_orders_df)
        )
        totals_table.append(updates_df, version)
        output_table.upsert(updates_df, version)

    for_each_batch(
        feed_df.select(*LINE_COLUMNS), "append", upsert_customers, job_dir, trigger
    )
    return cast_decimals_to_double(output_table.read())


def _get_distinct_orders(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(*ORDER_KEYS).dropna().distinct()


def _merge_customer_totals(
    previous_df: DataFrame, new_lines_df: DataFrame, new_orders_df: DataFrame
) -> DataFrame:
    spend_df = new_lines_df.select("customer_id", "invoice_date", lit(0), "total_price")
    order_counts_df = new_orders_df.select("customer_id", lit(None), lit(1), lit(0))
    return (
        previous_df.union(spend_df)
        .union(order_counts_df)
        .groupBy("customer_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("frequency").alias("frequency"),
            F.sum("monetary").alias("monetary"),
        )
    )


def run_stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Bootstrap the customer table from historical data, then upsert changes from the feed."""
    job_dir = resolve_output_folder(spark, output_root, "live_customers")
    feed_df = stream_feed(spark, data_dir)
    history_df = read_history(spark, data_dir)
    return track_customers(feed_df, history_df, job_dir, trigger)

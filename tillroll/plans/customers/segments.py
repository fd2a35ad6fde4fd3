"""Reports that build on the RFM segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lit, min_by, struct, when

from tillroll.functions.money import cast_decimals_to_double, sum_where
from tillroll.operators.grouping import aggregate_by_key
from tillroll.operators.lookup import Lookup
from tillroll.operators.top import get_top_n_with_ties
from tillroll.plans.cleaning.lines import load_clean_history, clean_history_and_feed
from tillroll.plans.customers.rfm import (
    rfm_measures,
    rfm_segments,
    with_quartile_scores,
    with_segment,
)
from tillroll.plans.products.bestsellers import PRODUCT_KEYS
from tillroll.sources.folders import materialize
from tillroll.sources.tables import read_feed, read_history


def rfm_segments_by_country(lines: DataFrame) -> DataFrame:
    """Segment customers by per-country quartiles, so the domestic market doesn't set the cutoffs.

    Each customer is assigned to the country where they spent most; their measures cover all lines.
    """
    orders = _materialize_order_totals(lines, "country")
    primary_countries = (
        orders.groupBy("customer_id", "country")
        .agg(F.sum("total_price").alias("spend"))
        .groupBy("customer_id")
        .agg(min_by("country", struct(-col("spend"), "country")).alias("country"))
    )
    customers = rfm_measures(orders).join(primary_countries, "customer_id")
    return with_segment(with_quartile_scores(customers, ["country"])).drop("rfm_score")


def compute_rfm_segment_migration(lines: DataFrame) -> DataFrame:
    """Compute customer transitions between segments when the feed is added to the history.

    Expects the output of ``clean_history_and_feed``. ``segment_before`` is null for new customers.
    Both segmentations share one sort.
    """
    orders = _materialize_order_totals(lines, "in_history")
    before = rfm_measures(orders.filter("in_history")).withColumn("after", lit(False))
    after = rfm_measures(orders).withColumn("after", lit(True))
    is_after = col("after")
    spend = col("monetary")
    return (
        with_segment(with_quartile_scores(before.unionByName(after), ["after"]))
        .groupBy("customer_id")
        .agg(
            F.max(when(~is_after, col("segment"))).alias("segment_before"),
            F.max(when(is_after, col("segment"))).alias("segment_after"),
            (sum_where(is_after, spend) - sum_where(~is_after, spend)).alias(
                "added_revenue"
            ),
        )
        .groupBy("segment_before", "segment_after")
        .agg(
            count("*").alias("customers"), F.sum("added_revenue").alias("added_revenue")
        )
    )


def get_top_products_by_segment(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return each segment's top ``n`` products by revenue, including ties, with customer counts."""
    materialized = materialize(
        lines.select(
            "customer_id", "invoice_no", "invoice_date", *PRODUCT_KEYS, "total_price"
        )
    )
    segment_lookup = Lookup(
        rfm_segments(materialized).select("customer_id", "segment"), ["customer_id"]
    )
    enriched = segment_lookup.attach(
        materialized.select("customer_id", *PRODUCT_KEYS, "total_price", "invoice_no")
    )

    def aggregate_sales(sales: DataFrame) -> DataFrame:
        return sales.groupBy("segment", *PRODUCT_KEYS).agg(
            F.sum("total_price").alias("revenue"),
            countDistinct("customer_id").alias("customers"),
        )

    return get_top_n_with_ties(
        aggregate_by_key(enriched, "stock_code", aggregate_sales, materialized),
        n,
        "revenue",
        ["segment"],
    )


def _materialize_order_totals(lines: DataFrame, group_col: str) -> DataFrame:
    """Materialize order totals with line-level column names; they yield the same RFM measures."""
    return materialize(
        lines.groupBy("customer_id", "invoice_no", group_col).agg(
            F.max("invoice_date").alias("invoice_date"),
            F.sum("total_price").alias("total_price"),
        )
    )


def run_rfm_segments_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the customers in the history table relative to others in the same country."""
    return cast_decimals_to_double(
        rfm_segments_by_country(load_clean_history(spark, data_dir))
    )


def run_rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment transitions caused by adding the feed to the history."""
    lines = clean_history_and_feed(
        read_history(spark, data_dir), read_feed(spark, data_dir)
    )
    return cast_decimals_to_double(compute_rfm_segment_migration(lines))


def run_top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top five products by revenue from the history table."""
    return cast_decimals_to_double(
        get_top_products_by_segment(load_clean_history(spark, data_dir))
    )

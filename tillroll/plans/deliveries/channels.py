"""Compare the shop with the second sales channel, whose exports arrive as delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.money import cast_decimals_to_double, sum_where
from tillroll.plans.cleaning.lines import load_clean_history, clean_lines
from tillroll.plans.customers.rfm import rfm_segments
from tillroll.plans.deliveries.scan import lines_by_header
from tillroll.sources.tables import read_deliveries


def compute_channel_overlap(segments: DataFrame, channel_lines: DataFrame) -> DataFrame:
    """Compute each segment's customer overlap with the second channel and its revenue per channel.

    Customers who appear to have churned may have switched channels. Customers found only in the
    second channel are grouped under a null segment.
    """
    channel_totals = channel_lines.groupBy("customer_id").agg(
        F.sum("total_price").alias("spend")
    )
    shop_spend = col("monetary")
    channel_spend = col("spend")
    return (
        segments.join(channel_totals, "customer_id", "full")
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            count(channel_spend).alias("channel_customers"),
            sum_where(shop_spend.isNotNull(), shop_spend).alias("shop_revenue"),
            sum_where(channel_spend.isNotNull(), channel_spend).alias(
                "channel_revenue"
            ),
        )
    )


def run_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute second-channel overlap for each customer segment in the history table."""
    segments = rfm_segments(load_clean_history(spark, data_dir))
    channel_lines = clean_lines(lines_by_header(read_deliveries(spark, data_dir)))
    return cast_decimals_to_double(compute_channel_overlap(segments, channel_lines))

"""Order totals and order value percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.ordering import compute_exact_percentiles
from tillroll.plans.cleaning.lines import load_clean_history


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines by invoice number, regardless of customer or date; nulls form one order."""
    return lines.groupBy("invoice_no").agg(
        F.min("invoice_date").alias("order_date"),
        count("*").alias("line_count"),
        countDistinct("stock_code").alias("products"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("order_total"),
    )


def order_value_percentiles(lines: DataFrame) -> DataFrame:
    """Compute exact order value percentiles per country, since bulk buyers skew the mean."""
    orders = (
        lines.filter(col("invoice_no").isNotNull())
        .groupBy("country", "invoice_no")
        .agg(F.sum("total_price").alias("order_value"))
    )
    percentiles = compute_exact_percentiles(
        orders, "order_value", [25, 50, 75, 90, 99, 100], ["country"]
    )
    return percentiles.withColumnsRenamed({"size": "orders", "p100": "max_value"})


def run_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history to one row per order."""
    return cast_decimals_to_double(order_totals(load_clean_history(spark, data_dir)))


def run_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of historical order values per country."""
    return cast_decimals_to_double(
        order_value_percentiles(load_clean_history(spark, data_dir))
    )

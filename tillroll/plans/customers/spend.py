"""Revenue by customer. Customer IDs are strings, so ``0123`` and ``123`` are distinct customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, desc

from tillroll.functions.money import cast_decimals_to_double, mean_in_cents, safe_divide
from tillroll.operators.ordering import ntile, with_row_number
from tillroll.operators.top import get_top_n
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.plans.sales.rollups import count_lines

DECILES = 10


def top_customers(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue, with their order count and mean line amount."""
    customers = lines.groupBy("customer_id").agg(
        F.sum("total_price").alias("revenue"),
        countDistinct("invoice_no").alias("orders"),
        count_lines(lines).alias("lines"),
    )
    avg_line = mean_in_cents(col("revenue"), col("lines")).alias("avg_line")
    top_rows = get_top_n(customers, n, "revenue", ["customer_id"])
    return top_rows.select("customer_id", "revenue", "orders", avg_line, "pos")


def compute_customer_revenue_deciles(lines: DataFrame) -> DataFrame:
    """Compute revenue per customer decile, with the highest spenders in the first decile."""
    customers = lines.groupBy("customer_id").agg(F.sum("total_price").alias("spend"))
    deciles = (
        with_row_number(customers, [desc("spend"), "customer_id"])
        .groupBy(ntile(DECILES).alias("decile"))
        .agg(
            count("*").alias("customers"),
            F.sum("spend").alias("revenue"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
        )
    )
    # These unpartitioned windows are safe because they cover only the ten aggregated rows.
    cumulative_revenue = F.sum("revenue").over(Window.orderBy("decile"))
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return deciles.withColumn(
        "cumulative_share", safe_divide(cumulative_revenue, total_revenue)
    )


def run_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue from the history table."""
    return cast_decimals_to_double(top_customers(load_clean_history(spark, data_dir)))


def run_customer_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue concentration by customer decile from the history table."""
    return cast_decimals_to_double(
        compute_customer_revenue_deciles(load_clean_history(spark, data_dir))
    )

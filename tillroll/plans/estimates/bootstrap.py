"""Bootstrap confidence intervals for the monthly mean order value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    percentile,
    sequence,
    stddev,
    try_divide,
    when,
    xxhash64,
)

from tillroll.functions.dates import month_start
from tillroll.operators.sampling import poisson_weight
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.plans.sales.orders import order_totals
from tillroll.session import get_shuffle_partitions

OBSERVED_SAMPLE_ID = 0


def bootstrap_order_value(
    orders: DataFrame, num_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return each month's mean order value, bootstrap standard error and 95% confidence interval.

    Uses the Poisson bootstrap: each order from ``order_totals`` gets an independent weight in each
    resample, so a month's orders never need to be in one partition, and the aggregation shuffles
    only partial sums per month and resample. Resample 0 is the observed sample. Amounts are summed
    as whole cents, which doubles add exactly in any order.
    """
    hashed_orders = (
        orders.dropna(subset=["invoice_no", "order_date"]).select(
            month_start("order_date"),
            xxhash64(lit(seed), "invoice_no").alias("order"),
            (col("order_total") * 100).cast("double").alias("cents"),
        )
        # The rows are small but each explodes into hundreds; repartition to keep full parallelism.
        .repartition(get_shuffle_partitions(orders.sparkSession), "order")
    )
    is_observed = col("resample") == OBSERVED_SAMPLE_ID
    weight = when(is_observed, 1).otherwise(poisson_weight(col("chance")))
    sample_means = (
        hashed_orders.withColumn(
            "resample", explode(sequence(lit(OBSERVED_SAMPLE_ID), lit(num_resamples)))
        )
        .withColumn("chance", xxhash64("order", "resample"))
        .withColumn("weight", weight)
        .groupBy("month_start", "resample")
        .agg(
            F.sum("weight").alias("orders"),
            (
                try_divide(F.sum(col("weight") * col("cents")), F.sum("weight")) / 100
            ).alias("mean"),
        )
    )
    resampled_mean = when(~is_observed, col("mean"))
    return (
        sample_means.repartition("month_start")
        .sortWithinPartitions("month_start", "resample")
        .groupBy("month_start")
        .agg(
            F.max(when(is_observed, col("orders"))).alias("orders"),
            F.max(when(is_observed, col("mean"))).alias("mean_value"),
            stddev(resampled_mean).alias("std_error"),
            percentile(resampled_mean, 0.025).alias("ci_low"),
            percentile(resampled_mean, 0.975).alias("ci_high"),
        )
    )


def run_bootstrap_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence interval for the mean order value of each month in the history."""
    return bootstrap_order_value(order_totals(load_clean_history(spark, data_dir)))

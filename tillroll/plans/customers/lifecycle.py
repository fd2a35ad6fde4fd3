"""Customer acquisition, retention and churn. Lines without a date are excluded.

Lines are aggregated to one row per customer and month or day before any window function, so the
date range bounds the window partition size for even the largest customer.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, count_if, lag, median

from tillroll.functions.dates import epoch_day, month_start, calendar_months_between
from tillroll.functions.money import cast_decimals_to_double, safe_divide, sum_where
from tillroll.operators.periods import build_date_spine, fill_missing_periods
from tillroll.plans.cleaning.lines import (
    get_accepted_lines,
    load_clean_history,
    filter_valid_dates,
)
from tillroll.sources.folders import materialize, materialize_with_metrics
from tillroll.sources.tables import read_history


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, revenue and retention by first-purchase month and months since."""
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = calendar_months_between(col("month_start"), col("cohort_month"))
    activity = (
        _aggregate_customer_months(lines)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
    )


def compute_customer_flow_by_month(lines: DataFrame) -> DataFrame:
    """Compute monthly new, retained, reactivated and lapsed customers, and new/repeat revenue."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    prev_active_month = lag("month_start").over(customer_window)
    gap = col("months_away")
    monthly = materialize(
        _aggregate_customer_months(lines)
        .withColumn(
            "months_away",
            calendar_months_between(col("month_start"), prev_active_month),
        )
        .groupBy("month_start")
        .agg(
            count("*").alias("active"),
            count_if(gap.isNull()).alias("new_customers"),
            count_if(gap == 1).alias("retained_customers"),
            count_if(gap > 1).alias("returned_customers"),
            sum_where(gap.isNull(), col("revenue")).alias("new_revenue"),
            sum_where(gap.isNotNull(), col("revenue")).alias("repeat_revenue"),
        )
    )
    prev_month_counts = monthly.select(
        add_months("month_start", 1).alias("month_start"),
        col("active").alias("active_before"),
    )
    metrics = monthly.join(prev_month_counts, "month_start", "full")
    return fill_missing_periods(
        build_date_spine(monthly, "month_start", "month"), metrics
    ).select(
        "month_start",
        "new_customers",
        "retained_customers",
        "returned_customers",
        (col("active_before") - col("retained_customers")).alias("lapsed_customers"),
        "new_revenue",
        "repeat_revenue",
    )


def compute_repurchase_intervals(lines: DataFrame) -> DataFrame:
    """Summarize the intervals between purchase days for each repeat customer.

    A customer is ``overdue`` if their recency exceeds their longest interval.
    """
    prev_purchase_day = lag("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    interval_stats = (
        filter_valid_dates(lines)
        .select("customer_id", epoch_day().alias("day"))
        .distinct()
        .withColumn("gap", col("day") - prev_purchase_day)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("day").alias("last_day"),
        )
    )
    customers, metrics = materialize_with_metrics(
        interval_stats, last_day=F.max("last_day")
    )
    recency = metrics["last_day"] - col("last_day")
    return (
        customers.filter(col("purchase_days") > 1)
        .withColumns({"recency": recency, "overdue": recency > col("max_gap")})
        .drop("last_day")
    )


def _aggregate_customer_months(lines: DataFrame) -> DataFrame:
    customer_months = filter_valid_dates(lines).groupBy("customer_id", month_start())
    return customer_months.agg(F.sum("total_price").alias("revenue"))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by first-purchase month from the history table."""
    return cast_decimals_to_double(
        compute_cohort_retention(load_clean_history(spark, data_dir))
    )


def run_customer_flow_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month in the history table."""
    return cast_decimals_to_double(
        compute_customer_flow_by_month(load_clean_history(spark, data_dir))
    )


def run_repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repurchase intervals for the repeat customers in the history table."""
    return compute_repurchase_intervals(
        get_accepted_lines(read_history(spark, data_dir))
    )

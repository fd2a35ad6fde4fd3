"""Time to second purchase, comparable across cohorts of different ages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    lead,
    lit,
    product,
    trunc,
)

from tillroll.functions.dates import epoch_day
from tillroll.functions.money import safe_divide
from tillroll.plans.cleaning.lines import get_accepted_lines, filter_valid_dates
from tillroll.sources.folders import materialize_with_metrics
from tillroll.sources.tables import read_history


def compute_second_purchase_curve(lines: DataFrame) -> DataFrame:
    """Estimate the share of customers who repurchase within ``days``, by first-purchase quarter.

    A raw share would understate recent cohorts, whose members have had less time to repurchase.
    The Kaplan-Meier estimator counts a customer as at risk (``waiting``) only for the days they
    are observed. There is one row for each duration at which a second purchase occurred.
    """
    duration_counts = (
        _compute_days_to_second_purchase(lines)
        .groupBy("cohort_quarter", "days")
        .agg(count("*").alias("customers"), count_if("came_back").alias("returned"))
    )
    cohort_window = Window.partitionBy("cohort_quarter")
    at_risk_count = F.sum("customers").over(cohort_window.orderBy(desc("days")))
    survival_factor = safe_divide(col("waiting") - col("returned"), col("waiting"))
    return (
        duration_counts.select(
            "cohort_quarter", "days", at_risk_count.alias("waiting"), "returned"
        )
        .filter(col("returned") > 0)
        .withColumn(
            "returned_share",
            1 - product(survival_factor).over(cohort_window.orderBy("days")),
        )
    )


def _compute_days_to_second_purchase(lines: DataFrame) -> DataFrame:
    """Compute ``days`` to each customer's second purchase day, censored at the end of the data."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    customers, metrics = materialize_with_metrics(
        filter_valid_dates(lines)
        .select("customer_id", epoch_day().alias("day"))
        .distinct()
        .withColumn("next_day", lead("day").over(customer_window))
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_day"),
            F.min("next_day").alias("second_day"),
            F.max("day").alias("last_day"),
        ),
        last_day=F.max("last_day"),
    )
    observation_end = coalesce("second_day", lit(metrics["last_day"]))
    return customers.select(
        trunc(date_from_unix_date("first_day"), "quarter").alias("cohort_quarter"),
        (observation_end - col("first_day")).alias("days"),
        col("second_day").isNotNull().alias("came_back"),
    )


def run_second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the second-purchase curve for each quarterly cohort in the history table."""
    return compute_second_purchase_curve(
        get_accepted_lines(read_history(spark, data_dir))
    )

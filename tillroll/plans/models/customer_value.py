"""Predict each customer's churn and spend in the 90 days after the cutoff.

Both models are trained on earlier customer snapshots whose 90-day label window ends by the cutoff:
the latest such snapshot, and the snapshot one year before the cutoff to capture seasonality.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    when,
)

from tillroll.functions.money import cast_decimals_to_double, sum_where
from tillroll.operators.regression import fit_linear, fit_logistic
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.plans.models.holdout import HORIZON_DAYS, daily_with_cutoff
from tillroll.sources.folders import materialize

DAYS_PER_YEAR = 365


def churn_prediction(lines: DataFrame) -> DataFrame:
    """Return each customer's churn probability and actual label (no purchase after the cutoff)."""
    train_df, test_df = _build_snapshots(lines)
    return test_df.select(
        "customer_id",
        "recency",
        "churned",
        _predict_churn_probability(train_df).alias("churn_probability"),
    )


def customer_spend_prediction(lines: DataFrame) -> DataFrame:
    """Return each customer's predicted spend after the cutoff, with previous and actual spend.

    The target is ln(1 + spend), so that a few bulk buyers don't dominate the fit. It is estimated
    as the purchase probability times the log spend conditional on a purchase. Predictions are
    therefore typical amounts and sum to less than the expected revenue.
    """
    train_df, test_df = _build_snapshots(lines)
    conditional_log_spend = fit_linear(
        train_df.filter(~col("churned")),
        _build_features(),
        log1p("actual_spend"),
        untrained=log1p("previous_spend"),
    )
    log_spend = (1 - _predict_churn_probability(train_df)) * greatest(
        conditional_log_spend, lit(0.0)
    )
    return test_df.select(
        "customer_id",
        "previous_spend",
        "actual_spend",
        expm1(log_spend).alias("predicted_spend"),
    )


def _build_snapshots(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return labeled customer snapshots as of the training dates and as of the cutoff."""
    daily_spend, cutoff = daily_with_cutoff(
        lines, ["customer_id"], F.sum("total_price").alias("spend")
    )
    snapshot_days = [cutoff, cutoff - HORIZON_DAYS, cutoff - DAYS_PER_YEAR]
    age_days = col("as_of") - col("day")
    spend = col("spend")
    is_observed = age_days >= 0
    is_recent = age_days.between(0, HORIZON_DAYS - 1)
    snapshots = (
        daily_spend.withColumn("as_of", explode(lit(snapshot_days)))
        .filter(age_days >= -HORIZON_DAYS)
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(when(is_observed, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            count_if(is_observed).alias("purchase_days"),
            count_if(is_recent).alias("recent_days"),
            count_if(age_days.between(0, DAYS_PER_YEAR - 1)).alias("days_in_year"),
            sum_where(is_observed, spend).alias("lifetime_spend"),
            sum_where(is_recent, spend).alias("previous_spend"),
            sum_where(~is_observed, spend).alias("actual_spend"),
            every(is_observed).alias("churned"),
        )
        .filter(col("purchase_days") > 0)
    )
    materialized = materialize(cast_decimals_to_double(snapshots))
    return materialized.filter(col("as_of") < cutoff), materialized.filter(
        col("as_of") == cutoff
    )


def _build_features() -> list[Column]:
    recency = col("recency")
    purchase_days = col("purchase_days")
    missed_purchases = recency * purchase_days / (col("tenure") + 30)
    log_cols = [
        "recency",
        "tenure",
        "purchase_days",
        "recent_days",
        "days_in_year",
        "previous_spend",
    ]
    return [
        *map(log1p, log_cols),
        recency / DAYS_PER_YEAR,
        log1p(col("lifetime_spend") / purchase_days),
        log1p(missed_purchases),
    ]


def _predict_churn_probability(train_df: DataFrame) -> Column:
    recency_baseline = (col("recency") + 1) / (col("recency") + HORIZON_DAYS)
    return fit_logistic(
        train_df, _build_features(), col("churned"), untrained=recency_baseline
    )


def run_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer churn in the last 90 days of the sales history from earlier data."""
    return churn_prediction(load_clean_history(spark, data_dir))


def run_customer_spend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer spend in the last 90 days of the sales history from earlier data."""
    return customer_spend_prediction(load_clean_history(spark, data_dir))

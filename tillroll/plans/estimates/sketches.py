"""Approximate distinct counts, quantiles and RFM scores from fixed-size sketches.

Each task aggregates its own rows and only the sketches are shuffled, so the shuffle cost of a
group does not depend on its row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from tillroll.functions.dates import year_and_month
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.grains import aggregate_at_grains
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.plans.customers.rfm import MEASURES, QUARTILES, rfm_measures, with_segment
from tillroll.sources.folders import publish

DISTINCT_COUNT_COLUMNS = {
    "orders": "invoice_no",
    "customers": "customer_id",
    "products": "stock_code",
}
PERIOD_GRAINS = {"month": ["year", "month"], "year": ["year"], "total": []}

# 2**14 registers: at most 16 kB per sketch and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_summaries(lines: DataFrame) -> DataFrame:
    """Return each month's exact ``line_count`` and HLL sketches of ``DISTINCT_COUNT_COLUMNS``."""
    return lines.groupBy(*year_and_month()).agg(
        count("*").alias("line_count"),
        *[
            hll_sketch_agg(column, HLL_LOG_REGISTERS).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ],
    )


def estimate_distinct_kpis(summaries: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct counts using only ``monthly_summaries``."""
    return aggregate_at_grains(
        summaries,
        PERIOD_GRAINS,
        F.sum("line_count").alias("line_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in DISTINCT_COUNT_COLUMNS
        ],
    )


def estimate_line_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts per country and month."""
    quantiles = _approx_quantiles(
        col("total_price").cast("double"), list(AMOUNT_QUANTILES.values())
    )
    return lines.groupBy("country", *year_and_month()).agg(
        count("*").alias("line_count"),
        *[quantiles[i].alias(name) for i, name in enumerate(AMOUNT_QUANTILES)],
    )


def estimate_rfm_scores(lines: DataFrame) -> DataFrame:
    """Assign RFM scores and segments using approximate quartile thresholds.

    Unlike ``rfm_segments``, this needs no sort, and equal values always get equal scores.
    """
    customers = cast_decimals_to_double(rfm_measures(lines))
    probabilities = [quartile / QUARTILES for quartile in range(1, QUARTILES)]
    quartiles = [
        _approx_quantiles(col(measure), probabilities).alias(measure)
        for measure in MEASURES
    ]
    thresholds = customers.agg(*quartiles).first()

    def count_thresholds_exceeded(measure: str) -> Column:
        limits = thresholds[measure] or []
        return sum(
            (when(col(measure) > limit, 1).otherwise(0) for limit in limits), lit(0)
        )

    scores = {
        "r_score": QUARTILES - count_thresholds_exceeded("recency"),
        "f_score": 1 + count_thresholds_exceeded("frequency"),
        "m_score": 1 + count_thresholds_exceeded("monetary"),
    }
    return with_segment(customers.withColumns(scores)).drop("rfm_score")


def _approx_quantiles(column: Column, probabilities: list[float]) -> Column:
    return percentile_approx(column, probabilities, QUANTILE_ACCURACY)


def run_approx_distinct_kpis(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the history's ``monthly_summaries`` and estimate distinct counts from them."""
    summaries = monthly_summaries(load_clean_history(spark, data_dir))
    return estimate_distinct_kpis(publish(summaries, output_root, "monthly_summaries"))


def run_approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the history's line amounts per country and month."""
    return estimate_line_amount_quantiles(load_clean_history(spark, data_dir))


def run_approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the customers in the history using approximate quartile thresholds."""
    return estimate_rfm_scores(load_clean_history(spark, data_dir))

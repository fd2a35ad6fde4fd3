"""Forecast weekly units per product for the last four complete weeks from earlier data.

A single regression is pooled across products, so each product needs only a few aggregates rather
than its own model. It is trained on all earlier four-week periods, using a product's short, medium
and long-term sales rates and its seasonal change at the same time last year as features.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    date_from_unix_date,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
)

from tillroll.functions.dates import epoch_day
from tillroll.functions.money import safe_divide, sum_where
from tillroll.operators.grouping import aggregate_by_key
from tillroll.operators.regression import fit_linear
from tillroll.plans.cleaning.lines import (
    load_clean_history,
    drop_missing_stock_codes,
    filter_valid_dates,
)
from tillroll.sources.folders import materialize, materialize_with_metrics

TEST_WEEKS = 4
SHORT, MEDIUM, LONG, YEAR = 2, 8, 26, 52
# A week gets half weight in the fit if its largest line is this many times the product's typical one.
BULK_FACTOR = 30
# Week 0 starts on Monday, 29 December 1969.
EPOCH_MONDAY_OFFSET = -3


def product_demand_forecast(lines: DataFrame) -> DataFrame:
    """Return forecast and actual units per test week for stock codes sold before the test period."""
    sales, metrics = materialize_with_metrics(
        drop_missing_stock_codes(filter_valid_dates(lines)).select(
            "stock_code", epoch_day().alias("day"), "quantity"
        ),
        last_day=F.max("day"),
    )
    first_test_week = (
        (metrics["last_day"] or 0) + 1 - EPOCH_MONDAY_OFFSET
    ) // 7 - TEST_WEEKS
    per_origin = aggregate_by_key(
        sales, "stock_code", lambda df: _build_forecast_examples(df, first_test_week)
    )
    exploded = materialize(per_origin).select(
        "*", posexplode("coming_weeks").alias("ahead", "sold")
    )
    examples = exploded.select("*", "sold.*")

    baseline_rate = _estimate_weekly_units(MEDIUM)
    seasonal_factor = (col("lines_year_ahead") / TEST_WEEKS + 1) / (
        col("lines_year_back") / MEDIUM + 1
    )
    seasonal_rate = baseline_rate * seasonal_factor
    features = [
        _estimate_weekly_units(SHORT),
        baseline_rate,
        _estimate_weekly_units(LONG),
        seasonal_rate,
    ]
    bulk_ratio = col("largest_line") / col("units_per_line") / BULK_FACTOR
    forecast = fit_linear(
        examples.filter(col("origin") < first_test_week),
        [*features, (seasonal_rate - baseline_rate) * col("ahead")],
        col("actual_units"),
        untrained=baseline_rate,
        # Variance grows with sales volume and is highest with bulk orders. Without weights, a few
        # bestsellers and wholesalers would dominate the fit.
        weight=1 / (1 + baseline_rate) / (1 + bulk_ratio**2),
        intercept=False,
    )
    week_start_day = (col("origin") + col("ahead")) * 7 + EPOCH_MONDAY_OFFSET
    return examples.filter(col("origin") == first_test_week).select(
        "stock_code",
        date_from_unix_date(week_start_day).alias("week_start"),
        "actual_units",
        greatest(forecast, lit(0.0)).alias("forecast_units"),
    )


def _build_forecast_examples(sales: DataFrame, first_test_week: int) -> DataFrame:
    """Build historical features and future weekly targets per stock code and ``origin`` week."""
    sale_week = floor((col("day") - EPOCH_MONDAY_OFFSET) / 7).cast("int").alias("week")
    line_counts = sales.groupBy("stock_code", sale_week, "quantity").agg(
        count("*").alias("lines")
    )
    weekly_sales = line_counts.groupBy("stock_code", "week").agg(
        F.sum("lines").alias("lines"),
        F.sum(col("lines") * col("quantity")).alias("actual_units"),
        # Cast to decimal so that the sum doesn't depend on row order.
        F.sum(col("lines") * log("quantity").cast("decimal(9,6)")).alias("log_units"),
        F.max("quantity").alias("largest_line"),
    )
    # Forecast origins are multiples of TEST_WEEKS before the test period. Each week contributes to
    # its own period's origin and to later origins whose lookback covers it. The test origin is
    # always appended so that it includes every stock code.
    period_start = col("week") - pmod(col("week") - first_test_week, lit(TEST_WEEKS))
    candidate_origins = sequence(
        period_start, period_start + YEAR + MEDIUM, lit(TEST_WEEKS)
    )
    origins = array_append(
        F.filter(candidate_origins, lambda week: week < first_test_week),
        first_test_week,
    )
    offset = col("week") - col("origin")

    def sum_weeks(measure: str, start: int, num_weeks: int) -> Column:
        return sum_where(
            offset.between(start, start + num_weeks - 1), col(measure)
        ).alias(measure)

    weekly_targets = [
        struct(sum_weeks("actual_units", step, 1), sum_weeks("largest_line", step, 1))
        for step in range(TEST_WEEKS)
    ]
    # The geometric mean uses every line but is robust to bulk orders.
    units_per_line = exp(
        safe_divide(
            sum_weeks("log_units", -YEAR, YEAR), sum_weeks("lines", -YEAR, YEAR)
        )
    )
    return (
        weekly_sales.withColumn("origin", explode(origins))
        .groupBy("stock_code", "origin")
        .agg(
            F.min("week").alias("first_week"),
            coalesce(units_per_line, lit(1.0)).alias("units_per_line"),
            *[
                sum_weeks("lines", -span, span).alias(f"lines_{span}")
                for span in (SHORT, MEDIUM, LONG)
            ],
            sum_weeks("lines", -YEAR - MEDIUM, MEDIUM).alias("lines_year_back"),
            sum_weeks("lines", -YEAR, TEST_WEEKS).alias("lines_year_ahead"),
            array(*weekly_targets).alias("coming_weeks"),
        )
        .filter(col("first_week") < col("origin"))
    )


def _estimate_weekly_units(span: int) -> Column:
    """Return lines per week times typical units per line, which is less noisy than raw units."""
    return col(f"lines_{span}") / span * col("units_per_line")


def run_product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's units for the last four complete weeks of the sales history."""
    return product_demand_forecast(load_clean_history(spark, data_dir))

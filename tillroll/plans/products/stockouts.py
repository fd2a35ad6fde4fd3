"""Infer likely stockouts from gaps in product sales, since the shop records no inventory data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    explode_outer,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillroll.functions.dates import epoch_day
from tillroll.functions.money import safe_divide
from tillroll.operators.lookup import Lookup
from tillroll.operators.ordering import with_running_totals
from tillroll.plans.cleaning.lines import (
    load_clean_history,
    drop_missing_stock_codes,
    filter_valid_dates,
)
from tillroll.sources.folders import materialize

RATE_WINDOW_DAYS = 20
# Maximum probability of ever flagging a stock code whose sales gaps are purely random.
FALSE_POSITIVE_RATE = 0.001
# A year in whole weeks, so that weekdays stay aligned.
SEASONAL_PERIOD_DAYS = 364
# Without another year to compare with, a longer gap can't be distinguished from the off season.
SEASON_DAYS = 42


def detect_stockouts(
    lines: DataFrame,
    window_days: int = RATE_WINDOW_DAYS,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Find sales gaps not explained by chance or seasonality, and estimate the lost sales.

    Time is measured in shop-wide lines sold, so weekends and slow seasons cause no false positives.
    ``missed_lines`` and ``missed_revenue`` are estimated from the stock code's share of shop-wide
    lines over its last ``window_days`` selling days, or in the same weeks of other years if that is
    lower. A code with no sales for a year, or that never sells again, is treated as discontinued.
    """
    daily_sales = materialize(
        drop_missing_stock_codes(filter_valid_dates(lines))
        .groupBy("stock_code", epoch_day().alias("day"))
        .agg(count("*").alias("lines"), F.sum("total_price").alias("revenue"))
    )
    cumulative_sales = build_cumulative_sales_lookup(daily_sales)
    product_window = Window.partitionBy("stock_code")
    day_window = product_window.orderBy("day")
    rolling_window = day_window.rowsBetween(1 - window_days, 0)
    recent_shop_lines = col("closing") - lag("closing", window_days).over(day_window)
    gaps = cumulative_sales.attach(daily_sales).select(
        "stock_code",
        col("day").alias("last_sold"),
        lead("day").over(day_window).alias("sold_again"),
        (lead("opening").over(day_window) - col("closing")).alias("trade"),
        safe_divide(F.sum("lines").over(rolling_window), recent_shop_lines).alias(
            "share"
        ),
        safe_divide(
            F.sum("revenue").over(rolling_window), F.sum("lines").over(rolling_window)
        ).alias("line_value"),
        F.min("day").over(product_window).alias("first_day"),
        F.max("day").over(product_window).alias("last_day"),
        count("*").over(product_window).alias("selling_days"),
    )

    def is_significant(missed_lines: Column) -> Column:
        # The share is estimated from a limited window, which makes a gap far more likely than at a
        # known rate. Each selling day could start a gap, so apply a Bonferroni correction.
        p_value = F.pow(1 + missed_lines / window_days, -window_days)
        return p_value * col("selling_days") <= false_positive_rate

    gap_days = col("sold_again") - col("last_sold")
    candidates = gaps.filter(
        is_significant(col("share") * col("trade")) & (gap_days <= SEASONAL_PERIOD_DAYS)
    )
    expected_lines = least("share", "seasonal_share") * col("trade")
    return (
        _with_seasonal_share(materialize(candidates), daily_sales, cumulative_sales)
        .filter(col("seasonal_share").isNotNull() | (gap_days <= SEASON_DAYS))
        .filter(is_significant(expected_lines))
        .select(
            "stock_code",
            *[
                date_from_unix_date(name).alias(name)
                for name in ("last_sold", "sold_again")
            ],
            expected_lines.alias("missed_lines"),
            (expected_lines * col("line_value")).alias("missed_revenue"),
        )
    )


def _with_seasonal_share(
    gaps: DataFrame, daily_sales: DataFrame, cumulative_sales: Lookup
) -> DataFrame:
    """Add the stock code's share of shop-wide lines on each gap's days in its other active years.

    The share is null unless those years cover at least half as many days as the gap.
    """
    gap_day = col("quiet")
    first_day = col("first_day")
    seasonal_days = sequence(
        first_day + (gap_day - first_day) % SEASONAL_PERIOD_DAYS,
        "last_day",
        lit(SEASONAL_PERIOD_DAYS),
    )
    comparison_days = (
        gaps.withColumn("quiet", explode(sequence("last_sold", "sold_again")))
        .filter(~gap_day.isin(col("last_sold"), col("sold_again")))
        .withColumn("day", explode_outer(array_remove(seasonal_days, gap_day)))
    )
    share = safe_divide(
        F.sum(coalesce("lines", lit(0))), F.sum(col("closing") - col("opening"))
    )
    has_min_coverage = 2 * count("day") >= col("sold_again") - col("last_sold") - 1
    return (
        cumulative_sales.attach(comparison_days, "left")
        .join(daily_sales, ["stock_code", "day"], "left")
        .groupBy(*gaps.columns)
        .agg(when(has_min_coverage, share).alias("seasonal_share"))
    )


def build_cumulative_sales_lookup(daily_sales: DataFrame) -> Lookup:
    """Build a lookup of cumulative shop-wide lines at each day's ``opening`` and ``closing``."""
    daily_totals = daily_sales.groupBy("day").agg(F.sum("lines").alias("lines"))
    running_totals = with_running_totals(daily_totals, ["lines"], ["day"]).select(
        "day",
        (col("running_lines") - col("lines")).alias("opening"),
        col("running_lines").alias("closing"),
    )
    return Lookup(running_totals, ["day"])


def run_suspected_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely product stockouts in the sales history."""
    return detect_stockouts(load_clean_history(spark, data_dir))

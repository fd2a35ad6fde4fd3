"""Volume anomaly detection and feed completeness by arrival delay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    countDistinct,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sort_array,
    sqrt,
    transform,
    unix_date,
)

from tillroll.functions.dates import utc_day
from tillroll.functions.money import cast_decimals_to_double, safe_divide, sum_where
from tillroll.operators.ordering import with_running_totals
from tillroll.plans.cleaning.lines import (
    get_accepted_lines,
    clean_history_and_feed,
    filter_valid_dates,
)
from tillroll.sources.folders import materialize_with_metrics
from tillroll.sources.tables import read_feed, read_history

BASELINE_WEEKS = 8
ALERT_Z_THRESHOLD = 4.0
MIN_CHANGE = 0.5
# Approximate standard deviation of the square root of a Poisson count, regardless of its mean.
NOISE_STDDEV = 0.5
# Converts a median absolute deviation (MAD) to a standard deviation.
MAD_SCALE_FACTOR = 1.4826


def detect_unusual_trading_days(lines: DataFrame) -> DataFrame:
    """Return the days on which a country's order count is unusually low or high."""
    grouped = filter_valid_dates(lines).groupBy("country", utc_day().alias("day"))
    return detect_count_anomalies(
        grouped.agg(countDistinct("invoice_no").alias("orders"))
    )


def detect_count_anomalies(
    orders_per_day: DataFrame,
    z_threshold: float = ALERT_Z_THRESHOLD,
    min_change: float = MIN_CHANGE,
) -> DataFrame:
    """Detect anomalous daily counts in rows of ``country``, ``day`` and ``orders``.

    The baseline, ``usual_orders``, is the median for the same weekday over the previous eight
    weeks, so the first eight weeks are not scored. ``deviation`` is a robust z-score on
    square-root counts, using the scaled MAD of those weeks with a floor of ``NOISE_STDDEV``. The
    relative change must also reach ``min_change``, since even a small drift is statistically
    significant in a high-volume country.
    """
    daily, date_bounds = materialize_with_metrics(
        orders_per_day,
        first=F.min(unix_date("day")) + 7 * BASELINE_WEEKS,
        last=F.max(unix_date("day")),
    )
    # Explode each day into the following weeks. Unlike a date spine, this avoids generating
    # centuries of empty rows when a year is mistyped.
    week_offsets = list(range(BASELINE_WEEKS + 1))
    current_count, *prior_counts = (
        sum_where(col("weeks_on") == offset, col("orders")) for offset in week_offsets
    )
    orders = col("orders")
    baseline = col("usual_orders")
    abs_deviations = transform(
        "earlier", lambda count: F.abs(sqrt(count) - sqrt(baseline))
    )
    robust_stddev = greatest(
        MAD_SCALE_FACTOR * _median(abs_deviations), lit(NOISE_STDDEV)
    )
    return (
        daily.withColumn("weeks_on", explode(lit(week_offsets)))
        .groupBy("country", date_add("day", 7 * col("weeks_on")).alias("sale_day"))
        .agg(current_count.alias("orders"), array(*prior_counts).alias("earlier"))
        .filter(
            unix_date("sale_day").between(date_bounds["first"], date_bounds["last"])
        )
        .withColumn("usual_orders", _median(col("earlier")))
        .withColumn("deviation", (sqrt(orders) - sqrt(baseline)) / robust_stddev)
        .filter(
            (F.abs(orders - baseline) >= min_change * baseline)
            & (F.abs("deviation") >= z_threshold)
        )
        .drop("earlier")
    )


def _median(weekly_values: Column) -> Column:
    sorted_values = sort_array(weekly_values)
    return (
        sorted_values[(BASELINE_WEEKS - 1) // 2] + sorted_values[BASELINE_WEEKS // 2]
    ) / 2


def compute_feed_completeness(lines: DataFrame) -> DataFrame:
    """Compute the cumulative share of new feed revenue received within ``delay`` days.

    This indicates when a period can be closed. Expects the output of ``clean_history_and_feed``.
    Replayed history lines and later duplicates are excluded. A line dated after its arrival has a
    delay of 0.
    """
    delay = greatest(datediff(utc_day("arrived_at"), utc_day()), lit(0))
    arrivals = (
        filter_valid_dates(lines)
        .filter(~col("in_history"))
        .groupBy(delay.alias("delay"))
        .agg(F.count("*").alias("line_count"), F.sum("total_price").alias("revenue"))
    )
    share = safe_divide(col("running_revenue"), col("total_revenue"))
    return with_running_totals(arrivals, ["revenue"], ["delay"]).select(
        *arrivals.columns, share.alias("cumulative_share")
    )


def run_unusual_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days in the history when a country's order count is anomalous for that weekday."""
    return detect_unusual_trading_days(
        get_accepted_lines(read_history(spark, data_dir))
    )


def run_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days the feed takes to deliver a day's revenue."""
    lines = clean_history_and_feed(
        read_history(spark, data_dir), read_feed(spark, data_dir)
    )
    return cast_decimals_to_double(compute_feed_completeness(lines))

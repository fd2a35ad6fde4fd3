"""Growth and rolling metrics over a date spine. Lines with a null date are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    year,
)

from tillroll.functions.dates import month_start, utc_day
from tillroll.functions.money import cast_decimals_to_double, safe_divide, sum_where
from tillroll.operators.periods import build_date_spine, fill_missing_periods
from tillroll.plans.cleaning.lines import load_clean_history, filter_valid_dates
from tillroll.sources.folders import materialize

REVENUE_WINDOW_DAYS = 7
ACTIVE_WINDOW_DAYS = 30


def monthly_growth_by_country(lines: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per country, with MoM and YoY growth."""
    monthly = materialize(
        filter_valid_dates(lines)
        .groupBy("country", month_start())
        .agg(F.sum("total_price").alias("revenue"))
    )
    country_window = Window.partitionBy("country").orderBy("month_start")
    ytd_window = Window.partitionBy("country", year("month_start")).orderBy(
        "month_start"
    )

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = lag("revenue", lag_months).over(country_window)
        return safe_divide(col("revenue") - prior_revenue, prior_revenue)

    return fill_missing_periods(
        build_date_spine(monthly, "month_start", "month", ["country"]), monthly
    ).select(
        "*",
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def daily_rolling_kpis(lines: DataFrame) -> DataFrame:
    """Compute daily revenue and orders, rolling 7-day revenue and exact 30-day active customers."""
    orders = materialize(
        filter_valid_dates(lines)
        .groupBy(utc_day().alias("sale_day"), "customer_id", "invoice_no")
        .agg(F.sum("total_price").alias("revenue"))
    )
    metrics = _compute_rolling_sales(orders).join(
        _count_active_customers(orders), "sale_day", "full"
    )
    return fill_missing_periods(build_date_spine(orders, "sale_day", "day"), metrics)


def _compute_rolling_sales(orders: DataFrame) -> DataFrame:
    daily = orders.groupBy("sale_day").agg(
        F.sum("revenue").alias("revenue"), countDistinct("invoice_no").alias("orders")
    )
    is_same_day = col("days_on") == 0
    return (
        _explode_days_forward(daily, lit(REVENUE_WINDOW_DAYS))
        .groupBy("sale_day")
        .agg(
            sum_where(is_same_day, col("revenue")).alias("revenue"),
            sum_where(is_same_day, col("orders")).alias("orders"),
            F.sum("revenue").alias("revenue_7d"),
        )
    )


def _count_active_customers(orders: DataFrame) -> DataFrame:
    """Count the distinct customers with a purchase in the trailing 30 days, for each day.

    A purchase starts an active interval that lasts until the customer's next purchase, capped at
    30 days. A customer's intervals never overlap, so a day's distinct count is a sum over the
    intervals that cover it, and identical intervals can be aggregated before exploding into days.
    """
    next_purchase_day = lead("sale_day").over(
        Window.partitionBy("customer_id").orderBy("sale_day")
    )
    intervals = (
        orders.select("customer_id", "sale_day")
        .distinct()
        .withColumn(
            "days",
            least(datediff(next_purchase_day, "sale_day"), lit(ACTIVE_WINDOW_DAYS)),
        )
        .groupBy("sale_day", "days")
        .agg(count("*").alias("customers"))
    )
    active_days = _explode_days_forward(intervals, col("days"))
    return active_days.groupBy("sale_day").agg(
        F.sum("customers").alias("customers_30d")
    )


def _explode_days_forward(daily: DataFrame, num_days: Column) -> DataFrame:
    """Explode each row into ``num_days`` days from ``sale_day``; ``days_on`` holds the offset."""
    exploded = daily.withColumn("days_on", explode(sequence(lit(0), num_days - 1)))
    return exploded.withColumn("sale_day", date_add("sale_day", "days_on"))


def run_monthly_growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical month-over-month and year-over-year revenue growth per country."""
    return cast_decimals_to_double(
        monthly_growth_by_country(load_clean_history(spark, data_dir))
    )


def run_daily_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs from the history, including rolling revenue and active customers."""
    return cast_decimals_to_double(
        daily_rolling_kpis(load_clean_history(spark, data_dir))
    )

"""Revenue by month, weekday and country.

Distinct counts are exact. Spark partitions them by both the grouping key and the counted value, so
data skewed toward the home market doesn't end up in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    count_if,
    get,
    lag,
    lit,
    struct,
    weekday,
    when,
)

from tillroll.functions.choices import first_match
from tillroll.functions.dates import utc_day, year_and_month
from tillroll.functions.money import cast_decimals_to_double, sum_where
from tillroll.operators.grains import aggregate_at_grains
from tillroll.operators.top import get_top_n
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.sources.folders import publish

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

CUBE_GRAINS = {
    "country_month": ["country", "year", "month"],
    "country_year": ["country", "year"],
    "country": ["country"],
    "month": ["year", "month"],
    "year": ["year"],
    "total": [],
}


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Compute revenue and orders per month, oldest first; null dates form a separate first row."""
    return (
        lines.groupBy(*year_and_month())
        .agg(
            F.sum("total_price").alias("revenue"),
            countDistinct("invoice_no").alias("orders"),
        )
        .orderBy("year", "month")
    )


def revenue_by_weekday(lines: DataFrame) -> DataFrame:
    """Compute revenue per weekday, highest first; lines with a null date have a null weekday."""
    by_weekday_index = lines.groupBy(weekday(utc_day()).alias("weekday")).agg(
        F.sum("total_price").alias("revenue")
    )
    by_weekday_name = by_weekday_index.withColumn(
        "weekday", get(lit(WEEKDAYS), "weekday")
    )
    return get_top_n(by_weekday_name, len(WEEKDAYS) + 1, "revenue", ["weekday"])


def revenue_by_country(lines: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` countries by revenue, with distinct customer and order counts."""
    # Two distinct counts expand their input 3x, so pre-aggregate lines to orders.
    countries = (
        lines.groupBy("country", "customer_id", "invoice_no")
        .agg(F.sum("total_price").alias("revenue"))
        .groupBy("country")
        .agg(
            F.sum("revenue").alias("revenue"),
            countDistinct("customer_id").alias("customers"),
            countDistinct("invoice_no").alias("orders"),
        )
    )
    return get_top_n(countries, n, "revenue", ["country"])


def build_revenue_cube(lines: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and customers at every grain in ``CUBE_GRAINS``.

    Each order and customer is pre-aggregated to one row per country and month, so the six grains
    expand those rows rather than the lines. The first row of each order or customer in a group is
    then flagged, turning distinct counts into sums that are partially aggregated before the shuffle.
    """
    is_order = col("kind") == "invoice_no"
    members = (
        lines.select(
            "country", *year_and_month(), "total_price", "invoice_no", "customer_id"
        )
        .unpivot(["country", "year", "month", "total_price"], None, "kind", "member")
        .groupBy("country", "year", "month", "kind", "member")
        .agg(F.sum(when(is_order, col("total_price"))).alias("revenue"))
    )
    flag_columns = {grain: f"in_{grain}" for grain in CUBE_GRAINS}
    totals_by_kind = aggregate_at_grains(
        members.withColumns(
            {flag: _is_first_in_group(grain) for grain, flag in flag_columns.items()}
        ),
        {grain: [*columns, "kind"] for grain, columns in CUBE_GRAINS.items()},
        F.sum("revenue").alias("revenue"),
        *[count_if(flag).alias(flag) for flag in flag_columns.values()],
    )
    distinct_count = first_match(
        (col("grain") == grain, col(flag)) for grain, flag in flag_columns.items()
    )
    return totals_by_kind.groupBy("grain", "country", "year", "month").agg(
        F.sum("revenue").alias("revenue"),
        sum_where(is_order, distinct_count).alias("orders"),
        sum_where(~is_order, distinct_count).alias("customers"),
    )


def _is_first_in_group(grain: str) -> Column:
    """Flag the first row of each non-null member in its group; two sort orders cover all grains."""
    columns = CUBE_GRAINS[grain]
    sort_columns = (
        ["country", "year", "month"] if "country" in columns else ["year", "month"]
    )
    group_key = struct("kind", *columns)
    previous_key = lag(group_key).over(
        Window.partitionBy("member", "kind").orderBy(*sort_columns)
    )
    return col("member").isNotNull() & ~group_key.eqNullSafe(previous_key)


def run_monthly_revenue(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish historical revenue and orders per month as ``monthly_revenue``."""
    monthly = monthly_revenue(load_clean_history(spark, data_dir))
    return publish(monthly, output_root, "monthly_revenue").orderBy("year", "month")


def run_revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical revenue per day of the week."""
    return cast_decimals_to_double(
        revenue_by_weekday(load_clean_history(spark, data_dir))
    )


def run_revenue_by_country(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the top 15 countries by historical revenue as ``revenue_by_country``."""
    countries = revenue_by_country(load_clean_history(spark, data_dir))
    return publish(countries, output_root, "revenue_by_country")


def run_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history by country and period, with all subtotals for drill-down."""
    return cast_decimals_to_double(
        build_revenue_cube(load_clean_history(spark, data_dir))
    )

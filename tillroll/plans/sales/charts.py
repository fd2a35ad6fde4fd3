"""Ordered data series for the four sales report charts. Rendering is left to the consumer."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, col, lit, row_number

from tillroll.functions.dates import month_label
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.plans.customers.rfm import rfm_segment_summary, rfm_segments
from tillroll.plans.products.bestsellers import PRODUCT_KEYS, top_products_by_revenue
from tillroll.plans.sales.revenue import monthly_revenue, revenue_by_country
from tillroll.plans.sales.rollups import (
    select_order_rollup,
    select_product_rollup,
    materialize_rollups,
)

MAX_BARS = 10


def chart_feeds(
    monthly: DataFrame,
    top_products: DataFrame,
    countries: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """Combine the four report results into one row per chart data point.

    Months are ordered oldest first and segments largest first. Products and countries are in
    ascending order, because horizontal bars are drawn from the bottom up.
    """
    year = col("year")
    month = col("month")
    pos = col("pos")
    series = [
        _build_chart_series(
            "monthly_revenue",
            monthly,
            month_label(year, month),
            "revenue",
            year * 12 + month,
        ),
        _build_chart_series(
            "top_products",
            top_products.filter(pos <= MAX_BARS),
            "description",
            "revenue",
            -pos,
        ),
        _build_chart_series(
            "revenue_by_country",
            countries.filter(pos <= MAX_BARS),
            "country",
            "revenue",
            -pos,
        ),
        _build_chart_series(
            "rfm_segments", rfm_segment_summary(segments), "segment", "customers", pos
        ),
    ]
    chart_window = Window.partitionBy("chart").orderBy(asc_nulls_first("place"))
    return reduce(DataFrame.unionByName, series).select(
        "chart", row_number().over(chart_window).alias("pos"), "label", "amount"
    )


def _build_chart_series(
    chart_name: str,
    report: DataFrame,
    label: Column | str,
    amount_column: str,
    sort_key: Column,
) -> DataFrame:
    points = report.select(
        lit(chart_name), label, col(amount_column).cast("double"), sort_key
    )
    return points.toDF("chart", "label", "amount", "place")


def run_chart_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four chart series from the history."""
    rollups = materialize_rollups(
        load_clean_history(spark, data_dir), product_keys=PRODUCT_KEYS
    )
    orders = select_order_rollup(rollups)
    return chart_feeds(
        monthly_revenue(orders),
        top_products_by_revenue(select_product_rollup(rollups)),
        revenue_by_country(orders),
        rfm_segments(orders),
    )

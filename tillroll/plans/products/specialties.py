"""Find the countries and months in which a product is over-represented in sales.

Bestseller lists look much the same in every country and month. ``lift`` exposes the differences:
it is a stock code's share in one country or month, divided by its overall share.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lit, month

from tillroll.functions.dates import month_start
from tillroll.functions.money import safe_divide
from tillroll.operators.lookup import Lookup
from tillroll.operators.top import get_top_n_with_ties
from tillroll.plans.cleaning.lines import (
    get_accepted_lines,
    drop_missing_stock_codes,
    filter_valid_dates,
)
from tillroll.sources.folders import materialize_with_metrics
from tillroll.sources.tables import read_history

MIN_PEAK_LIFT = 1.5
MIN_PEAK_ORDERS = 10


def find_country_specialties(
    lines: DataFrame, n: int = 5, min_buyers: int = 5
) -> DataFrame:
    """Return each country's top ``n`` stock codes by ``lift``, with ties, where lift exceeds 1.

    Shares are based on distinct ``buyers``, so a single wholesaler can't skew a country's results.
    Codes with fewer than ``min_buyers`` in a country are excluded from its ranking.
    """
    buyer_counts = (
        drop_missing_stock_codes(lines)
        .groupBy("country", "stock_code")
        .agg(countDistinct("customer_id").alias("buyers"))
    )
    is_candidate = (col("buyers") >= min_buyers) & (col("lift") > 1)
    candidates = _with_lift(buyer_counts, "buyers", "country").filter(is_candidate)
    return get_top_n_with_ties(candidates, n, "lift", ["country"])


def find_seasonal_peaks(
    lines: DataFrame, min_lift: float = MIN_PEAK_LIFT, min_orders: int = MIN_PEAK_ORDERS
) -> DataFrame:
    """Find calendar months in which a code peaked in at least two ``years``, for stock planning.

    A peak must meet ``min_lift`` and ``min_orders``. Requiring it to recur distinguishes seasonality
    from a launch or promotion. ``orders`` and ``lowest_lift`` cover only the years with a peak.
    """
    monthly_orders = (
        drop_missing_stock_codes(filter_valid_dates(lines))
        .groupBy("stock_code", month_start())
        .agg(countDistinct("invoice_no").alias("orders"))
    )
    return (
        _with_lift(monthly_orders, "orders", "month_start")
        .filter((col("lift") >= min_lift) & (col("orders") >= min_orders))
        .groupBy("stock_code", month("month_start").alias("month"))
        .agg(
            count("*").alias("years"),
            F.sum("orders").alias("orders"),
            F.min("lift").alias("lowest_lift"),
        )
        .filter(col("years") > 1)
    )


def _with_lift(counts: DataFrame, measure: str, dimension: str) -> DataFrame:
    """Add ``lift`` to a DataFrame with one ``measure`` value per stock code and ``dimension``."""
    materialized, metrics = materialize_with_metrics(counts, total=F.sum(measure))
    with_totals = materialized
    for key in (dimension, "stock_code"):
        totals = materialized.groupBy(key).agg(F.sum(measure).alias(f"of_{key}"))
        with_totals = Lookup(totals, [key]).attach(with_totals)
    product_share = safe_divide(col(measure), col("of_stock_code"))
    overall_share = safe_divide(col(f"of_{dimension}"), lit(metrics["total"]))
    return with_totals.select(
        *counts.columns, safe_divide(product_share, overall_share).alias("lift")
    )


def run_country_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most over-represented products for each country in the sales history."""
    return find_country_specialties(
        get_accepted_lines(read_history(spark, data_dir), dates=False)
    )


def run_seasonal_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's recurring peak months in the sales history."""
    return find_seasonal_peaks(get_accepted_lines(read_history(spark, data_dir)))

"""Net revenue, cancellation rates, and matching of cancellations to purchases.

Every report takes purchases from ``clean_lines`` and cancellations from ``get_cancelled_lines``.
Reports that only use the purchases related to a cancellation also accept the output of
``get_accepted_lines``, which avoids deduplicating all other purchases.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    countDistinct,
    datediff,
    lit,
    when,
)

from tillroll.functions.dates import utc_day, year_and_month
from tillroll.functions.money import (
    cast_decimals_to_double,
    line_amount,
    safe_divide,
    round_to_cents,
)
from tillroll.operators.as_of import join_as_of
from tillroll.operators.lookup import Lookup
from tillroll.plans.cleaning.lines import (
    get_accepted_lines,
    get_cancelled_lines,
    clean_lines,
    drop_missing_stock_codes,
    filter_valid_dates,
)
from tillroll.sources.folders import materialize
from tillroll.sources.tables import read_history

CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


def compute_net_revenue_by_month(
    purchases: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Monthly revenue before and after cancellations, each line going by its own date."""
    sales = purchases.select(
        *year_and_month(), col("total_price").alias("sold"), lit(0).alias("cancelled")
    )
    refunds = cancellations.select(
        *year_and_month(),
        lit(0).alias("sold"),
        round_to_cents(line_amount("units")).alias("cancelled")
    )
    return (
        sales.unionByName(refunds)
        .groupBy("year", "month")
        .agg(
            F.sum("sold").alias("gross_revenue"),
            F.sum("cancelled").alias("cancelled_amount"),
        )
        .withColumn("net_revenue", col("gross_revenue") - col("cancelled_amount"))
    )


def compute_product_cancellation_rates(
    purchases: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Compute units sold and cancelled per stock code; the rate is null if nothing was sold."""
    sold = (
        drop_missing_stock_codes(purchases)
        .groupBy("stock_code")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    cancelled = (
        drop_missing_stock_codes(cancellations)
        .groupBy("stock_code")
        .agg(
            F.sum("units").alias("units_cancelled"),
            countDistinct("customer_id").alias("cancelling_customers"),
        )
    )
    rate = safe_divide(col("units_cancelled"), col("units_sold"))
    return (
        sold.join(cancelled, "stock_code", "full")
        .fillna(0)
        .withColumn("cancellation_rate", rate)
    )


def match_cancellations(purchases: DataFrame, cancellations: DataFrame) -> DataFrame:
    """As-of join each cancelled line to the customer's latest purchase of the same stock code.

    Purchases at or before the cancellation qualify, with ties broken by highest invoice number.
    Quantities and duplicate purchase lines don't affect the match, and one purchase can match
    multiple cancellations.
    """
    candidates = purchases.select(*CUSTOMER_PRODUCT_KEYS, "invoice_date", "invoice_no")
    return join_as_of(
        materialize(cancellations), candidates, CUSTOMER_PRODUCT_KEYS, "invoice_date"
    ).select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_date",
        "units",
        col("match.invoice_no").alias("purchase_invoice_no"),
        col("match.invoice_date").alias("purchase_date"),
        datediff(utc_day(), utc_day("match.invoice_date")).alias("days_since"),
    )


def unbacked_cancellations(purchases: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Find customer-product pairs whose cumulative cancelled units ever exceed purchased units.

    Each purchased unit offsets one cancelled unit, never retroactively, so duplicate refunds are
    detected. Purchases with a null date sort first; cancellations with a null date are excluded.
    """
    valid_cancellations = materialize(
        drop_missing_stock_codes(filter_valid_dates(cancellations)).select(
            *CUSTOMER_PRODUCT_KEYS, "invoice_date", "units"
        )
    )
    timeline_keys = [*CUSTOMER_PRODUCT_KEYS, "invoice_date"]
    cancelled_keys = Lookup(
        valid_cancellations.select(*CUSTOMER_PRODUCT_KEYS).distinct(),
        CUSTOMER_PRODUCT_KEYS,
    )
    # Keys without cancellations have no excess. Pre-filtering only helps if it needs no shuffle.
    deduped_purchases = (
        cancelled_keys.matching(purchases) if cancelled_keys.is_small else purchases
    ).distinct()
    # At most one row per key and minute, so the time range bounds each window partition's size.
    timeline = (
        deduped_purchases.select(
            *timeline_keys, col("quantity").alias("bought"), lit(0).alias("units")
        )
        .unionByName(valid_cancellations.withColumn("bought", lit(0)))
        .groupBy(*timeline_keys)
        .agg(F.sum("bought").alias("bought"), F.sum("units").alias("cancelled"))
    )
    cumulative_window = Window.partitionBy(*CUSTOMER_PRODUCT_KEYS).orderBy(
        asc_nulls_first("invoice_date")
    )
    return (
        timeline.withColumn(
            "excess", F.sum(col("cancelled") - col("bought")).over(cumulative_window)
        )
        .groupBy(*CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.sum("bought").alias("units_bought"),
            F.sum("cancelled").alias("units_cancelled"),
            F.max("excess").alias("unbacked_units"),
            F.min(when(col("excess") > 0, col("invoice_date"))).alias("first_unbacked"),
        )
        .filter(col("unbacked_units") > 0)
    )


def run_net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical monthly revenue net of cancellations."""
    raw = read_history(spark, data_dir)
    return cast_decimals_to_double(
        compute_net_revenue_by_month(clean_lines(raw), get_cancelled_lines(raw))
    )


def run_product_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical cancellation rate for each product."""
    raw = read_history(spark, data_dir)
    return compute_product_cancellation_rates(
        clean_lines(raw), get_cancelled_lines(raw)
    )


def run_match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line in the history to its most likely original purchase."""
    raw = read_history(spark, data_dir)
    return match_cancellations(get_accepted_lines(raw), get_cancelled_lines(raw))


def run_unbacked_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical refunds for more units than the customer had purchased."""
    raw = read_history(spark, data_dir)
    return unbacked_cancellations(get_accepted_lines(raw), get_cancelled_lines(raw))

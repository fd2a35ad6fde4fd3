"""Top-level sales KPIs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    inline,
    lit,
    some,
    struct,
    when,
)

from tillroll.functions.money import (
    cast_decimals_to_double,
    display_count,
    display_money,
    mean_in_cents,
)
from tillroll.operators.grains import aggregate_at_grains
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.plans.sales.rollups import ORDERS

KPI_FORMATTERS = {
    "revenue": display_money,
    "orders": display_count,
    "customers": display_count,
    "products": display_count,
    "avg_order": display_money,
}


def global_kpis(lines: DataFrame) -> DataFrame:
    """Compute revenue, distinct orders, customers and products, and average line and order value.

    Returns a single row. For average order value, lines with a null invoice number count as one
    additional order.
    """
    grains = {
        ORDERS: ["invoice_no"],
        "customers": ["customer_id"],
        "products": ["stock_code"],
    }
    aggregates = F.sum("total_price").alias("total_price"), count("*").alias(
        "line_count"
    )
    # Aggregation leaves one row per order, customer and product, so plain counts are distinct.
    return _compute_kpis(aggregate_at_grains(lines, grains, *aggregates), count)


def kpis_of_rollups(rollups: DataFrame) -> DataFrame:
    """Compute ``global_kpis`` from rollups; three distinct counts would expand the lines 4x."""
    return _compute_kpis(rollups, countDistinct)


def _compute_kpis(rollups: DataFrame, count_fn: Callable[[str], Column]) -> DataFrame:
    is_order = col("grain") == ORDERS
    totals = rollups.agg(
        F.sum(when(is_order, col("total_price"))).alias("revenue"),
        count_fn("invoice_no").alias("orders"),
        count_fn("customer_id").alias("customers"),
        count_fn("stock_code").alias("products"),
        F.sum(when(is_order, col("line_count"))).alias("lines"),
        some(is_order & col("invoice_no").isNull())
        .cast("int")
        .alias("unnumbered_orders"),
    )
    total_orders = col("orders") + col("unnumbered_orders")
    return totals.select(
        "revenue",
        "orders",
        "customers",
        "products",
        mean_in_cents(col("revenue"), col("lines")).alias("avg_line"),
        mean_in_cents(col("revenue"), total_orders).alias("avg_order"),
    )


def kpi_report(kpis: DataFrame) -> DataFrame:
    """Format the ``global_kpis`` result as five rows of display text."""
    rows = [
        struct(
            lit(pos).alias("pos"),
            lit(metric).alias("metric"),
            formatter(col(metric)).alias("display"),
        )
        for pos, (metric, formatter) in enumerate(KPI_FORMATTERS.items(), start=1)
    ]
    return kpis.select(inline(array(*rows)))


def run_global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global KPIs from the history."""
    return cast_decimals_to_double(global_kpis(load_clean_history(spark, data_dir)))


def run_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global KPIs from the history and format them for display."""
    return kpi_report(global_kpis(load_clean_history(spark, data_dir)))

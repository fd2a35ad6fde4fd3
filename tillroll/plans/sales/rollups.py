"""Order-level and product-level rollups of clean lines, sufficient for all core reports.

A job with several reports scans the lines and shuffles their orders once instead of once per
report. Rollups keep the line-level column names, so reports accept either as input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.operators.grains import aggregate_at_grains
from tillroll.sources.folders import materialize

ORDERS, PRODUCTS = "orders", "products"
ORDER_KEYS = ("invoice_no", "customer_id", "country", "invoice_date")
PRODUCT_KEYS = ("stock_code", "description", "country")


def build_rollups(
    lines: DataFrame, product_keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Build both rollups in one pass over the lines; ``grain`` identifies each row's rollup.

    Every task shuffles one row per distinct ``product_keys`` value in its partition, so omit the
    country unless the job reports on products by country.
    """
    return aggregate_at_grains(
        lines,
        {ORDERS: ORDER_KEYS, PRODUCTS: product_keys},
        F.sum("total_price").alias("total_price"),
        F.sum("quantity").alias("quantity"),
        count("*").alias("line_count"),
    )


def materialize_rollups(
    lines: DataFrame, product_keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Materialize ``build_rollups``, partitioned by grain so each can be read independently."""
    return materialize(build_rollups(lines, product_keys), partition_by=["grain"])


def select_order_rollup(rollups: DataFrame) -> DataFrame:
    """Return the order-level rollup, for reports by time, customer or country."""
    return rollups.filter(col("grain") == ORDERS)


def select_product_rollup(rollups: DataFrame) -> DataFrame:
    """Return the product-level rollup, which by default is also grouped by country."""
    return rollups.filter(col("grain") == PRODUCTS)


def count_lines(sales: DataFrame) -> Column:
    """Return an aggregate expression that counts invoice lines in clean lines or a rollup."""
    return F.sum("line_count") if "line_count" in sales.columns else count("*")

"""Market basket analysis. A basket is the set of stock codes that share an invoice number."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from tillroll.functions.money import safe_divide
from tillroll.operators.baskets import frequent_pairs, frequent_sets
from tillroll.operators.grouping import aggregate_by_key
from tillroll.plans.cleaning.lines import get_accepted_lines
from tillroll.sources.folders import materialize
from tillroll.sources.tables import read_history

MIN_BASKETS = 5
MIN_SUPPORT = Fraction(5, 1000)


def product_pair_affinity(
    lines: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return confidence and lift for stock code pairs found in at least ``min_baskets`` baskets."""
    return compute_affinity_from_entries(
        _materialize_basket_entries(lines), min_baskets
    )


def compute_affinity_from_entries(
    entries: DataFrame, min_baskets: int = MIN_BASKETS, min_confidence: float = 0
) -> DataFrame:
    """Compute pair affinity from materialized, deduplicated (basket, item) entries.

    Pairs must meet ``min_confidence`` in both directions.
    """
    total_baskets = _count_baskets(entries)
    count_ab = col("baskets")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return frequent_pairs(entries, min_baskets, min_share=min_confidence).select(
        col("item_a").alias("code_a"),
        col("item_b").alias("code_b"),
        count_ab,
        count_a,
        count_b,
        safe_divide(count_ab, count_a).alias("confidence_ab"),
        safe_divide(count_ab, count_b).alias("confidence_ba"),
        safe_divide(
            count_ab.cast("double") * total_baskets, count_a.cast("double") * count_b
        ).alias("lift"),
    )


def find_frequent_itemsets(
    lines: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Return all stock code itemsets that meet both ``min_support`` and ``min_baskets``."""
    entries = _materialize_basket_entries(lines)
    total_baskets = _count_baskets(entries)
    return frequent_sets(
        entries, max(min_baskets, ceil(min_support * total_baskets))
    ).select(
        col("items").alias("stock_codes"),
        size("items").alias("set_size"),
        "baskets",
        safe_divide(col("baskets"), lit(total_baskets)).alias("support"),
    )


def _materialize_basket_entries(lines: DataFrame) -> DataFrame:
    """Deduplicate (basket, item) pairs and materialize them, clustered by basket."""
    pairs = lines.select(
        col("invoice_no").alias("basket"), col("stock_code").alias("item")
    )
    return materialize(
        aggregate_by_key(pairs.dropna(), "basket", lambda df: df.distinct())
    )


def _count_baskets(entries: DataFrame) -> int:
    return entries.select("basket").distinct().count()


def run_product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together in the sales history, for cross-selling."""
    return product_pair_affinity(
        get_accepted_lines(read_history(spark, data_dir), dates=False)
    )


def run_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product itemsets of any size in the sales history."""
    return find_frequent_itemsets(
        get_accepted_lines(read_history(spark, data_dir), dates=False)
    )

"""Derive a product master from invoice lines, since the shop does not maintain one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.components import find_connected_components
from tillroll.operators.lookup import Lookup
from tillroll.plans.cleaning.lines import (
    load_clean_history,
    clean_lines,
    drop_missing_stock_codes,
)
from tillroll.plans.products.affinity import compute_affinity_from_entries
from tillroll.sources.folders import materialize_with_cleanup, materialize
from tillroll.sources.tables import read_history

MIN_COLLECTION_CONFIDENCE = 0.2
MIN_COLLECTION_LIFT = 2


def product_catalog(lines: DataFrame) -> DataFrame:
    """Return one row per stock code with its description, selling period, latest price and revenue.

    The most frequent description is used, with ties broken by the lexicographically smallest. The
    latest price is the highest among the most recent lines.
    """
    # Aggregating on a struct requires a sort, so reduce the row count with a hash aggregation first.
    price_stats = (
        drop_missing_stock_codes(lines)
        .groupBy("stock_code", "description", "unit_price")
        .agg(
            count("*").alias("lines"),
            F.min("invoice_date").alias("first_sold"),
            F.max("invoice_date").alias("last_sold"),
            F.sum("total_price").alias("revenue"),
        )
    )
    last_sale = when(col("last_sold").isNotNull(), struct("last_sold", "unit_price"))
    description_stats = price_stats.groupBy("stock_code", "description").agg(
        F.sum("lines").alias("lines"),
        F.min("first_sold").alias("first_sold"),
        F.max(last_sale).alias("last_sale"),
        F.sum("revenue").alias("revenue"),
    )
    return description_stats.groupBy("stock_code").agg(
        min_by("description", struct(-col("lines"), "description")).alias(
            "description"
        ),
        count("*").alias("spellings"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sale")["last_sold"].alias("last_sold"),
        F.max("last_sale")["unit_price"].alias("latest_price"),
        F.sum("revenue").alias("revenue"),
    )


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Group stock codes that refer to the same product across relistings and renames.

    Groups are connected components of codes that share a lowercased, trimmed description. Each
    code is linked only to the smallest code with that description, so a description shared by
    thousands of codes produces thousands of edges rather than millions.
    """
    product_names = materialize(
        drop_missing_stock_codes(lines)
        .groupBy("stock_code", "description")
        .agg(F.sum("total_price").alias("revenue"))
        .select("stock_code", lower(trim("description")).alias("name"), "revenue")
    )
    valid_names = product_names.filter(col("name") != "").drop("revenue")
    min_code_lookup = Lookup(
        valid_names.groupBy("name").agg(F.min("stock_code").alias("first")), ["name"]
    )
    return _group_connected_products(
        product_names, min_code_lookup.attach(valid_names).select("stock_code", "first")
    )


def basket_sales(lines: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` per invoice and stock code."""
    revenue = F.sum("total_price").alias("revenue")
    return (
        drop_missing_stock_codes(lines).groupBy("invoice_no", "stock_code").agg(revenue)
    )


def find_product_collections(
    lines: DataFrame,
    min_confidence: float = MIN_COLLECTION_CONFIDENCE,
    min_lift: float = MIN_COLLECTION_LIFT,
    summed: bool = False,
) -> DataFrame:
    """Derive product categories by grouping stock codes that are frequently bought together.

    Groups are connected components of pairs that meet ``min_confidence`` in both directions.
    ``min_lift`` prevents bestsellers that co-occur by chance from merging unrelated groups.
    Set ``summed`` if ``lines`` has already been aggregated by ``basket_sales``.
    """
    sales = materialize(lines if summed else basket_sales(lines))
    entries = sales.select("invoice_no", "stock_code").dropna().toDF("basket", "item")
    pair_affinity = compute_affinity_from_entries(
        entries, min_confidence=min_confidence
    )
    edges = pair_affinity.filter(col("lift") >= min_lift)
    return _group_connected_products(sales, edges.select("code_a", "code_b"))


def _group_connected_products(sales: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each stock code in ``sales`` with its component's smallest code, size and revenue.

    Codes without edges form singleton groups.
    """
    components = find_connected_components(edges)
    members = materialize(
        sales.groupBy("stock_code")
        .agg(F.sum("revenue").alias("revenue"))
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .select(
            "stock_code", coalesce("root", "stock_code").alias("group_code"), "revenue"
        )
    )
    group_totals = members.groupBy("group_code").agg(
        count("*").alias("group_size"), F.sum("revenue").alias("group_revenue")
    )
    return Lookup(group_totals, ["group_code"]).attach(members.drop("revenue"))


def run_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product catalog, with one row per stock code in the sales history."""
    return cast_decimals_to_double(product_catalog(load_clean_history(spark, data_dir)))


def run_product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stock codes in the sales history into products, with each group's revenue."""
    lines = load_clean_history(spark, data_dir)
    return cast_decimals_to_double(
        materialize_with_cleanup(spark, product_identity_groups, lines)
    )


def run_product_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stock codes in the sales history into collections that are bought together."""
    sales = clean_lines(read_history(spark, data_dir), then=basket_sales)
    return cast_decimals_to_double(
        materialize_with_cleanup(
            spark, lambda: find_product_collections(sales, summed=True)
        )
    )

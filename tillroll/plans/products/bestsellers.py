"""Product rankings. Unless noted otherwise, products are keyed by stock code and description."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, desc, lit

from tillroll.functions.choices import first_match
from tillroll.functions.dates import month_start
from tillroll.functions.money import cast_decimals_to_double, safe_divide
from tillroll.operators.lookup import Lookup
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.top import get_top_n_with_ties, get_top_n
from tillroll.plans.cleaning.lines import (
    load_clean_history,
    drop_missing_stock_codes,
    filter_valid_dates,
)
from tillroll.sources.folders import materialize, publish

PRODUCT_KEYS = ["stock_code", "description"]

# Cumulative revenue thresholds in percent. A product gets the first class whose threshold has not
# been reached by the products ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def compute_product_totals(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and units sold per product."""
    return lines.groupBy(*PRODUCT_KEYS).agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").alias("quantity")
    )


def top_products_by_revenue(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue, with their units sold."""
    return get_top_n(compute_product_totals(lines), n, "revenue", PRODUCT_KEYS)


def top_products_by_quantity(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by units sold, with their revenue."""
    totals = compute_product_totals(lines).select(*PRODUCT_KEYS, "quantity", "revenue")
    return get_top_n(totals, n, "quantity", PRODUCT_KEYS)


def compute_product_country_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate revenue per country and product."""
    return lines.groupBy("country", *PRODUCT_KEYS).agg(
        F.sum("total_price").alias("revenue")
    )


def top_products_by_country(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return each country's top ``n`` products by revenue, with ties, ordered by country and rank."""
    top_products = get_top_n_with_ties(
        compute_product_country_revenue(lines), n, "revenue", ["country"]
    )
    return top_products.orderBy("country", "rank")


def get_monthly_top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return each month's top ``n`` stock codes by revenue, with ties.

    ``previous_rank`` is the rank in the previous month, even if it was outside the top ``n``.
    """
    monthly_revenue = materialize(
        drop_missing_stock_codes(filter_valid_dates(lines))
        .groupBy(month_start(), "stock_code")
        .agg(F.sum("total_price").alias("revenue"))
    )
    tie_counts = monthly_revenue.groupBy("month_start", "revenue").agg(
        count("*").alias("codes")
    )
    ranks = with_running_totals(
        tie_counts, ["codes"], [desc("revenue")], ["month_start"]
    ).select(
        "month_start",
        "revenue",
        (col("running_codes") - col("codes") + 1).cast("int").alias("previous_rank"),
    )
    previous_ranks = (
        Lookup(ranks, ["month_start", "revenue"])
        .attach(monthly_revenue)
        .select(
            add_months("month_start", 1).alias("month_start"),
            "stock_code",
            "previous_rank",
        )
    )
    top_products = get_top_n_with_ties(monthly_revenue, n, "revenue", ["month_start"])
    return top_products.join(previous_ranks, ["month_start", "stock_code"], "left")


def compute_product_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank all stock codes by revenue and add their cumulative revenue share and ABC class."""
    product_revenue = (
        drop_missing_stock_codes(lines)
        .groupBy("stock_code")
        .agg(F.sum("total_price").alias("revenue"), lit(1).alias("codes"))
    )
    ranked = with_running_totals(
        product_revenue, ["revenue", "codes"], [desc("revenue"), "stock_code"]
    )
    running_revenue = col("running_revenue")
    total_revenue = col("total_revenue")
    preceding_revenue = running_revenue - col("revenue")
    class_rules = [
        (preceding_revenue * 100 < total_revenue * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "stock_code",
        "revenue",
        col("running_codes").alias("pos"),
        safe_divide(running_revenue, total_revenue).alias("cumulative_share"),
        first_match(class_rules, DEFAULT_ABC_CLASS).alias("abc_class"),
    )


def run_top_products_by_revenue(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the top ten products by revenue in the sales history as ``top_products``."""
    top_products = top_products_by_revenue(load_clean_history(spark, data_dir))
    return publish(top_products, output_root, "top_products")


def run_top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold in the sales history."""
    return cast_decimals_to_double(
        top_products_by_quantity(load_clean_history(spark, data_dir))
    )


def run_product_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country and product over the sales history."""
    return cast_decimals_to_double(
        compute_product_country_revenue(load_clean_history(spark, data_dir))
    )


def run_top_products_by_country(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish each country's top five products by revenue as ``top_products_by_country``."""
    top_products = top_products_by_country(load_clean_history(spark, data_dir))
    return publish(top_products, output_root, "top_products_by_country").orderBy(
        "country", "rank"
    )


def run_monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten stock codes by revenue, with their previous month's rank."""
    return cast_decimals_to_double(
        get_monthly_top_products(load_clean_history(spark, data_dir))
    )


def run_product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the stock codes in the sales history by cumulative revenue share."""
    return cast_decimals_to_double(
        compute_product_abc_classes(load_clean_history(spark, data_dir))
    )

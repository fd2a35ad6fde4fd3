"""Flag anomalous orders for review as likely data entry errors or abuse.

Baselines are estimated on a log scale, per product from its lines and per customer from their
orders. Each signal is a distance from such a baseline in standard deviations:

``price``     a line is priced far above or below the product's typical price
``quantity``  a line has far more units than usual for both the product and the customer
``value``     the order total is far higher than in the customer's other orders
``breadth``   the order has far more lines than the customer's other orders
``country``   the order is an established customer's only one from that country
"""

from math import log1p

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
    lower,
    sqrt,
    struct,
    trim,
    when,
)

from tillroll.functions.choices import first_match
from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.deviations import with_z_scores
from tillroll.operators.grouping import aggregate_by_key
from tillroll.operators.lookup import Lookup
from tillroll.operators.ordering import with_row_number
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.sources.folders import materialize_with_cleanup, materialize

REVIEW_THRESHOLD = 6.0
# Once a customer averages this many other orders per country, a new country alone triggers a review.
MIN_BASELINE_ORDERS = 20
UNKNOWN_COUNTRY = "not stated"


def unusual_orders(
    lines: DataFrame, review_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return an anomaly ``score`` and rank (``pos``) per order, keyed by invoice and customer.

    The score is the Euclidean norm of the signals, and ``reason`` names the largest one. For the
    two line-level signals, ``stock_code`` identifies the anomalous line.
    """
    orders = _with_customer_baselines(_score_orders_by_product(lines))
    is_one_off_country = (col("orders_there") == 1) & (
        col("country") != UNKNOWN_COUNTRY
    )
    orders_per_country = col("peers") / greatest(col("countries") - 1, lit(1))
    history_weight = sqrt(F.log1p(orders_per_country) / log1p(MIN_BASELINE_ORDERS))
    signals = {
        "price": col("oddest_price.z"),
        "quantity": least("bulk", "bulk_z"),
        "value": col("log_value_z"),
        "breadth": col("log_lines_z"),
        "country": when(is_one_off_country, REVIEW_THRESHOLD * history_weight),
    }
    top_signal = first_match(
        (col(name) == greatest(*signals), name) for name in signals
    )
    outlier_code = first_match(
        (col("reason") == name, col(f"oddest_{name}.stock_code"))
        for name in ("price", "quantity")
    )
    scored_orders = (
        orders.withColumns({name: greatest(z, lit(0.0)) for name, z in signals.items()})
        .withColumn("reason", top_signal)
        .select(
            "invoice_no",
            "customer_id",
            "order_date",
            "line_count",
            "order_total",
            F.round(sqrt(sum(col(name) ** 2 for name in signals)), 4).alias("score"),
            "reason",
            outlier_code.alias("stock_code"),
        )
        .withColumn("needs_review", col("score") >= review_score)
    )
    return with_row_number(
        scored_orders, [desc("score"), "invoice_no", "customer_id"]
    ).drop("group_size")


def _score_orders_by_product(lines: DataFrame) -> DataFrame:
    features = {"log_price": log("unit_price"), "log_quantity": log("quantity")}
    invoiced_lines = materialize(
        lines.filter(col("invoice_no").isNotNull()).drop("description")
    )
    scored_lines = with_z_scores(
        invoiced_lines.withColumns(features), "stock_code", list(features)
    )

    def aggregate_orders(df: DataFrame) -> DataFrame:
        return df.groupBy("invoice_no", "customer_id").agg(
            F.min("invoice_date").alias("order_date"),
            count("*").alias("line_count"),
            F.sum("total_price").alias("order_total"),
            lower(trim(F.min("country"))).alias("country"),
            F.max(struct(F.abs("log_price_z").alias("z"), "stock_code")).alias(
                "oddest_price"
            ),
            F.max(struct(col("log_quantity_z").alias("z"), "stock_code")).alias(
                "oddest_quantity"
            ),
        )

    return materialize(
        aggregate_by_key(
            scored_lines, "invoice_no", aggregate_orders, stored_keys=invoiced_lines
        )
    )


def _with_customer_baselines(orders: DataFrame) -> DataFrame:
    features = {
        "log_value": F.log1p("order_total"),
        "log_lines": log("line_count"),
        "bulk": col("oddest_quantity.z"),
    }
    join_keys = ["customer_id", "country"]
    country_count = count_if(col("country") != UNKNOWN_COUNTRY).over(
        Window.partitionBy("customer_id")
    )
    order_counts = orders.groupBy(*join_keys).agg(count("*").alias("orders_there"))
    country_lookup = Lookup(
        order_counts.withColumn("countries", country_count), join_keys
    )
    scored_orders = with_z_scores(
        orders.withColumns(features), "customer_id", list(features)
    )
    return country_lookup.attach(scored_orders)


def run_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders in the sales history by deviation from their product and customer baselines."""
    return cast_decimals_to_double(
        materialize_with_cleanup(
            spark, unusual_orders, load_clean_history(spark, data_dir)
        )
    )

"""Detect customer IDs that are the same number in different formats.

Spreadsheets turn ``100412`` into ``100412,0`` or ``0100412``. All other reports compare IDs as
exact strings, so such a customer is split into several until the IDs are corrected at the source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from tillroll.functions.money import cast_decimals_to_double
from tillroll.operators.lookup import Lookup
from tillroll.plans.cleaning.lines import load_clean_history
from tillroll.sources.folders import materialize

# Captures the number without surrounding spaces, leading zeros or an all-zero fractional part.
NUMERIC_ID_PATTERN = r"^ *0*([1-9]\d*+|0)(?:[.,]0+)? *\z"


def find_customer_id_aliases(lines: DataFrame) -> DataFrame:
    """Return the IDs that share a canonical ID, with their individual and merged revenue."""
    customers = materialize(
        lines.groupBy("customer_id")
        .agg(count("*").alias("line_count"), F.sum("total_price").alias("revenue"))
        .withColumn(
            "canonical_id", regexp_extract("customer_id", NUMERIC_ID_PATTERN, 1)
        )
    )
    canonical_ids = (
        customers.filter(col("canonical_id") != "")
        .groupBy("canonical_id")
        .agg(count("*").alias("spellings"), F.sum("revenue").alias("merged_revenue"))
    )
    return Lookup(canonical_ids.filter(col("spellings") > 1), ["canonical_id"]).attach(
        customers
    )


def run_customer_id_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer IDs in the history table that normalize to the same number."""
    return cast_decimals_to_double(
        find_customer_id_aliases(load_clean_history(spark, data_dir))
    )

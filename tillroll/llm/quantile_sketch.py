"""Mergeable quantile sketches represented as DataFrames.

A sketch counts values in buckets with geometrically growing bounds, following Masson et al.,
"DDSketch" (2019). Merging sums the counts, so quantiles are independent of partitioning and merge
order. A group of any size reduces to a few hundred rows, partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, when

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(
    df: DataFrame, value: Column, group_columns: Sequence[str]
) -> DataFrame:
    """Count non-negative values per group and ``bucket`` as ``weight``. Zeros get a null bucket."""
    bucket = ceil(F.log(value) / log(BUCKET_GROWTH_FACTOR)).alias("bucket")
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_columns, bucket)
        .agg(count("*").alias("weight"))
    )


def merge(sketches: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge sketches from subgroups or from a union of several runs into one sketch per group."""
    return sketches.groupBy(*group_columns, "bucket").agg(
        F.sum("weight").alias("weight")
    )


def estimate_quantiles(
    sketches: DataFrame,
    probabilities: Mapping[str, float],
    group_columns: Sequence[str],
) -> DataFrame:
    """Return each group's ``size`` and named quantiles, accurate to within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*group_columns)
    cumulative = merge(sketches, group_columns).withColumns(
        {
            "up_to": F.sum("weight").over(window.orderBy("bucket")),
            "all": F.sum("weight").over(window),
        }
    )
    bucket_value = coalesce(
        2 * F.pow(BUCKET_GROWTH_FACTOR, "bucket") / (BUCKET_GROWTH_FACTOR + 1), lit(0.0)
    )
    quantiles = [
        F.min(when(col("up_to") >= probability * col("all"), bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative.groupBy(*group_columns).agg(
        F.sum("weight").alias("size"), *quantiles
    )

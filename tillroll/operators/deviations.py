"""Leave-one-out z-scores within groups."""

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, try_divide

from tillroll.operators.lookup import Lookup

# Prior weight, in rows, for shrinking a group's variance toward the pooled variance.
PRIOR_ROWS = 10
MIN_VARIANCE = 1e-4


def with_z_scores(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Add leave-one-out z-scores as ``<measure>_z`` and the count of other group rows as ``peers``.

    Excluding the row itself keeps an outlier from biasing its own baseline. A row in a single-row
    group has 0 ``peers`` and is scored against the global statistics. Group statistics are just a
    count and two sums, so their size is independent of group size. ``df`` is read twice.
    """
    power_sums = [
        F.sum(col(name) ** power).alias(f"{name}_{power}")
        for name in measures
        for power in (1, 2)
    ]
    group_stats = Lookup(
        df.groupBy(key).agg(F.count("*").alias("rows"), *power_sums), [key]
    )
    global_stats = group_stats.table.agg(
        *[_global_stats(name).alias(name) for name in measures]
    ).first()
    return group_stats.attach(df).select(
        *df.columns,
        *[_z_score(name, global_stats[name]).alias(f"{name}_z") for name in measures],
        (col("rows") - 1).alias("peers"),
    )


def _global_stats(measure: str) -> Column:
    count = col("rows")
    total = col(f"{measure}_1")
    sum_sq = col(f"{measure}_2")
    mean = F.sum(total) / F.sum(count)
    pooled_variance = try_divide(F.sum(sum_sq - total**2 / count), F.sum(count - 1))
    return struct(
        coalesce(mean, lit(0.0)).alias("mean"),
        greatest(F.sum(sum_sq) / F.sum(count) - mean**2, lit(MIN_VARIANCE)).alias(
            "variance"
        ),
        greatest(pooled_variance, lit(MIN_VARIANCE)).alias("group_variance"),
    )


def _z_score(measure: str, global_stats: Row) -> Column:
    value = col(measure)
    num_peers = col("rows") - 1
    mean = try_divide(col(f"{measure}_1") - value, num_peers)
    sum_sq_dev = greatest(
        col(f"{measure}_2") - value**2 - num_peers * mean**2, lit(0.0)
    )
    variance = (sum_sq_dev + PRIOR_ROWS * global_stats.group_variance) / (
        num_peers - 1 + PRIOR_ROWS
    )
    group_z_score = (value - mean) / F.sqrt(variance + try_divide(variance, num_peers))
    return coalesce(
        group_z_score, (value - global_stats.mean) / sqrt(global_stats.variance)
    )

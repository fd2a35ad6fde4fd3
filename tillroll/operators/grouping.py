"""High-cardinality aggregations with a bounded number of rows per task.

Spark runs a map-side partial aggregation first. When few rows share a group, this saves nothing
and makes each task buffer, and soon spill, its entire input. This module instead repartitions by
part of the grouping key before aggregating. Adjacent rows stay together, which makes shuffles and
output files much smaller.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

ROWS_PER_TASK_SETTING = "spark.tillroll.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 2_000
KEY_BUCKETS = 4_096


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that respects ``spark.tillroll.rowsPerTask`` and keeps cores busy."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(ceil(row_count / _get_rows_per_task(spark)), min_partitions, 1)


def aggregate_by_key(
    df: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    stored_keys: DataFrame | None = None,
    range_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``aggregate(df)`` partitioned by ``key``. Each group must have one ``key`` value.

    Keys are first counted in a fixed number of hash buckets. Pass ``stored_keys`` to count a
    cheaper table with the same keys. Skewed buckets, with more rows than one task should get, skip
    the repartition: map-side aggregation combines their duplicates, and the result is shuffled by
    the full grouping key.

    If ``range_cols`` lists additional grouping columns, rows are range-partitioned by those and
    ``key``. Otherwise, input that fits in a single task is not repartitioned.
    """
    bucket = pmod(xxhash64(key), lit(KEY_BUCKETS))
    counts = dict(
        (df if stored_keys is None else stored_keys).groupBy(bucket).count().collect()
    )
    total_rows = sum(counts.values())
    if total_rows <= _get_rows_per_task(df.sparkSession) and not range_cols:
        return aggregate(df)
    num_partitions = compute_num_partitions(df.sparkSession, total_rows)
    skew_threshold = total_rows / num_partitions + total_rows / KEY_BUCKETS
    skewed_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > skew_threshold
    ]

    def repartition(input_df: DataFrame) -> DataFrame:
        if range_cols:
            return input_df.repartitionByRange(num_partitions, *range_cols, key)
        return input_df.repartition(num_partitions, key)

    if not skewed_buckets:
        return aggregate(repartition(df))
    is_skewed = bucket.isin(skewed_buckets)
    non_skewed_agg = aggregate(repartition(df.filter(~is_skewed)))
    return non_skewed_agg.unionByName(aggregate(df.filter(is_skewed)))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))

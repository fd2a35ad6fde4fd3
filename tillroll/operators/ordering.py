"""Row numbers, ntiles and running totals over groups that are too large for one task.

A window function sends each group to a single task. These operators instead range-partition the
rows into partitions of similar size, so a large group can span many of them. Each partition is
processed independently and then offset using a small table of per-partition totals.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tillroll.functions.choices import lookup_int
from tillroll.operators.lookup import Lookup
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
IDS_PER_PARTITION = 2**33


def with_row_number(
    df: DataFrame, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``pos``, the 1-based row number within each group, and ``group_size``.

    ``order`` must break all ties for the row numbers to be deterministic.
    """
    numbered, row_count = _assign_global_row_numbers(df, [*within, *order])
    if not within:
        return numbered.withColumn("group_size", lit(row_count).cast("long"))
    group_stats = numbered.groupBy(*within).agg(
        F.min("pos").alias("_first_pos"), count("*").alias("group_size")
    )
    joined = Lookup(group_stats, within).attach(numbered)
    return joined.withColumn("pos", col("pos") - col("_first_pos") + 1).drop(
        "_first_pos"
    )


def with_running_totals(
    df: DataFrame, measures: Sequence[str], order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<measure>`` and the group's ``total_<measure>`` for each non-null measure.

    Running totals include the current row. ``order`` must break all ties.
    """
    partitioned = materialize(_range_partition(df, [*within, *order]))
    subtotals = partitioned.groupBy(*within, "_slice").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    # The offset windows process only one row per range partition, regardless of group size.
    group_window = Window.partitionBy(*within)
    offsets = subtotals.select(
        *within,
        "_slice",
        *[
            _sum_preceding_partitions(name, within).alias(f"running_{name}")
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in measures],
    )
    running_window = (
        Window.partitionBy(*within, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        Lookup(offsets, [*within, "_slice"])
        .attach(partitioned)
        # Hash partitioning on _slice would give some tasks several ranges and others none.
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
        .withColumns(running_totals)
        .drop("_slice")
    )


def ntile(num_tiles: int) -> Column:
    """Compute SQL ``ntile`` from ``pos`` and ``group_size``: near-equal tiles, larger ones first."""
    index = col("pos") - 1
    group_size = col("group_size")
    base_size = integer_divide(group_size, num_tiles)
    num_large_tiles = group_size % num_tiles
    in_large_tile = index < num_large_tiles * (base_size + 1)
    tile_idx = when(in_large_tile, integer_divide(index, base_size + 1)).otherwise(
        integer_divide(index - num_large_tiles, greatest(base_size, lit(1)))
    )
    return (tile_idx + 1).cast("int")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without floating-point precision loss."""
    return call_function("div", dividend, lit(divisor))


def compute_exact_percentiles(
    df: DataFrame, value_col: str, percents: Sequence[int], within: Sequence[str]
) -> DataFrame:
    """Return each group's ``size`` and nearest-rank percentiles.

    ``p<percent>`` is the value at rank ceil(percent * size / 100). Only the distinct values are
    sorted, each weighted by its row count.
    """
    histogram = df.groupBy(*within, value_col).agg(count("*").alias("rows"))
    cumulative = with_running_totals(histogram, ["rows"], [value_col], within)

    def percentile(percent: int) -> Column:
        reaches_rank = col("running_rows") * 100 >= col("total_rows") * percent
        return F.min(when(reaches_rank, col(value_col))).alias(f"p{percent}")

    return cumulative.groupBy(*within).agg(
        F.sum("rows").alias("size"), *map(percentile, percents)
    )


def _assign_global_row_numbers(
    df: DataFrame, order: SortOrder
) -> tuple[DataFrame, int]:
    """Return ``df`` with a global ``pos``, and its row count. Collects one count per partition."""
    sorted_df = _range_partition(df, order).sortWithinPartitions(*order)
    local_pos = monotonically_increasing_id() % IDS_PER_PARTITION + 1
    numbered = materialize(sorted_df.withColumn("pos", local_pos))
    counts = dict(numbered.groupBy("_slice").count().collect())
    partition_ids = range(max(counts, default=0) + 1)
    offsets = list(accumulate((counts.get(i, 0) for i in partition_ids), initial=0))
    global_pos = lookup_int(offsets, col("_slice")) + col("pos")
    return numbered.select(*df.columns, global_pos.alias("pos")), offsets[-1]


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``_slice``.

    Range boundaries are sampled, so the result must be materialized before it is reused.
    """
    return df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def _sum_preceding_partitions(measure: str, within: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(measure).over(preceding_window), lit(0))

"""Reproducible random sampling that depends only on the data and seed, not on partitioning."""

from itertools import accumulate
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from tillroll.functions.choices import first_match

MAX_DRAWS = 1_000_000
BUCKETS = 65_536
# A Poisson(1) weight reaches this cap with a probability below 1e-9.
MAX_WEIGHT = 12


def sample_with_replacement(df: DataFrame, draws: int, seed: int) -> DataFrame:
    """Sample min(``draws``, row count) rows uniformly with replacement, numbered by ``draw_no``."""
    return draw_independent_samples(df, 1, draws, seed).drop("sample_no")


def draw_independent_samples(
    df: DataFrame, samples: int, draws: int, seed: int
) -> DataFrame:
    """Draw multiple samples with replacement using shared scans, with a 1-based ``sample_no``.

    The table is scanned twice, with no global sort. The first scan counts the rows per hash
    bucket, which maps a random row index to a bucket and an offset. The second scan shuffles
    only the sampled buckets, with duplicate rows collapsed to a count.
    """
    if min(samples, draws) < 0 or samples * draws > MAX_DRAWS:
        raise ValueError(
            f"{samples} times {draws} draws are not between 0 and {MAX_DRAWS}"
        )
    bucketed = df.withColumn("_bucket", pmod(xxhash64(*df.columns), lit(BUCKETS)))
    sizes = bucketed.groupBy("_bucket").count().toArrow().sort_by("_bucket")
    # Each draw is one row of four numbers, so MAX_DRAWS bounds the broadcast size.
    positions = df.sparkSession.createDataFrame(
        _draw_sample_positions(sizes, samples, draws, seed)
    )
    candidates = bucketed.join(broadcast(positions), "_bucket", "left_semi")
    bucket_window = Window.partitionBy("_bucket").orderBy(*df.columns)
    offset_ranges = (
        candidates.groupBy(*bucketed.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_end", F.sum("_copies").over(bucket_window))
    )
    return (
        offset_ranges.join(broadcast(positions), "_bucket")
        .filter(col("_place").between(col("_end") - col("_copies"), col("_end") - 1))
        .select("sample_no", "draw_no", *df.columns)
    )


def poisson_weight(row_hash: Column) -> Column:
    """Map a 64-bit hash to a Poisson(1) weight: the row's count in a bootstrap resample."""
    cdf = accumulate(exp(-1) / factorial(k) for k in range(MAX_WEIGHT))
    cases = [
        (row_hash < int((cum_prob - 0.5) * 2**64), k) for k, cum_prob in enumerate(cdf)
    ]
    return first_match(cases, default=MAX_WEIGHT)


def _draw_sample_positions(
    bucket_sizes: pa.Table, samples: int, draws: int, seed: int
) -> pa.Table:
    sizes = bucket_sizes["count"].to_numpy()
    end_offsets = np.cumsum(sizes)
    row_count = int(sizes.sum())
    draw_numbers = np.arange(1, min(draws, row_count) + 1)
    row_indices = np.random.default_rng(seed).integers(
        row_count, size=samples * len(draw_numbers)
    )
    bucket_indices = np.searchsorted(end_offsets, row_indices, side="right")
    return pa.table(
        {
            "sample_no": np.repeat(np.arange(1, samples + 1), len(draw_numbers)),
            "draw_no": np.tile(draw_numbers, samples),
            "_bucket": bucket_sizes["_bucket"].to_numpy()[bucket_indices],
            "_place": row_indices - (end_offsets - sizes)[bucket_indices],
        }
    )

"""Sample training data with small intermediate results, regardless of the number of tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

# The pre-filter keeps this multiple of the sample size to allow for sampling variance and filters.
OVERSAMPLING_FACTOR = 3


def bounded_sample(
    df: DataFrame, key: Column, sample_size: int, population_size: int
) -> DataFrame:
    """Return at most ``sample_size`` distinct rows with the smallest hashes of ``key``.

    With a sort and limit alone, every task would emit ``sample_size`` rows. To avoid that, the
    ``population_size`` input rows are pre-filtered to a hash range expected to contain a small
    multiple of ``sample_size`` rows in total.
    """
    key_hash = xxhash64(key)
    in_range = key_hash / 2.0**64 + 0.5 <= OVERSAMPLING_FACTOR * sample_size / max(
        population_size, 1
    )
    return df.filter(in_range).distinct().orderBy(key_hash).limit(sample_size)

"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tillroll.functions.choices import lookup_int
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import materialize_with_metrics

BROADCAST_SETTING = "spark.tillroll.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_FIELD = 24
BUCKETS_PER_TASK = 8
BLOOM_KEYS_PER_WORD = 4
BLOOM_WORDS_PER_ROW = 16


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a decoded size is within ``spark.tillroll.broadcastBytes``."""
    return size_bytes <= _get_broadcast_threshold(spark)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``existing``, using null-safe equality.

    ``incoming`` should be materialized. Its keys populate a Bloom filter sized to always fit in a
    broadcast, and only existing keys that pass the filter are shuffled for the exact anti join.
    Each filter row packs many words to minimize row overhead and leave more space for bits, since
    a saturated filter lets nearly all existing keys through.
    """
    existing = existing.select(*keys)
    max_bloom_rows = _get_broadcast_threshold(existing.sparkSession) // (
        2 * BYTES_PER_FIELD + 8 * BLOOM_WORDS_PER_ROW
    )
    if max_bloom_rows > 0:
        bloom_rows = min(
            incoming.count() // (BLOOM_KEYS_PER_WORD * BLOOM_WORDS_PER_ROW) + 1,
            max_bloom_rows,
        )
        key_hash = xxhash64(
            *[col(field.name).cast(field.dataType) for field in existing.schema]
        )

        def bit_mask(shift: int) -> Column:
            bit_idx = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            return call_function("shiftleft", lit(1).cast("long"), bit_idx)

        bloom_cols = {
            "_row": pmod(shiftright(key_hash, 20), lit(bloom_rows)),
            "_word": pmod(shiftright(key_hash, 12), lit(BLOOM_WORDS_PER_ROW)).cast(
                "int"
            ),
            "_bits": bit_mask(0).bitwiseOR(bit_mask(6)),
        }
        row_idx, word_idx, mask = map(col, bloom_cols)
        words = [
            bit_or(when(word_idx == i, mask).otherwise(0))
            for i in range(BLOOM_WORDS_PER_ROW)
        ]
        by_row = incoming.withColumns(bloom_cols).groupBy(row_idx.alias("_at"))
        bloom = broadcast(by_row.agg(array(*words).alias("_words")))
        might_contain = (row_idx == col("_at")) & (
            get("_words", word_idx).bitwiseAND(mask) == mask
        )
        existing = (
            existing.withColumns(bloom_cols)
            .join(bloom, might_contain, "left_semi")
            .drop(*bloom_cols)
        )
    return join_null_safe(incoming, existing, keys, "left_anti")


class Lookup:
    """A materialized lookup table, normally with one row per key, for many-to-one joins.

    The table is broadcast if its decoded size is within ``spark.tillroll.broadcastBytes``.
    Otherwise both sides are shuffled and skewed keys are salted. Joins are null-safe. If the table
    has duplicate keys, an input row is joined to every match.

    Broadcasts stay in memory after their join, so the threshold is divided by ``num_lookups`` when
    several lookups are used together.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], num_lookups: int = 1):
        self.keys = list(keys)
        self.table, metrics = materialize_with_metrics(
            table, rows=count("*"), size=F.sum(_estimate_row_bytes(table.schema))
        )
        self.row_count: int = metrics["rows"]
        self.is_small = fits_broadcast(
            table.sparkSession, (metrics["size"] or 0) * num_lookups
        )

    def attach(
        self, df: DataFrame, how: str = "inner", stored_keys: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup's non-key columns to ``df``. Use ``how="left"`` to keep unmatched rows.

        Broadcast and shuffle joins give the same result. A shuffle join first counts the keys of
        ``df``; if those are expensive to compute, pass a table with the same hot keys as
        ``stored_keys``.
        """
        if self.is_small:
            return join_null_safe(df, broadcast(self.table), self.keys, how)
        num_salts = self._salts_per_key(df if stored_keys is None else stored_keys)
        # Hashing keeps each row's salt stable across task retries. The partition id is included
        # so that even identical rows are spread across salts.
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        salted = df.withColumn(
            "_salt", pmod(F.hash(*hashable_cols, spark_partition_id()), num_salts)
        )
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return join_null_safe(salted, replicated, [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the lookup table (left semi join)."""
        return self.attach(df, "left_semi")

    def _salts_per_key(self, df: DataFrame) -> Column:
        """Return the number of salt values to use for each row's key.

        Rows are counted per hash bucket, so the number of counts collected is independent of key
        cardinality. Keys in a bucket with n times the average row count get n salts.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        num_buckets = num_partitions * BUCKETS_PER_TASK
        bucket = pmod(xxhash64(*self.keys), lit(num_buckets)).cast("int")
        counts = dict(df.groupBy(bucket).count().collect())
        avg_count = max(sum(counts.values()) / num_buckets, 1)
        salt_counts = [
            max(round(counts.get(i, 0) / avg_count), 1) for i in range(num_buckets)
        ]
        return lookup_int(salt_counts, bucket)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_row_bytes(schema: StructType) -> Column:
    variable_width_types = (StringType, BinaryType, ArrayType, StructType)
    lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in schema
        if isinstance(field.dataType, variable_width_types)
    ]
    return sum(lengths, lit(BYTES_PER_FIELD * len(schema)).cast("long"))

"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Each fingerprint is split into segments and embedded as a point of per-segment bit counts. Flipping
a bit moves that point by one step, so the Manhattan distance between two points is a lower bound
on their fingerprints' Hamming distance. The points are range-joined on a grid: each is expanded to
the cells within half the maximum distance, so two share a cell exactly when the bound allows a
match. Candidate pairs are then verified by exact Hamming distance, with no false negatives.

Fingerprints are deduplicated before the join, so exact duplicates are never compared and each
fingerprint has a bounded number of neighbours, regardless of its group's size.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    shiftrightunsigned,
    signum,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.arrays import iter_batch_slices
from tillroll.llm.columns import (
    DOCUMENT_KEY,
    ascii_lower,
    let,
    text_hash,
    text_or_empty,
    join_findings,
    extract_words,
)
from tillroll.llm.tables import read_table
from tillroll.llm.words import limit_arrow_batch_size
from tillroll.operators.components import find_connected_components
from tillroll.operators.lookup import Lookup
from tillroll.operators.ordering import integer_divide
from tillroll.session import get_shuffle_partitions
from tillroll.sources.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Two unrelated fingerprints share all 32 bit counts with probability 2**-45, so collisions stay
# rare up to tens of billions of documents. With 16 segments, that holds up to about ten million.
SEGMENTS = 32
# Number of chained lookups in grouping and deduplication; each table grows with the duplicate count.
LOOKUPS = 4

HASHES_PER_BATCH = 1 << 19
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's key and SimHash: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first, and every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words forms a single shingle; one with no words has ``fingerprint`` 0.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return xxhash64(array_join(F.slice(words, start, shingle_words), " "))

        last_start = greatest(size(words) - shingle_words + 1, lit(1))
        return when(size(words) > 0, transform(sequence(lit(1), last_start), hash_at))

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(2, "fingerprint", _majority_bits(batch["hashes"]))

    hashes = let(extract_words(ascii_lower(text_or_empty())), hash_shingles).alias(
        "hashes"
    )
    hashed = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long"), text_hash(), hashes
    )
    return hashed.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """Return all pairs ``one`` < ``other`` within Hamming distance ``max_distance``.

    Expects a materialized DataFrame with a ``fingerprint`` column.
    """
    if segments not in (4, 8, 16, 32):
        raise ValueError("a fingerprint can be cut into 4, 8, 16 or 32 segments")
    # The input is small relative to the work it generates, so repartition before exploding it.
    points = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    left = _expand_neighbor_cells(points, ceil(max_distance / 2), segments).toDF(
        "one", "cell"
    )
    right = _expand_neighbor_cells(points, max_distance // 2, segments).toDF(
        "other", "cell"
    )
    within_distance = bit_count(col("one").bitwiseXOR(col("other"))) <= max_distance
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    candidates = left.join(right.hint("merge"), "cell")
    return (
        candidates.filter((col("one") < col("other")) & within_distance)
        .select("one", "other")
        .distinct()
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``root``, ``group_size`` and ``component_id``.

    A group is a connected component of near-duplicate fingerprints. ``root`` is its smallest
    fingerprint and ``component_id`` its smallest ``doc_id``, null only if all its ids are null.
    Null and empty texts have fingerprint 0 and are matched normally. Empty input yields no groups.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    aggregations = [
        F.min("component_id").alias("component_id"),
        F.sum("group_size").alias("group_size"),
    ]
    singletons = fingerprints.withColumns(
        {"component_id": col("doc_id"), "group_size": lit(1)}
    )
    distinct_fingerprints = materialize(
        singletons.groupBy("fingerprint").agg(*aggregations)
    )

    roots = find_connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    )
    root = coalesce("root", "fingerprint").alias("root")
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(with_roots.withColumn("root", root))
    groups = Lookup(
        with_roots.groupBy("root").agg(*aggregations).filter("group_size > 1"),
        ["root"],
        LOOKUPS,
    )
    members = Lookup(
        groups.attach(with_roots.select("fingerprint", "root")),
        ["fingerprint"],
        LOOKUPS,
    )
    return members.attach(fingerprints, "left").select(
        *fingerprints.columns,
        root,
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one row of ``docs`` per ``group_near_duplicates`` group, with all columns.

    The row with the group's smallest id is kept. Ties are broken by row content.
    """
    members = groups.filter("group_size > 1").groupBy("root", *DOCUMENT_KEY).count()
    members = materialize(members)
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    min_sort_key = F.min(sort_key).alias("first")
    representatives = Lookup(
        members.groupBy("root").agg(min_sort_key), ["root"], LOOKUPS
    )
    flagged_members = representatives.attach(members).withColumn(
        "stays", sort_key == col("first")
    )
    duplicates = flagged_members.filter(~col("stays") | (col("count") > 1))
    findings = Lookup(duplicates.select(*DOCUMENT_KEY, "stays"), DOCUMENT_KEY, LOOKUPS)

    flagged_docs = join_findings(docs, findings, groups)
    deduplicated = flagged_docs.filter(col("stays").isNull()).select("row")
    if not findings.table.filter("stays").isEmpty():
        window = Window.partitionBy(*DOCUMENT_KEY).orderBy(xxhash64(to_json("row")))
        ranked = flagged_docs.filter("stays").withColumn(
            "twin", row_number().over(window)
        )
        deduplicated = deduplicated.union(ranked.filter("twin = 1").select("row"))
    return deduplicated.select("row.*")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise majority of each text's hashes.

    A histogram of byte values per text and byte position gives eight bit counts at once.
    """
    counts = hashes.value_lengths().fill_null(0).to_numpy()
    majority = np.zeros((len(hashes), 8, 8), bool)
    for batch_slice in iter_batch_slices(counts + 256, HASHES_PER_BATCH):
        batch_size = batch_slice.stop - batch_slice.start
        bin_offsets = np.repeat(np.arange(batch_size) * 256, counts[batch_slice])
        hash_bytes = (
            hashes[batch_slice].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        )
        for byte in range(8):
            histogram = np.bincount(
                bin_offsets + hash_bytes[:, byte], minlength=batch_size * 256
            )
            majority[batch_slice, byte] = (
                2 * (histogram.reshape(batch_size, 256) @ BITS_OF_BYTE)
                > counts[batch_slice, None]
            )
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _expand_neighbor_cells(points: DataFrame, radius: int, segments: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``cell`` within a Manhattan ``radius`` of its point.

    A cell id has one digit per segment, in a base large enough for any segment's bit count.
    """
    width = 64 // segments
    strides = [(width + 1) ** segment for segment in range(segments)]

    def count_segment_bits(segment: int) -> Column:
        bits = shiftrightunsigned("fingerprint", segment * width).bitwiseAND(
            2**width - 1
        )
        return bit_count(bits).cast("long")

    origin_cell = sum(
        count_segment_bits(segment) * stride for segment, stride in enumerate(strides)
    )
    cells = points.select("fingerprint", origin_cell.alias("cell"))
    step = col("step")
    digit = integer_divide(col("cell"), greatest(F.abs(step), lit(1))) % (width + 1)
    steps = lit([0, *strides, *[-stride for stride in strides]])
    for iteration in range(radius):
        expanded = cells.withColumn("step", explode(steps))
        in_bounds = expanded.filter((digit + signum(step)).between(0, width))
        cells = in_bounds.select("fingerprint", (col("cell") + step).alias("cell"))
        if iteration:
            cells = cells.distinct()
    return cells


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and label it with the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id", "group_size")

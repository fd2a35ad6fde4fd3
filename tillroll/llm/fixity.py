"""Audit two replicas of a WARC collection against each other using Merkle trees.

A file's leaves are the SHA-256 hashes of its records' stored bytes. Each internal node covers a
fixed offset range and hashes its children in order, so the replicas' nodes stay aligned even if
corruption has merged or split records. Each replica is hashed once, by the tasks that read it. The
audit compares the roots, then descends level by level into mismatched nodes only. An intact file
costs one comparison, and its bytes are never read again.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.functions.choices import first_match
from tillroll.llm.warc import (
    SCAN_CHUNK_BYTES,
    Content,
    open_stored,
    read_archives,
    scan_records,
)
from tillroll.llm.words import limit_arrow_batch_size
from tillroll.operators.lookup import Lookup
from tillroll.sources.folders import materialize

# Bytes covered by a node at each level between the records and the root.
RANGE_BYTES = (64 * 1024, 8 * 1024**2)
RECORDS, ROOT = 0, len(RANGE_BYTES) + 1
PRIMARY, REPLICA, BOTH = 1, 2, 3
NODES_PER_BATCH = 10_000

NODE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "level": pa.int32(),
        "offset": pa.int64(),
        "parent": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


class MerkleNode(NamedTuple):
    """A tree node for a record or a byte range starting at ``offset``.

    For a range, ``length`` is the total length of the records that start in it. ``parent`` is the
    offset of the parent node.
    """

    file_name: str | None
    level: int
    offset: int
    parent: int
    length: int
    digest: bytes
    record_id: str | None = None
    target_uri: str | None = None


def build_merkle_tree(file_name: str | None, content: Content) -> list[MerkleNode]:
    """Build all Merkle tree nodes for one file.

    Each hash input is prefixed with its level, so a leaf can't be mistaken for an internal node.
    """

    def read_chunks(offset: int, length: int) -> Iterator[bytes]:
        end = offset + length
        return (
            content[pos : min(pos + SCAN_CHUNK_BYTES, end)]
            for pos in range(offset, end, SCAN_CHUNK_BYTES)
        )

    def build_node(
        level: int,
        offset: int,
        length: int,
        chunks: Iterable[bytes],
        *metadata: str | None,
    ) -> MerkleNode:
        hasher = sha256(bytes([level]))
        for chunk in chunks:
            hasher.update(chunk)
        parent = offset - offset % RANGE_BYTES[level] if level < len(RANGE_BYTES) else 0
        return MerkleNode(
            file_name, level, offset, parent, length, hasher.digest(), *metadata
        )

    def build_parent(level: int, offset: int, children: list[MerkleNode]) -> MerkleNode:
        chunks = (child.offset.to_bytes(8) + child.digest for child in children)
        return build_node(
            level, offset, sum(child.length for child in children), chunks
        )

    level_nodes = [
        build_node(RECORDS, offset, length, read_chunks(offset, length), *metadata)
        for offset, length, *metadata in scan_records(content)
    ]
    nodes = list(level_nodes)
    for level in range(RECORDS + 1, ROOT + 1):
        groups = groupby(level_nodes, lambda child: child.parent)
        level_nodes = [
            build_parent(level, offset, list(children)) for offset, children in groups
        ]
        nodes += level_nodes
    return nodes


def build_merkle_trees(archives: DataFrame) -> DataFrame:
    """Materialize the Merkle nodes of all files as a work table partitioned by level.

    Save a copy to use in later audits. Null content is treated as an empty file, and a null file
    name is treated like any other name.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                raw_bytes = memoryview(content.as_buffer() or b"").cast("B")
                yield from _to_record_batches(build_merkle_tree(name, raw_bytes))

    files = limit_arrow_batch_size(archives).select("file_name", "content")
    return materialize(
        files.mapInArrow(hash_files, from_arrow_schema(NODE_SCHEMA)), ["level"]
    )


def build_merkle_trees_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``build_merkle_trees``, but stream WARC files and records of any size from a folder.

    Spark lists the files and distributes them across tasks by size. Each task reads its files in
    blocks, so Arrow must also support the filesystem. A folder without WARC files yields no nodes.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, location in zip(
                *[column.to_pylist() for column in batch.columns]
            ):
                with open_stored(location) as content:
                    yield from _to_record_batches(build_merkle_tree(name, content))

    files = read_archives(spark, folder).select("file_name", "location")
    return materialize(
        files.mapInArrow(hash_files, from_arrow_schema(NODE_SCHEMA)), ["level"]
    )


def audit_replica(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the records that differ between two ``build_merkle_trees`` tables, if any.

    Each row has ``file_name``, ``offset``, ``record_id`` and ``target_uri`` (preferring the
    primary's values), the record length on each side, and one of these ``finding`` values:

    * ``changed``: both sides have a record at this offset, but the bytes differ;
    * ``missing`` or ``unexpected``: the record is only in the primary or replica, respectively;
    * ``moved``: the record is intact but shifted to ``moved_to`` by bytes lost or added before it.

    Duplicate files count once. Different files with the same name are treated as the union of
    their records.
    """
    nodes = primary.withColumn("sides", lit(PRIMARY)).unionByName(
        replica.withColumn("sides", lit(REPLICA))
    )
    unmatched = _find_unmatched_nodes(nodes.filter(col("level") == ROOT))
    for level in reversed(range(ROOT)):
        parents = unmatched.select(
            "file_name", col("offset").alias("parent")
        ).distinct()
        children = nodes.filter(col("level") == level)
        unmatched = _find_unmatched_nodes(
            Lookup(parents, ["file_name", "parent"]).matching(children)
        )
    return _classify_differences(unmatched)


def _to_record_batches(nodes: list[MerkleNode]) -> Iterator[pa.RecordBatch]:
    for batch in batched(nodes, NODES_PER_BATCH):
        yield pa.record_batch(list(zip(*batch)), schema=NODE_SCHEMA)


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    compared = nodes.groupBy(*NODE_SCHEMA.names).agg(bit_or("sides").alias("sides"))
    return compared.filter(col("sides") != BOTH)


def _classify_differences(records: DataFrame) -> DataFrame:
    def min_for_side(side: int, name: str) -> Column:
        return F.min(when(col("sides") == side, col(name)))

    # Each window partition is bounded by the records of a single file.
    digest_window = Window.partitionBy("file_name", "digest")
    in_both = bit_or("sides").over(digest_window) == BOTH
    paired = (
        records.withColumn(
            "moved_to",
            when(in_both, min_for_side(REPLICA, "offset").over(digest_window)),
        )
        .filter(~col("moved_to").eqNullSafe(col("offset")))
        .groupBy("file_name", "offset", "moved_to")
        .agg(
            *[
                coalesce(min_for_side(PRIMARY, n), min_for_side(REPLICA, n)).alias(n)
                for n in MerkleNode._fields[-2:]
            ],
            min_for_side(PRIMARY, "length").alias("primary_length"),
            min_for_side(REPLICA, "length").alias("replica_length"),
        )
    )
    is_moved = col("moved_to").isNotNull()
    rules = [
        (is_moved, "moved"),
        (col("replica_length").isNull(), "missing"),
        (col("primary_length").isNull(), "unexpected"),
    ]
    return paired.select(
        "file_name",
        "offset",
        first_match(rules, "changed").alias("finding"),
        "record_id",
        "target_uri",
        "primary_length",
        when(is_moved, col("primary_length"))
        .otherwise(col("replica_length"))
        .alias("replica_length"),
        "moved_to",
    )

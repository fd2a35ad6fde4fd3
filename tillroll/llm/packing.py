"""Bin-pack documents into training sequences without splitting any that fit in one sequence.

Best-fit decreasing is sequential, so it is applied hierarchically. Pieces are hash-partitioned into
groups of a fixed target size, which are packed independently. Nearly full bins are final. Underfull
bins are promoted to items at the next level, where those from several groups are packed together,
until one group remains. Regardless of corpus size, a task handles only one group at a time, and
only item ids and sizes: tokens stay in a staging table until their placements are known.
"""

import os
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.tables import read_table
from tillroll.llm.tokenizing import tokenize_documents
from tillroll.operators.ordering import integer_divide
from tillroll.sources.folders import materialize, materialize_with_metrics

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"

LEVEL_SCHEMA = "item long, size long, group long, bin long, offset long, leftover long"
PLAN_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return the bins and offsets."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    bins, offsets, n_bins = [], [], 0
    for size in sizes:
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


@dataclass(frozen=True)
class SequencePacker:
    """Hierarchical best-fit packer for sequences of up to ``capacity`` tokens.

    A bin is nearly full once its fill ratio reaches ``full_share``. Each group has about
    ``group_items`` items, and ``fan_in`` groups feed one parent group. Each promotes its emptiest
    bins, up to a limit that keeps the parent within that size. The other bins become sequences
    unchanged at no loss: two bins can merge only if one is at most half full, best fit leaves at
    most one such bin per group, and emptier merge candidates for it have already been promoted.
    """

    capacity: int = SEQUENCE_TOKENS
    full_share: float = 0.98
    group_items: int = 20_000
    fan_in: int = 8

    def __post_init__(self):
        if not 2 <= self.fan_in <= self.group_items:
            raise ValueError("fan_in must lie between 2 and group_items")

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, without gaps.

        Existing columns with these names are replaced; all others pass through. Rows are not
        deduplicated, and each ``length`` must be between 1 and ``capacity`` inclusive.
        """
        row = struct("*").dropFields("sequence_id", "offset").alias("row")
        item_id = monotonically_increasing_id().alias("item")
        staged, metrics = materialize_with_metrics(
            pieces.select(row, item_id, col("length").cast("long").alias("size")),
            count=count("*"),
            fitting=count_if(col("size").between(1, self.capacity)),
        )
        if metrics["fitting"] < metrics["count"]:
            raise ValueError(f"every length must be from 1 to {self.capacity}")
        placements = self._places(staged.select("item", "size"), metrics["count"])
        packed = staged.join(placements, "item")
        return packed.select("row.*", col("bin").alias("sequence_id"), "offset")

    def _places(self, items: DataFrame, n_items: int) -> DataFrame:
        """Return the final ``bin`` and ``offset`` of each ``item``."""
        n_groups = max(ceil(n_items / self.group_items), 1)
        # Hash the item id to mix lengths and spread even duplicate rows across groups.
        group_id = pmod(xxhash64("item"), lit(n_groups))
        levels = [self._pack_groups(items.withColumn("group", group_id))]
        while n_groups > 1:
            n_groups = ceil(n_groups / self.fan_in)
            promoted_bins = (
                levels[-1]
                .dropna(subset="leftover")
                .select(
                    col("bin").alias("item"),
                    col("leftover").alias("size"),
                    integer_divide(col("group"), self.fan_in).alias("group"),
                )
            )
            levels.append(self._pack_groups(promoted_bins, len(levels)))

        placements = levels.pop().select("item", "bin", "offset")
        for level in reversed(levels):
            # A bin has at most ``capacity`` items, so this join has no hot key.
            placements = level.join(
                placements.toDF("bin", "outer", "shift"), "bin", "left"
            ).select(
                "item",
                coalesce("outer", "bin").alias("bin"),
                (col("offset") + coalesce("shift", lit(0))).alias("offset"),
            )
        return placements

    def _pack_groups(self, items: DataFrame, level: int = 0) -> DataFrame:
        """Pack each group independently, assigning each item a ``bin`` and an ``offset``.

        The first item of a promoted bin also carries the bin's total size in ``leftover``.
        """
        capacity = self.capacity
        full_threshold = self.full_share * self.capacity
        max_promoted = self.group_items // self.fan_in
        bins_per_group = 16 * self.group_items

        def pack_group(group: pa.Table) -> pa.Table:
            group = group.sort_by([("size", "descending")])
            sizes = group["size"].to_numpy()
            bins, offsets = map(np.array, pack_best_fit(sizes.tolist(), capacity))
            loads = np.bincount(bins, sizes).astype(np.int64)
            is_promoted = loads < full_threshold
            is_promoted[np.argsort(loads, kind="stable")[max_promoted:]] = False
            # A bin id encodes the level, the group and the bin's index within the group.
            first_bin = (level << 56) + group["group"][0].as_py() * bins_per_group
            promoted_sizes = pa.array(
                loads[bins], mask=~is_promoted[bins] | (offsets > 0)
            )
            new_columns = {
                "bin": first_bin + bins,
                "offset": offsets,
                "leftover": promoted_sizes,
            }
            return pa.table(
                {**dict(zip(group.column_names, group.columns)), **new_columns}
            )

        return materialize(
            items.groupBy("group").applyInArrow(pack_group, LEVEL_SCHEMA)
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed ``tokenize_documents`` pieces for each ``sequence_id``.

    ``doc_ids`` and ``offsets`` give each piece's document and start position, so a trainer can mask
    attention across document boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    packer: SequencePacker = SequencePacker(),
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's placement, ``ids`` and their checksum.

    The tokenizer defaults to ``TOKENIZER_NAME`` in ``$TOKENIZER_DIR``. Ids and edge-case rows are
    handled as in ``tokenize_documents``. Empty input yields no pieces.
    """
    pieces = tokenize_documents(
        docs, _resolve_tokenizer_file(tokenizer_file), packer.capacity, END_ID, id_bytes
    )
    return packer.pack(pieces).select(*PLAN_COLUMNS, "ids")


def build_packing_plan(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    packer: SequencePacker = SequencePacker(),
) -> DataFrame:
    """Pack like ``pack_documents``, but drop the ``ids`` to avoid storing or shuffling them."""
    pieces = tokenize_documents(
        docs, _resolve_tokenizer_file(tokenizer_file), packer.capacity, END_ID
    )
    return packer.pack(pieces.drop("ids"))


def _resolve_tokenizer_file(tokenizer_file: str | None) -> str:
    return tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign their pieces to 4096-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))

"""Build a positional inverted index over a corpus and run phrase and proximity searches on it.

The index is split into segments, each covering a few megabytes of whole documents. A row holds the
posting list of one term in one segment, so lists stay short even for the most frequent terms and
a search needs only one segment in memory. Every word is indexed, so the index serves any query.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tillroll.llm.arrays import (
    flatten_list_columns,
    list_array,
    merge_spans,
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from tillroll.llm.columns import ascii_lower, text_hash, extract_words
from tillroll.llm.words import (
    build_translation_table,
    chunks,
    limit_arrow_batch_size,
    split_words,
)
from tillroll.operators.lookup import Lookup
from tillroll.sources.folders import materialize

# A term is a run of digits, a-z and non-ASCII characters, defined as a regex and as a byte table.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TERM_BYTES = build_translation_table(
    {(digits + ascii_lowercase).encode() + bytes(range(128, 256)): 1}, 0
)

SEGMENT_BYTES = 4 * 1024**2
PHRASES_PER_BLOCK = 200_000
CANDIDATES_PER_BATCH = 500_000

# Sentinel term whose row stores a segment's ``documents`` and their start positions.
DIRECTORY_TERM = ""
INDEX_SCHEMA = """
    segment long, term string, occurrences int, positions array<int>,
    documents array<struct<doc_id: long, text_hash: long, n_words: long>>
"""


def extract_terms(text: Column) -> Column:
    """Split text into terms using the same tokenization as the index."""
    return extract_words(ascii_lower(text), TERM_PATTERN)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index the full text of every row without a shuffle. Materialize the result before searching.

    Each row is a separate document, including duplicates and rows with a null id or text.
    """

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, chunk in enumerate(
            chunks(batches, limit=segment_bytes), first_segment
        ):
            yield _index_segment(segment, chunk)

    keyed_docs = docs.select(col("doc_id").cast("long"), text_hash(), "text")
    return limit_arrow_batch_size(keyed_docs).mapInArrow(index_segments, INDEX_SCHEMA)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``segment``, ``ordinal`` within the segment, key and ``n_words``."""
    directories = index.filter(col("term") == DIRECTORY_TERM)
    exploded = directories.select(
        "segment", posexplode("documents").alias("ordinal", "document")
    )
    return exploded.select("segment", "ordinal", "document.*")


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    merged: bool = False,
    phrases_per_block: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """Find the ``terms`` of each ``item_id`` in order, allowing up to ``slop`` intervening words.

    A match identifies its document as in ``get_indexed_documents`` and spans the word range
    ``[start, end)``. Only the shortest match for each start is returned. If ``merged`` is true, an
    item's overlapping or adjacent matches are merged. Empty phrases match nothing, and phrases are
    deduplicated.

    Each phrase is routed only to segments that contain its rarest term by corpus frequency. Phrases
    are searched in blocks, so a task holds one segment and one block regardless of phrase count.
    """
    phrases = materialize(
        phrases.select("item_id", "terms").filter(size("terms") > 0).distinct()
    )
    n_blocks = max(ceil(phrases.count() / phrases_per_block), 1)
    block = pmod(xxhash64("item_id", "terms"), lit(n_blocks)).alias("block")
    phrase_terms = phrases.select(
        "*", block, explode(array_distinct("terms")).alias("term")
    )

    block_terms = phrases.select(
        block, explode(array_append("terms", DIRECTORY_TERM)).alias("term")
    )
    blocks_by_term = block_terms.groupBy("term").agg(
        collect_set("block").alias("blocks")
    )
    vocabulary = Lookup(blocks_by_term, ["term"])
    segment_terms = materialize(
        vocabulary.matching(index.select("segment", "term", "occurrences"))
    )
    term_counts = segment_terms.groupBy("term").agg(F.sum("occurrences").alias("total"))
    by_rarest_term = (
        Lookup(term_counts, ["term"])
        .attach(phrase_terms, "left")
        .groupBy("item_id", "terms", "block")
        .agg(F.min(struct("total", "term"))["term"].alias("term"))
    )
    routed_phrases = by_rarest_term.join(segment_terms, "term").select(
        "segment", "block", "item_id", "terms"
    )
    posting_lists = vocabulary.attach(index).select(
        col("segment").alias("list_segment"),
        explode("blocks").alias("list_block"),
        "term",
        "positions",
        "documents",
    )

    def search(block_phrases: pa.Table, segment_postings: pa.Table) -> pa.Table:
        return _search_segment(block_phrases, segment_postings, slop, merged)

    item_type = phrases.schema["item_id"].dataType.simpleString()
    schema = f"segment long, ordinal int, doc_id long, item_id {item_type}, start long, end long"
    cogrouped = routed_phrases.groupBy("segment", "block").cogroup(
        posting_lists.groupBy("list_segment", "list_block")
    )
    return cogrouped.applyInArrow(search, schema)


def _index_segment(segment: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(chunk["text"]), TERM_BYTES)
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions_by_term = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
        np.int32
    )
    sizes = np.append(len(chunk), np.bincount(term_ids))
    documents = pa.StructArray.from_arrays(
        [chunk["doc_id"], chunk["text_hash"], pa.array(words.counts)],
        ["doc_id", "text_hash", "n_words"],
    )
    positions = np.append(words.first_words[:-1].astype(np.int32), positions_by_term)
    return pa.record_batch(
        {
            "segment": np.full(len(sizes), segment),
            "term": pa.concat_arrays([pa.array([DIRECTORY_TERM]), encoded.dictionary]),
            "occurrences": sizes.astype(np.int32),
            "positions": list_array(sizes_to_offsets(sizes), positions),
            "documents": list_array(
                np.append(0, np.full(len(sizes), len(chunk))), documents
            ),
        }
    )


class _Postings:
    """A segment's posting lists as one sorted array of ``(term_id << 32) + position`` keys."""

    def __init__(self, posting_lists: pa.Table):
        self.sizes = (
            pc.list_value_length(posting_lists["positions"]).to_numpy().astype(np.int64)
        )
        self.firsts = sizes_to_offsets(self.sizes)
        (self.positions,) = flatten_list_columns(posting_lists, "positions")
        keys = (
            np.repeat(np.arange(len(posting_lists)) << 32, self.sizes) + self.positions
        )
        self.keys = np.append(keys, len(posting_lists) << 32)

    def next_at(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is larger than any valid position.
        """
        next_keys = self.keys.take(
            np.searchsorted(self.keys, (terms << 32) + positions), mode="clip"
        )
        return next_keys - (terms << 32)

    def matches(self, terms: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield matches as ``[phrase, start, end]`` arrays for a matrix of equal-length phrases."""
        by_rarity = np.argsort(self.sizes[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        for rows in iter_batch_slices(
            self.sizes[rarest] * (slop + 1), CANDIDATES_PER_BATCH
        ):
            sizes = self.sizes[rarest[rows]]
            phrase = np.repeat(np.arange(rows.start, rows.stop), sizes)
            start = (
                self.positions[concat_ranges(self.firsts[rarest[rows]], sizes)]
                - by_rarity[phrase, 0]
            )
            # Intervening words can shift the rarest term right by up to ``slop`` positions.
            starts = start[:, None] - np.arange(slop + 1)
            candidates = np.unique(((phrase[:, None] << 32) + starts)[starts >= 0])
            phrase, start = np.divmod(candidates, 1 << 32)
            for rank in range(1, terms.shape[1]):
                offset = by_rarity[phrase, rank]
                in_range = (
                    self.next_at(terms[phrase, offset], start + offset)
                    <= start + offset + slop
                )
                phrase, start = phrase[in_range], start[in_range]
            end = start
            for offset in range(terms.shape[1]):
                end = self.next_at(terms[phrase, offset], end) + 1
                in_range = end <= start + offset + 1 + (slop if offset else 0)
                phrase = phrase[in_range]
                start = start[in_range]
                end = end[in_range]
            yield np.array([phrase, start, end])


def _search_segment(
    phrases: pa.Table, posting_lists: pa.Table, slop: int, merged: bool
) -> pa.Table:
    postings = _Postings(posting_lists)
    term_ids = pc.index_in(
        pc.list_flatten(phrases["terms"]), posting_lists["term"]
    ).fill_null(-1)
    term_ids = term_ids.to_numpy().astype(np.int64)
    lengths = pc.list_value_length(phrases["terms"]).to_numpy()
    match_batches = [np.zeros((3, 0), np.int64)]
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        terms = term_ids[sizes_to_offsets(lengths)[rows, None] + np.arange(length)]
        has_all_terms = (terms >= 0).all(axis=1)
        for phrase, start, end in postings.matches(terms[has_all_terms], slop):
            match_batches.append(np.array([rows[has_all_terms][phrase], start, end]))
    phrase, start, end = np.concatenate(match_batches, axis=1)

    directory = posting_lists.filter(pc.equal(posting_lists["term"], DIRECTORY_TERM))
    (doc_starts,) = flatten_list_columns(directory, "positions")
    find_document = partial(np.searchsorted, doc_starts[1:], side="right")
    in_same_doc = find_document(start) == find_document(end - 1)
    phrase = phrase[in_same_doc]
    start = start[in_same_doc]
    end = end[in_same_doc]
    if merged:
        item_indices = pc.index_in(
            phrases["item_id"], pc.unique(phrases["item_id"])
        ).to_numpy()
        rows, end = merge_spans(start, end, find_document(start), item_indices[phrase])
        phrase, start = phrase[rows], start[rows]
    ordinal = find_document(start)
    doc_ids = pc.struct_field(pc.list_flatten(directory["documents"]), "doc_id")
    return pa.table(
        {
            "segment": phrases["segment"].take(phrase),
            "ordinal": ordinal.astype(np.int32),
            "doc_id": doc_ids.take(ordinal),
            "item_id": phrases["item_id"].take(phrase),
            "start": start - doc_starts[ordinal],
            "end": end - doc_starts[ordinal],
        }
    )

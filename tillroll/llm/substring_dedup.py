"""Remove substrings duplicated from earlier documents, using fixed-size blocks as anchors.

1. Split each text into non-overlapping blocks of half the minimum match length. Any duplicate span
   contains a complete block of its source, so only these anchors are indexed.
2. Probe the index with every block-length sliding window. A probe is a hit if an earlier document
   contains that anchor.
3. Extend hits and their anchors to the minimum match length, using every left/right split of the
   remaining words, and compare the extensions. Matching extensions are chained along their source
   for as long as the texts are equal.

Probes and extensions are shuffled as hashes in fixed-size buckets, so no step builds document
pairs. Hot keys are resolved locally within a task's chunk of text, and only representatives reach
the index, so even a passage shared by a third of the corpus causes no bucket skew. Extensions are
considered equal if their buckets and 96 additional fingerprint bits match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tillroll.llm.arrays import (
    changes,
    flatten_list_columns,
    list_array,
    merge_spans,
    concat_ranges,
    pack_by_bucket,
)
from tillroll.llm.columns import (
    DOCUMENT_KEY,
    let,
    text_hash,
    text_or_empty,
    join_findings,
    extract_words,
)
from tillroll.llm.tables import read_table
from tillroll.llm.words import (
    WordSpans,
    chunks,
    limit_arrow_batch_size,
    mix64,
    split_words,
    hash_ngrams,
)
from tillroll.operators.lookup import Lookup
from tillroll.session import SHUFFLE_CLEANUP_SETTINGS, overridden
from tillroll.sources.folders import materialize

MIN_WORDS = 13
TEXT_BYTES_PER_BUCKET = 4 * 1024**2
# Keys that occur more often than this in one chunk are resolved within that chunk.
FREQUENT_KEY_THRESHOLD = 16

PROBE_COLUMNS = {"key": "int", "doc_id": "long", "start": "int"}
HIT_COLUMNS = {"doc_id": "long", "start": "int"}
POSITION_COLUMNS = {"doc_id": "long", "text_hash": "long", "start": "int"}
MATCH_COLUMNS = {**POSITION_COLUMNS, "source_id": "long", "source_start": "int"}
# A locally resolved extension stores its source in the fingerprint columns (key and check).
EXTENSION_COLUMNS = {**POSITION_COLUMNS, "key": "long", "check": "int"}
SPAN_SCHEMA = "doc_id long, starts array<long>, ends array<long>"
DUPLICATE_SPAN_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, source_id long, source_start int"
)


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Materialize the spans of at least ``min_words`` words that also occur in a lower ``doc_id``.

    The words in ``[start, end)`` equal those starting at ``source_start`` in ``source_id``. The
    source is the earliest document containing them (any earlier one for a frequent passage), and
    a span continues for as long as its source stays the same. Together, the spans cover exactly
    the words inside duplicated windows, regardless of partitioning.

    Rows with the same id never match each other, so duplicate rows and repetition within a text
    are ignored. A row with a null id has no duplicate spans and is never a source.
    """
    spark = docs.sparkSession
    doc_id = col("doc_id").cast("long")
    texts = docs.select(doc_id, text_hash(), "text").dropna(subset=["doc_id", "text"])
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        ceil(total_bytes / bucket_bytes), spark.sparkContext.defaultParallelism
    )
    search = _AnchorSearch(min_words, (min_words + 1) // 2, num_buckets)

    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        probes = limit_arrow_batch_size(texts).mapInArrow(
            search.probes, _bucket_schema(PROBE_COLUMNS)
        )
        hits = _apply_per_bucket(probes, search.hits, _bucket_schema(HIT_COLUMNS))
        candidate_ranges = Lookup(
            _apply_per_bucket(hits, search.stretches, SPAN_SCHEMA), ["doc_id"]
        )
        candidate_texts = candidate_ranges.attach(
            texts, stored_keys=docs.select(doc_id).dropna()
        )
        extensions = candidate_texts.mapInArrow(
            search.extensions, _bucket_schema(EXTENSION_COLUMNS)
        )
        matches = _apply_per_bucket(
            extensions, search.matches, _bucket_schema(MATCH_COLUMNS)
        )
        return materialize(
            _apply_per_bucket(matches, search.repeats, DUPLICATE_SPAN_SCHEMA)
        )


def remove_duplicate_spans(docs: DataFrame, duplicate_spans: DataFrame) -> DataFrame:
    """Return all rows with duplicate spans removed from ``text`` and an ``n_removed`` word count.

    Whitespace in the remaining text is preserved, and a null text stays null. Other columns pass
    through unchanged, except that an existing ``n_removed`` is overwritten.
    """
    spans = sort_array(collect_list(struct("start", "end")))
    merged_spans = duplicate_spans.groupBy(*DOCUMENT_KEY).agg(
        let(spans, _merge_adjacent_spans).alias("cuts")
    )
    joined = join_findings(
        limit_arrow_batch_size(docs), Lookup(merged_spans, DOCUMENT_KEY), None
    )
    # Texts without duplicate spans are not sent to Python.
    text_to_dedup = when(col("cuts").isNotNull(), col("row.text"))
    dedup_result = arrow_udf(_remove_word_spans, "text string, n_removed long")(
        text_to_dedup, "cuts"
    )
    row = col("row").withField("text", coalesce("cut.text", "row.text"))
    output_row = row.withField("n_removed", col("cut.n_removed")).alias("row")
    return (
        joined.select("row", dedup_result.alias("cut"))
        .select(output_row)
        .select("row.*")
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """Steps of the anchor search. A bitwise-negated ``start`` flags a locally resolved entry."""

    min_words: int
    block_words: int
    buckets: int

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield sliding windows bucketed by content hash. Block-aligned windows are anchors."""
        for chunk, words in _iter_distinct_texts(batches):
            long_enough = words.counts >= self.min_words
            counts = np.where(long_enough, words.counts - self.block_words + 1, 0)
            word_idx = concat_ranges(words.first_words[:-1], counts)
            key = hash_ngrams(words.hashes(), self.block_words)[word_idx]
            doc_id = np.repeat(chunk["doc_id"].to_numpy(), counts)
            start = concat_ranges(np.zeros_like(counts), counts).astype(np.int32)

            # Treat frequent windows as hits. Other chunks only need the earliest anchor and
            # the latest probe for each of these keys.
            frequent = _find_frequent_key_entries(key, doc_id)
            anchors = frequent[start[frequent] % self.block_words == 0]
            emit_mask = np.ones(len(key), bool)
            emit_mask[frequent] = np.roll(changes(key[frequent]), -1)
            emit_mask[anchors[changes(key[anchors])]] = True
            yield pack_by_bucket(
                np.append(
                    self._bucket(key[emit_mask]),
                    self._bucket_of_document(doc_id[frequent]),
                ),
                key=np.append(key[emit_mask], key[frequent]).astype(np.int32),
                doc_id=np.append(doc_id[emit_mask], doc_id[frequent]),
                start=np.append(start[emit_mask], ~start[frequent]),
            )

    def hits(self, bucket: pa.Table) -> pa.Table:
        """Return probes with an earlier anchor, plus the anchors. False positives are harmless."""
        key, doc_id, start = flatten_list_columns(bucket, *PROBE_COLUMNS)
        is_anchor = (start >= 0) & (start % self.block_words == 0)
        anchor_keys = pc.unique(pa.array(key[is_anchor]))
        slot = (
            pc.index_in(pa.array(key), anchor_keys)
            .fill_null(len(anchor_keys))
            .to_numpy()
        )
        min_anchor_id = np.full(len(anchor_keys) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_anchor_id, slot[is_anchor], doc_id[is_anchor])
        is_hit = doc_id > min_anchor_id[slot]
        max_hit_id = np.full(len(anchor_keys) + 1, np.iinfo(np.int64).min)
        np.maximum.at(max_hit_id, slot[is_hit], doc_id[is_hit])
        emit_mask = is_hit | is_anchor & (doc_id < max_hit_id[slot]) | (start < 0)
        return self._by_document(
            doc_id=doc_id[emit_mask], start=_decode_start(start[emit_mask])
        )

    def stretches(self, bucket: pa.Table) -> pa.Table:
        """Return each document's ranges of word positions where an extension of a hit can start."""
        doc_id, hit_start = flatten_list_columns(bucket, *HIT_COLUMNS)
        starts = np.maximum(
            hit_start.astype(np.int64) - (self.min_words - self.block_words), 0
        )
        span_idx, ends = merge_spans(starts, hit_start + 1, doc_id)
        doc_starts = np.flatnonzero(changes(doc_id[span_idx]))
        offsets = np.append(doc_starts, len(span_idx))
        list_columns = {
            "starts": list_array(offsets, starts[span_idx]),
            "ends": list_array(offsets, ends),
        }
        return pa.table({"doc_id": doc_id[span_idx[doc_starts]], **list_columns})

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the fingerprint of each in-bounds extension, bucketed by content hash."""
        for chunk, words in _iter_distinct_texts(batches):
            starts, ends = flatten_list_columns(chunk, "starts", "ends")
            row_idx = np.repeat(
                np.arange(len(chunk)), chunk["starts"].value_lengths().to_numpy()
            )
            sizes = np.maximum(
                np.minimum(ends, words.counts[row_idx] - self.min_words + 1) - starts, 0
            )
            row_idx, start = np.repeat(row_idx, sizes), concat_ranges(
                starts, sizes
            ).astype(np.int32)
            word_idx = words.first_words[row_idx] + start
            key, check_hash = (
                hash_ngrams(words.hashes(seed), self.min_words)[word_idx]
                for seed in (2, 3)
            )
            doc_id, doc_hash = (
                chunk[name].to_numpy()[row_idx] for name in DOCUMENT_KEY
            )
            bucket = self._bucket(check_hash)
            check = check_hash.astype(np.int32)

            # A frequent extension's source is its first occurrence in the chunk. If that has the
            # same id, use the first occurrence in its own text, which ``repeats`` resolves later.
            frequent = _find_frequent_key_entries(key, doc_id)
            fingerprint = key[frequent], check_hash[frequent]
            first_in_chunk = frequent[_run_start_indices(*fingerprint)]
            first_in_text = frequent[
                _run_start_indices(*fingerprint, row_idx[frequent])
            ]
            source = np.where(
                doc_id[first_in_chunk] < doc_id[frequent], first_in_chunk, first_in_text
            )
            resolved = frequent[source != frequent]
            source = source[source != frequent]
            key = key.astype(np.int64)
            key[resolved], check[resolved] = doc_id[source], start[source]
            start[resolved] = ~start[resolved]
            bucket[resolved] = self._bucket_of_document(doc_id[resolved])
            yield pack_by_bucket(
                bucket,
                doc_id=doc_id,
                text_hash=doc_hash,
                start=start,
                key=key,
                check=check,
            )

    def matches(self, bucket: pa.Table) -> pa.Table:
        """Return extensions that also occur in an earlier document, with the earliest as source."""
        doc_id, doc_hash, start, key, check = flatten_list_columns(
            bucket, *EXTENSION_COLUMNS
        )
        order = np.lexsort([start, doc_id, check, key])
        order = order[start[order] >= 0]
        source = order[_run_start_indices(key[order], check[order])]
        is_duplicate = doc_id[order] > doc_id[source]
        resolved = np.flatnonzero(start < 0)
        matched = np.append(order[is_duplicate], resolved)
        return self._by_document(
            doc_id=doc_id[matched],
            text_hash=doc_hash[matched],
            start=_decode_start(start[matched]),
            source_id=np.append(doc_id[source[is_duplicate]], key[resolved]),
            source_start=np.append(start[source[is_duplicate]], check[resolved]),
        )

    def repeats(self, bucket: pa.Table) -> pa.Table:
        """Merge matches at consecutive word positions in both texts into duplicate spans."""
        columns = flatten_list_columns(bucket, *MATCH_COLUMNS)
        order = np.lexsort(columns[2::-1])
        order = order[changes(*[column[order] for column in columns[:3]])]
        doc_id, doc_hash, start, source_id, source_start = (
            column[order] for column in columns
        )

        text_key = np.cumsum(changes(doc_id, doc_hash)) << 32
        lookup_key = text_key + np.where(source_id == doc_id, source_start, start)
        lookup_idx = np.searchsorted(text_key + start, lookup_key)
        matched = np.flatnonzero((text_key + start)[lookup_idx] == lookup_key)
        source_id = source_id[lookup_idx[matched]]
        source_start = source_start[lookup_idx[matched]]
        start = start[matched]

        run_keys = (
            text_key[matched],
            start - np.arange(len(matched)),
            source_id,
            source_start - start,
        )
        is_run_start = changes(*run_keys)
        return pa.table(
            {
                "doc_id": doc_id[matched[is_run_start]],
                "text_hash": doc_hash[matched[is_run_start]],
                "start": start[is_run_start],
                "end": start[np.roll(is_run_start, -1)] + np.int32(self.min_words),
                "source_id": source_id[is_run_start],
                "source_start": source_start[is_run_start],
            }
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Bucket by the upper 32 hash bits, so the lower 32 distinguish keys within a bucket."""
        return (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)

    def _bucket_of_document(self, doc_id: np.ndarray) -> np.ndarray:
        return self._bucket(mix64(doc_id.astype(np.uint64)))

    def _by_document(self, **columns: np.ndarray) -> pa.Table:
        return pa.table(
            pack_by_bucket(self._bucket_of_document(columns["doc_id"]), **columns)
        )


def _apply_per_bucket(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # Without the lambda, Spark counts a bound method's ``self`` as a parameter and passes the key.
    return df.groupBy("bucket").applyInArrow(lambda bucket: func(bucket), schema)


def _bucket_schema(columns: dict[str, str]) -> str:
    return ", ".join(
        [
            "bucket int",
            *[f"{name} array<{data_type}>" for name, data_type in columns.items()],
        ]
    )


def _iter_distinct_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, WordSpans]]:
    for chunk in chunks(batches):
        keys = np.column_stack([chunk[name].to_numpy() for name in DOCUMENT_KEY])
        chunk = chunk.take(np.unique(keys, axis=0, return_index=True)[1])
        yield chunk, split_words(chunk["text"])


def _find_frequent_key_entries(key: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Return indices of frequent keys (and slot collisions), sorted by key, doc id and position."""
    slot = (key & np.uint64((2 << len(key).bit_length()) - 1)).astype(np.intp)
    frequent = np.flatnonzero((np.bincount(slot) > FREQUENT_KEY_THRESHOLD)[slot])
    return frequent[np.lexsort([doc_id[frequent], key[frequent]])]


def _run_start_indices(*columns: np.ndarray) -> np.ndarray:
    is_run_start = changes(*columns)
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def _decode_start(start: np.ndarray) -> np.ndarray:
    return np.maximum(start, ~start)


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge a text's overlapping or adjacent spans, which must be sorted and not nested."""
    first_spans = F.filter(spans, lambda span, i: _has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: _has_gap(span, get(spans, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: array(first["start"], last["end"])
    )


def _has_gap(prev_span: Column, next_span: Column) -> Column:
    return coalesce(prev_span["end"] < next_span["start"], lit(True))


def _remove_word_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove the word spans in ``cuts`` from each text, including their trailing whitespace."""
    results = []
    for chunk in chunks([pa.record_batch({"text": texts, "cuts": cuts})]):
        words = split_words(chunk["text"])
        spans = chunk["cuts"].flatten().flatten().to_numpy().reshape(-1, 2)
        span_counts = chunk["cuts"].value_lengths().fill_null(0).to_numpy()
        row_idx = np.repeat(np.arange(len(chunk)), span_counts)
        start, end = (spans + words.first_words[row_idx, None]).T

        next_word_start = np.append(words.starts, len(words.data))[end]
        byte_lengths = (
            np.minimum(next_word_start, words.text_starts[row_idx + 1])
            - words.starts[start]
        )
        remaining_bytes = np.delete(
            words.data, concat_ranges(words.starts[start], byte_lengths)
        )
        offsets = words.text_starts - np.cumsum(
            np.bincount(row_idx + 1, byte_lengths, len(chunk) + 1)
        )
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(remaining_bytes)
        text = pa.StringArray.from_buffers(len(chunk), *buffers)
        removed_counts = np.bincount(row_idx, end - start, len(chunk)).astype(np.int64)
        fields = [
            pc.if_else(chunk["text"].is_valid(), text, None),
            pa.array(removed_counts),
        ]
        results.append(pa.StructArray.from_arrays(fields, ["text", "n_removed"]))
    return pa.concat_arrays(results)


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return word counts and a SHA-256 of each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_duplicate_spans(docs, find_duplicate_spans(docs)).withColumn(
        "kept", extract_words(text_or_empty())
    )
    return deduplicated.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )

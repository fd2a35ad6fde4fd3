"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillroll.llm.arrays import iter_batch_slices, concat_ranges

# Text bytes per chunk; a longer text gets its own. Processing takes about 30x as much memory.
CHUNK_BYTES = 2 * 1024**2
# Just under two chunks, since Spark closes a batch only after it exceeds the limit.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
WHITESPACE = b" \t\n\v\f\r"

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(mapping: dict[bytes, int], others: int) -> bytes:
    """Build a ``translate`` table from groups of bytes. Unlisted bytes map to ``others``."""
    table = bytearray([others]) * 256
    for byte_group, value in mapping.items():
        for byte in byte_group:
            table[byte] = value
    return bytes(table)


WHITESPACE_SPLIT_TABLE = build_translation_table({WHITESPACE: 0}, others=1)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordSpans(NamedTuple):
    """The words in a batch of texts, stored as ranges of the concatenated UTF-8 bytes.

    Text ``t`` starts at byte offset ``text_starts[t]`` and word index ``first_words[t]``. Both
    arrays have an extra entry marking the end of the last text.
    """

    data: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_words)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each range as a little-endian uint64."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        return uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self, seed: int = 1) -> np.ndarray:
        """Return a 64-bit hash of each full word. Different seeds give independent hashes."""
        sizes = self.ends - self.starts
        salts = mix64(
            np.arange(sizes.max(initial=0) + 1, dtype=np.uint64) + np.uint64(seed << 32)
        )
        # Salt each 8-byte block by its distance from the end of the word so block order matters.
        hashes = mix64(self.read(self.starts, sizes) ^ salts[sizes])
        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        starts = self.starts[word_idx] + 8 * concat_ranges(
            np.ones_like(extra_blocks), extra_blocks
        )
        remaining = self.ends[word_idx] - starts
        np.add.at(
            hashes, word_idx, mix64(self.read(starts, remaining) ^ salts[remaining])
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def split_words(
    texts: pa.Array, class_table: bytes = WHITESPACE_SPLIT_TABLE
) -> WordSpans:
    """Split texts into maximal runs of bytes of the same class. Class 0 bytes are delimiters."""
    binary_texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    text_starts = offsets - offsets[0]

    byte_classes = translate(data, class_table)
    boundary = np.ones(len(data) + 1, bool)
    boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    boundary[text_starts] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(boundary[:-1] & in_word)
    ends = np.flatnonzero(boundary[1:] & in_word) + 1
    return WordSpans(
        data, text_starts, np.searchsorted(starts, text_starts), starts, ends
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each complete sliding window of ``ngram_size`` words."""
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's ``BATCH_SETTING`` unless it is already set, and return ``df`` unchanged.

    The JVM and Python each hold several off-heap copies of a batch. At Spark's default of 64 MB,
    that adds up to hundreds of megabytes per task.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``limit`` bytes in ``column``, or a single oversized row."""
    for batch in batches:
        for row_slice in iter_batch_slices(_byte_sizes(batch[column]), limit):
            yield batch[row_slice]
        # Workers are reused across tasks and would otherwise stay at their peak memory usage.
        pa.default_memory_pool().release_unused()


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        slices = iter_batch_slices(_byte_sizes(texts), CHUNK_BYTES)
        return pa.concat_arrays(
            [func(texts[row_slice].fill_null("")) for row_slice in slices]
        )

    return arrow_udf(apply_in_chunks, result_type)(text)


def _byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()

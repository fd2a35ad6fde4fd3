"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

from codecs import charmap_decode
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillroll.llm.arrays import list_array, sizes_to_offsets, concat_ranges
from tillroll.llm.columns import text_or_empty
from tillroll.llm.words import chunks, limit_arrow_batch_size, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_LIST_TYPE = pa.list_(pa.uint32())
PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)

CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 2_000
# Sample texts covering whitespace, punctuation and characters on which tokenizers tend to differ.
PROBE_TEXTS = [
    "It's  here,\tSee:\n\nA.B., c...d,5 e.'s  'll x,\u0301 É e\u0301 ΟΔΟΣ. Σ",
    " 12 3 <a> 日本 語. 😀 Quizzically JUMPING camelCase Größe ÀÇÊÑØÞ àçíñøÿ ",
]
# Words made of Latin-1 letters need no pre-tokenization, and normalization only lowercases them.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level models map unprintable bytes, in order, to code points starting at U+0100.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(256 + UNPRINTABLE_BYTES.index(b) if b in UNPRINTABLE_BYTES else b)
    for b in range(256)
)


class Encoder:
    """Wrapper around a ``tokenizers`` tokenizer that caches the token ids of each distinct word.

    Per-word encoding is valid for uncased byte-level tokenizers that drop whitespace and split
    after runs of letters. Other tokenizers are detected with ``PROBE_TEXTS`` and fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probes = pa.array(PROBE_TEXTS)
        self.by_word = self._encode_words(probes) == self._encode_texts(probes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without truncation or added special tokens."""
        return self._encode_words(texts) if self.by_word else self._encode_texts(texts)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], TOKEN_ID_LIST_TYPE
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, TOKEN_ID_LIST_TYPE)

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        # Split off trailing punctuation so "word", "word." and "word," share one cache entry.
        splits = words.ends[np.isin(words.data[words.ends - 1], list(b".,"))] - 1
        follows_letter = (words.data[splits - 1] | 0x20) - np.uint8(ord("a")) < 26
        splits = splits[follows_letter & ~np.isin(splits, words.text_starts)]
        starts, ends = (
            np.sort(np.append(bounds, splits), kind="stable") for bounds in words[-2:]
        )
        encoded = words._replace(starts=starts, ends=ends).strings().dictionary_encode()
        is_plain = pc.match_substring_regex(encoded.dictionary, PLAIN_WORD)
        cache_keys = pc.if_else(
            is_plain, pc.utf8_lower(encoded.dictionary), encoded.dictionary
        )

        ids = self._look_up(cache_keys, is_plain).take(encoded.indices)
        word_offsets = np.searchsorted(starts, words.text_starts)
        return list_array(ids.offsets.to_numpy()[word_offsets], ids.values)

    def _look_up(self, words: pa.Array, is_plain: pa.Array) -> pa.ListArray:
        """Return each word's token ids, encoding cache misses. The cache is cleared when full."""
        if len(self._words) > CACHED_WORDS:
            self._forget()
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = words.filter(indices < 0)
        is_plain = is_plain.filter(indices < 0)
        plain = misses.filter(is_plain).unique()
        others = misses.filter(pc.invert(is_plain))
        new_words = pa.concat_arrays([plain, others])
        indices[indices < 0] = (
            len(self._words) + pc.index_in(misses, new_words).to_numpy()
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, *self._by_model(plain), *self._in_full(others)]
        )
        return self._ids.take(indices)

    def _by_model(self, plain_words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode plain words by calling the model directly.

        This skips normalization and pre-tokenization, which cost twice as much as the model itself.
        """
        tokenize = self._tokenizer.model.tokenize
        for batch in batched(plain_words.to_pylist(), WORDS_PER_CALL):
            symbols, _ = charmap_decode(
                " ".join(batch).encode(), "strict", BYTE_SYMBOLS
            )
            byte_words = symbols.split(BYTE_SYMBOLS[ord(" ")])
            yield pa.array(
                [[token.id for token in tokenize(word)] for word in byte_words],
                TOKEN_ID_LIST_TYPE,
            )

    def _in_full(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for batch in batched(words.to_pylist(), WORDS_PER_CALL):
            tokens = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(tokens.word_ids, np.intp), minlength=len(batch)
            )
            yield list_array(
                sizes_to_offsets(counts), np.array(tokens.ids, TOKEN_ID_DTYPE)
            )


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``max_tokens``.

    Only a document's last piece may be shorter. Each output row has the ``piece`` index, its
    ``start`` and ``length`` in tokens, and its ``ids`` as little-endian unsigned integers of
    ``id_bytes`` bytes. An id that overflows this width fails the job. ``ids_crc32`` is always
    computed over the four-byte representation.

    Null or empty text produces only ``eos_id``. Duplicate rows and rows with a null ``doc_id`` are
    tokenized as usual. The tokenizer file is read on the driver and sent to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_dtype = np.dtype(f"<u{id_bytes}")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunks(batches):
            encoder = encoder or Encoder(tokenizer_json)
            encoded = encoder.encode(chunk["text"])
            yield _split_token_sequences(
                chunk["doc_id"], encoded, max_tokens, eos_id, id_dtype
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return limit_arrow_batch_size(texts).mapInArrow(tokenize, PIECE_SCHEMA)


def _split_token_sequences(
    doc_ids: pa.Array,
    encoded: pa.ListArray,
    max_tokens: int,
    eos_id: int,
    id_dtype: np.dtype,
) -> pa.RecordBatch:
    sizes = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), eos_id).astype(
        TOKEN_ID_DTYPE
    )
    if ids.max() > np.iinfo(id_dtype).max:
        raise ValueError(
            f"token id {ids.max()} needs more than {id_dtype.itemsize} bytes"
        )
    counts = sizes // max_tokens + 1
    doc_idx = np.repeat(np.arange(len(sizes)), counts)
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(sizes[doc_idx] + 1 - piece_idx * max_tokens, max_tokens)
    bounds = sizes_to_offsets(lengths)
    byte_offsets = (bounds * id_dtype.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(id_dtype, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_tokens,
            "length": lengths,
            "ids_crc32": pa.array(
                [crc32(ids[start:end]) for start, end in pairwise(bounds)]
            ),
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )

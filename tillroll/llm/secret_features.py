"""Token features for the secret tagger: token shape, neighbouring tokens and file type."""

from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa

from tillroll.llm.words import (
    HASH_MULTIPLIER,
    WHITESPACE,
    WordSpans,
    build_translation_table,
    split_words,
    translate,
)

FEATURE_BITS = 18

# A token is a run of key characters, equals signs, quotes, or other punctuation.
KEY_CHARACTERS = (ascii_letters + digits + "+/_-").encode() + bytes(range(128, 256))
TOKEN_CLASSES = build_translation_table(
    {WHITESPACE: 0, KEY_CHARACTERS: 1, b"=": 2, b"\"'`": 3}, others=4
)

LOWER, UPPER, DIGIT, BEYOND_HEX, JOINER, SLASH, BEYOND_ASCII, ASSIGNS = (
    1 << n for n in range(8)
)
CHAR_FLAGS = build_translation_table(
    {
        b"abcdef": LOWER,
        b"ghijklmnopqrstuvwxyz": LOWER | BEYOND_HEX,
        b"ABCDEF": UPPER,
        b"GHIJKLMNOPQRSTUVWXYZ": UPPER | BEYOND_HEX,
        digits.encode(): DIGIT,
        b"_-": JOINER,
        b"+/": SLASH,
        bytes(range(128, 256)): BEYOND_ASCII,
        b"=:": ASSIGNS,
    },
    others=0,
)
SIZE_CLASS = np.searchsorted(
    [2, 4, 6, 8, 12, 16, 20, 24, 32, 48], np.arange(49), "right"
)
# Setting these bits case-folds the first five bytes of a word.
CASE_FOLD_MASK = np.uint64(0x2020202020)
CONTEXT_WINDOW = 4


def split_tokens(texts: pa.Array) -> WordSpans:
    """Tokenize texts so that every non-whitespace character belongs to a token."""
    return split_words(texts, TOKEN_CLASSES)


def extract_token_features(tokens: WordSpans) -> Iterator[np.ndarray]:
    """Yield one array per feature, with a hashed index below ``2**FEATURE_BITS`` for each token."""
    for feature_id, values in enumerate(_feature_values(tokens)):
        hashed = (
            values.view(np.uint64) + np.uint64(feature_id << 48)
        ) * HASH_MULTIPLIER
        yield (hashed >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _feature_values(tokens: WordSpans) -> Iterator[np.ndarray]:
    starts = tokens.starts
    ends = tokens.ends
    counts = tokens.counts
    lengths = ends - starts

    def shift_within_text(values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead of each token, or 0 if outside its text."""
        shifted = np.roll(values, -offset)
        for i in range(abs(offset)):
            boundary = (
                tokens.first_words[1:] - 1 - i
                if offset > 0
                else tokens.first_words[:-1] + i
            )
            shifted[boundary[counts > i]] = 0
        return shifted

    char_flags = translate(tokens.data, CHAR_FLAGS)
    token_flags = np.bitwise_or.reduceat(char_flags, starts).astype(np.int64)
    # Unlike words, random strings switch frequently between lowercase, uppercase and digits.
    char_class = char_flags & (LOWER | UPPER | DIGIT)
    is_transition = np.zeros(len(char_class), bool)
    is_transition[1:] = (
        (char_class[1:] != char_class[:-1])
        & (char_class[1:] > 0)
        & (char_class[:-1] > 0)
    )
    is_transition[starts] = False
    transition_tokens = (
        np.searchsorted(starts, np.flatnonzero(is_transition), "right") - 1
    )
    transition_bucket = np.minimum(
        -(-8 * np.bincount(transition_tokens, minlength=len(starts)) // lengths), 4
    )
    size_class = SIZE_CLASS[np.minimum(lengths, len(SIZE_CLASS) - 1)]
    shape = token_flags | size_class << 8 | transition_bucket << 12
    yield from (
        np.zeros_like(shape),
        shape,
        token_flags,
        size_class | transition_bucket << 4,
    )
    yield tokens.read(starts, np.minimum(lengths, 3))

    suffix_lengths = np.minimum(lengths, 5)
    suffixes = tokens.read(ends - suffix_lengths, suffix_lengths) | CASE_FOLD_MASK
    for offset in range(-CONTEXT_WINDOW, 2):
        yield shift_within_text(suffixes, offset)
    adjacent_to_prev = shift_within_text(ends + 1, -1) == starts + 1
    adjacent_to_next = shift_within_text(starts, 1) == ends
    yield shift_within_text(shape, -1) << 1 | adjacent_to_prev
    yield shift_within_text(shape, 1) << 1 | adjacent_to_next
    yield token_flags << 2 | adjacent_to_prev << 1 | adjacent_to_next

    text_indices = tokens.owners
    inverse_counts = 1 / np.maximum(counts, 1)
    cumulative_newlines = np.searchsorted(
        np.flatnonzero(tokens.data == ord("\n")), tokens.text_starts
    )
    # Assignment frequency and line length distinguish prose, code and configuration files.
    assignment_rate = (
        np.bincount(text_indices[token_flags & ASSIGNS > 0], minlength=len(counts))
        * inverse_counts
    )
    file_type = np.digitize(assignment_rate, [0.08, 0.16]) * 2 + (
        np.diff(cumulative_newlines) * inverse_counts > 0.08
    )
    yield token_flags << 3 | file_type[text_indices]

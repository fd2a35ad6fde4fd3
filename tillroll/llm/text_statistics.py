"""Writing-style statistics that are independent of a text's language and topic."""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import changes, concat_ranges
from tillroll.llm.words import (
    build_translation_table,
    split_words,
    translate,
    hash_ngrams,
)

# If a byte appears in two classes, the later class takes precedence.
BYTE_CLASSES = {
    "symbols": punctuation.encode(),
    "stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
BYTE_CLASS_TABLE = build_translation_table(
    {members: class_id for class_id, members in enumerate(BYTE_CLASSES.values(), 1)}, 0
)
LINE_SPLIT_TABLE = build_translation_table({b"\r\n": 0}, others=1)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics by name, each with one finite value per text (zero for empty texts)."""
    words = split_words(texts)
    lines = split_words(texts, LINE_SPLIT_TABLE)
    text_idx = words.owners
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    text_lengths = np.diff(words.text_starts)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(text_idx, values, len(texts)), words.counts)

    has_terminal_punctuation = np.isin(lines.data[lines.ends - 1], list(b".?!\"'"))
    repeated_word_ratio, top_word_ratio = _compute_repetition_ratios(
        hashes, words.counts
    )
    statistics = {
        "log_words": np.log1p(words.counts),
        "log_words_per_line": np.log1p(_safe_ratio(words.counts, lines.counts)),
        "word_size": average_over_words(word_lengths),
        "tiny_words": average_over_words(word_lengths == 1),
        "short_words": average_over_words((word_lengths == 2) | (word_lengths == 3)),
        "long_words": average_over_words(word_lengths > 20),
        "closed_lines": _safe_ratio(
            np.bincount(lines.owners, has_terminal_punctuation, len(texts)),
            lines.counts,
        ),
        "repeated_lines": _compute_repetition_ratios(lines.hashes(), lines.counts)[0],
        "repeated_words": repeated_word_ratio,
        "top_word": top_word_ratio,
    }
    for n in (2, 5):
        ngram_counts = np.maximum(words.counts - n + 1, 0)
        ngram_hashes = hash_ngrams(hashes, n)[
            concat_ranges(words.first_words[:-1], ngram_counts)
        ]
        statistics[f"repeated_{n}_grams"] = _compute_repetition_ratios(
            ngram_hashes, ngram_counts
        )[0]

    class_ids = translate(words.data, BYTE_CLASS_TABLE)
    classified_idx = np.flatnonzero(class_ids)
    for class_id, name in enumerate(BYTE_CLASSES, 1):
        cumulative_counts = np.searchsorted(
            classified_idx[class_ids[classified_idx] == class_id], words.text_starts
        )
        statistics[name] = _safe_ratio(np.diff(cumulative_counts), text_lengths)
    return statistics


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and the share of its most frequent item."""
    # Pack the text index above 40 hash bits so that a single sort handles all texts.
    text_idx = np.repeat(np.arange(len(counts)), counts)
    keys = np.sort(text_idx << 40 | (hashes >> np.uint64(24)).astype(np.int64))
    run_starts = np.flatnonzero(changes(keys))
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(
        max_counts, text_idx[run_starts], np.diff(run_starts, append=len(keys))
    )
    distinct_counts = np.bincount(text_idx[run_starts], minlength=len(counts))
    return _safe_ratio(counts - distinct_counts, counts), _safe_ratio(
        max_counts, counts
    )

"""Test vectorized word splitting, word hashing and array helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import words
from tillroll.llm.arrays import (
    flatten_list_columns,
    merge_spans,
    iter_batch_slices,
    pack_by_bucket,
)
from tillroll.llm.words import split_words

TEXTS = st.lists(st.none() | st.text("ab é😀\x00\n\t", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_matches_regex_and_hashes_match_only_for_equal_words(texts):
    tokenized = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert tokenized.strings().to_pylist() == expected
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_chunk_order():
    original_hash, swapped_hash = split_words(
        pa.array(["a" * 8 + "b" * 8, "b" * 8 + "a" * 8])
    ).hashes()
    assert original_hash != swapped_hash


def test_batches_respect_size_limit_unless_single_row_exceeds_it():
    batch_slices = iter_batch_slices(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(batch.start, batch.stop) for batch in batch_slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_merges_spans_only_within_same_group():
    starts, ends, groups = np.array(
        [[5, 0, 1, 9, 0], [8, 5, 2, 10, 3], [1, 1, 1, 1, 2]]
    )
    indices, merged_ends = merge_spans(starts, ends, groups)
    assert list(zip(groups[indices], starts[indices], merged_ends)) == [
        (1, 0, 8),
        (1, 9, 10),
        (2, 0, 3),
    ]


def test_packing_preserves_order_within_bucket():
    packed = pack_by_bucket(np.array([700, 2, 700, 2]), value=np.arange(4))
    assert packed.to_pydict() == {"bucket": [2, 700], "value": [[1, 3], [0, 2]]}
    assert flatten_list_columns(packed, "value")[0].tolist() == [1, 3, 0, 2]

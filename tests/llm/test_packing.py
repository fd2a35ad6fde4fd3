"""Test tokenization against the reference tokenizer, and packing for validity and efficiency."""

import os
import random
from collections import defaultdict
from math import ceil
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import create_df, prose, read_rows, with_conflicting_columns
from tests.support import rows
from tillroll.llm import tokenizing
from tillroll.llm.packing import (
    TOKENIZER_NAME,
    SequencePacker,
    assemble_sequences,
    pack_best_fit,
    run_packing,
)
from tillroll.sources.folders import materialize

TEXT_FRAGMENTS = [
    *"aZéÀíßÿ×'.,!5 \n\u00a0\u0301\x1cΣ😀",
    "'ll",
    "<|endoftext|>",
    "word",
]


def tokenizer_file(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_sequence_lengths(placements, capacity):
    """Sum (sequence_id, offset, length) rows per sequence, asserting contiguity and capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokenizing.Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    assert encoder.by_word == by_word

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_ids_match()


def test_best_fit_selects_fullest_bin_with_capacity():
    assert pack_best_fit([7, 6, 3, 2, 2, 1], 10) == (
        [0, 1, 0, 1, 1, 2],
        [0, 0, 7, 6, 8, 0],
    )


def test_packs_each_piece_once_with_near_optimal_sequence_count(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text, *_ in read_rows(corpus, "documents"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), crc32(piece_tokens.tobytes()))
            )
    plan = rows(run_packing(spark, corpus))
    assert [row[:5] for row in plan] == rows(expected)
    sizes = get_sequence_lengths([(*row[5:], row[3]) for row in plan], 4096)
    assert len(sizes) <= ceil(1.01 * sum(sizes) / 4096)


def test_underfull_bins_are_merged_hierarchically_across_groups(spark, as_if_large):
    rng = random.Random(0)
    lengths = [(min(int(rng.lognormvariate(2.5, 1)) + 1, 100), -1) for _ in range(1500)]
    pieces = with_conflicting_columns(
        spark.createDataFrame(lengths, "length int, offset int")
    )

    def compute_overhead_ratio(**packer_kwargs):
        packed = SequencePacker(
            capacity=100, group_items=40, fan_in=4, **packer_kwargs
        ).pack(pieces)
        sizes = get_sequence_lengths(
            rows(packed.select("sequence_id", "offset", "length")), 100
        )
        assert sum(sizes) == sum(length for length, _ in lengths)
        return len(sizes) / (sum(sizes) / 100)

    assert compute_overhead_ratio() < 1.035 < compute_overhead_ratio(full_share=0)


def test_unpromoted_bins_leave_no_mergeable_sequences(spark):
    # Almost every piece needs its own bin, so most underfull bins can't move to the next level.
    rng = random.Random(1)
    lengths = [rng.randint(51, 90) for _ in range(1200)] + [
        rng.randint(35, 50) for _ in range(90)
    ]
    pieces = spark.createDataFrame([(length,) for length in lengths], "length int")
    packed = SequencePacker(capacity=100, group_items=100, fan_in=4).pack(pieces)
    sizes = sorted(
        get_sequence_lengths(
            rows(packed.select("sequence_id", "offset", "length")), 100
        )
    )
    assert sum(sizes) == sum(lengths) and sizes[0] + sizes[1] > 100


def test_packing_tasks_do_not_receive_token_payloads(spark, monkeypatch):
    def materialize_spy(df):
        schemas.append(dict(df.dtypes))
        return materialize(df)

    schemas = []
    pieces = [(3, b"abc")] * 9 + [(4, b"wxyz")] * 3
    monkeypatch.setattr("tillroll.llm.packing.materialize", materialize_spy)
    packer = SequencePacker(capacity=10, group_items=8, fan_in=2)
    packed = packer.pack(spark.createDataFrame(pieces, "length int, ids binary"))
    assert rows(packed.select("length", "ids")) == pieces
    assert len(schemas) == 2 and all(
        set(schema.values()) == {"bigint"} for schema in schemas
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        SequencePacker(capacity=10).pack(
            spark.createDataFrame([(length,)], "length int")
        )


def test_narrower_ids_preserve_values_and_checksum_or_raise_on_overflow(spark):
    def tokenize(id_bytes):
        docs = create_df(spark, [(1, prose(1, 20))], partitions=1)
        piece = tokenizing.tokenize_documents(
            docs, tokenizer_file(), 4096, 1, id_bytes
        ).first()
        return piece.ids_crc32, np.frombuffer(piece.ids, f"<u{id_bytes}").tolist()

    assert tokenize(2) == tokenize(4)
    with pytest.raises(PythonException, match="needs more than 1 bytes"):
        tokenize(1)


def test_assembled_sequences_preserve_document_tokens(spark):
    texts = {n: prose(n, n) for n in range(12)}
    pieces = tokenizing.tokenize_documents(
        create_df(spark, texts.items()), tokenizer_file(), 64, 1
    )
    tokens_by_doc = {}
    for _, ids, doc_ids, offsets in rows(
        assemble_sequences(SequencePacker(capacity=64).pack(pieces))
    ):
        tokens_by_doc |= zip(
            doc_ids, map(list, np.split(np.frombuffer(ids, "<u4"), offsets[1:]))
        )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in texts.items()
    }

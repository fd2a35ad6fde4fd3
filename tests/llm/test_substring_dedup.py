"""Test substring deduplication against brute-force and SQL references."""

import random

import pytest

from tests.llm.support import (
    create_df,
    prose,
    query_corpus,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_result, rows
from tillroll.catalog import load_sql_statement
from tillroll.llm.substring_dedup import (
    find_duplicate_spans,
    remove_duplicate_spans,
    run_substring_dedup,
)


def test_substring_dedup_matches_reference_sql(spark, corpus):
    expected = query_corpus(corpus, load_sql_statement("words_left_by_repeats"))
    assert_same_result(run_substring_dedup(spark, corpus), expected)


@pytest.mark.parametrize(("size", "partitions"), [(4, 1), (7, 5), (13, 3)])
def test_duplicate_spans_match_source_and_cover_all_repeated_ngrams(
    spark, as_if_large, size, partitions
):
    rng = random.Random(size)
    texts = [rng.choices("abc", [12, 3, 1], k=rng.randint(0, 90)) for _ in range(150)]
    texts[3] = texts[80] = texts[81] = list("xy" * 60)
    first_doc_by_ngram, expected = {}, set()
    for doc_id, text in enumerate(texts):
        for offset in range(len(text) - size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(text[offset : offset + size]), doc_id
                )
                < doc_id
            ):
                expected |= {
                    (doc_id, word_index) for word_index in range(offset, offset + size)
                }

    docs_df = create_df(spark, enumerate(map(" ".join, texts)), partitions=partitions)
    covered = set()
    for doc_id, _, start, end, source_id, offset in rows(
        find_duplicate_spans(docs_df, size, bucket_bytes=600)
    ):
        assert (
            source_id < doc_id
            and texts[doc_id][start:end]
            == texts[source_id][offset : offset + end - start]
        )
        covered |= {(doc_id, word_index) for word_index in range(start, end)}
    assert covered == expected


def test_removes_maximal_span_and_preserves_remaining_whitespace(spark):
    passage = " ".join(words(prose("passage", 40)))
    texts = [
        (1, f"one two three {passage} end"),
        (2, f"Title\n\n{passage}\n last\tline"),
    ]
    texts.append((3, None))
    docs_df = with_conflicting_columns(create_df(spark, texts))
    spans_df = find_duplicate_spans(docs_df)
    assert rows(spans_df.drop("text_hash")) == [(2, 1, 41, 1, 3)]
    deduplicated_df = remove_duplicate_spans(docs_df, spans_df)
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed"]
    expected = [(*texts[0], 0), (2, "Title\n\nlast\tline", 40), (3, None, 0)]
    assert rows(deduplicated_df.select("doc_id", "text", "n_removed")) == expected

"""Test phrase search against brute force, and decontamination against its reference SQL."""

import random

import pytest

from tests.llm.support import create_df, prose, query_corpus, with_conflicting_columns
from tests.support import assert_same_result, rows
from tillroll.catalog import load_sql_statement
from tillroll.llm.decontamination import drop_contaminated, run_decontamination
from tillroll.llm.positional_index import build_index, find_phrases
from tillroll.sources.folders import materialize


def shortest_matches(tokens, phrase, slop):
    for start in (
        pos for pos, word in enumerate(tokens) if phrase and word == phrase[0]
    ):
        remaining = list(phrase)
        for pos in range(start, min(start + len(phrase) + slop, len(tokens))):
            if tokens[pos] == remaining[0] and not (remaining := remaining[1:]):
                yield start, pos + 1
                break


def test_decontamination_matches_reference_sql(spark, corpus):
    expected = query_corpus(corpus, load_sql_statement("contamination"))
    assert_same_result(run_decontamination(spark, corpus), expected)


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_phrases_across_segments_and_blocks(spark, as_if_large, slop):
    rng = random.Random(slop)

    def sample_words(max_words):
        return rng.choices("abcdé", [8, 4, 2, 1, 1], k=rng.randint(0, max_words))

    texts = [sample_words(30) for _ in range(60)]
    phrases = [sample_words(5) for _ in range(40)]
    phrases.append(["a", "absent"])
    docs = create_df(spark, [(i, " ".join(text)) for i, text in enumerate(texts)])
    index = materialize(build_index(docs, segment_bytes=200))
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "item_id long, terms array<string>"
    )
    matches_df = find_phrases(index, phrases_df, slop, phrases_per_block=15)
    assert rows(matches_df.select("doc_id", "item_id", "start", "end")) == [
        (doc_id, item_id, *span)
        for doc_id, text in enumerate(texts)
        for item_id, phrase in enumerate(phrases)
        for span in shortest_matches(text, phrase, slop)
    ]


def test_drops_only_contaminated_rows(spark, as_if_large):
    passage = prose("item", 12)
    clean_text = prose("clean", 40)
    texts = [
        (1, f"{clean_text} {passage}"),
        (1, clean_text),
        (None, passage),
        (None, None),
        (2, passage[:20]),
    ]
    docs = with_conflicting_columns(create_df(spark, texts))
    clean_df = drop_contaminated(docs, create_df(spark, [(7, passage)], "benchmark"))
    assert clean_df.columns == docs.columns
    assert rows(clean_df.select("doc_id", "text")) == [
        (1, clean_text),
        (2, passage[:20]),
        (None, None),
    ]

"""End-to-end tests for the corpus pipeline stages. The injected documents are synthetic."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    fingerprint,
    create_df,
    brute_force_near_duplicate_groups,
    prose,
    query_corpus,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows
from tillroll.catalog import load_sql_statement
from tillroll.llm.packing import END_ID, TOKENIZER_NAME
from tillroll.llm.tables import read_table
from tillroll.sources.folders import materialize, get_shared_root


def test_documents_are_dropped_or_redacted_at_expected_stage(spark, sample_corpus):
    high_quality_ids = {
        doc_id for doc_id, quality, _ in read_rows(sample_corpus, "labels") if quality
    }
    texts = [
        doc[1]
        for doc in read_rows(sample_corpus, "documents")
        if doc[0] in high_quality_ids
    ]
    # Reversing the word order preserves text statistics but removes any benchmark overlap.
    reversed_texts = [
        "\n".join(" ".join(line.split()[::-1]) + "." for line in t.split("\n"))
        for t in texts
    ]
    clean_texts = [
        text
        for text in dict.fromkeys(reversed_texts)
        if 1500 < len(text) < 4000 and "=" not in text
    ]
    passage = read_rows(sample_corpus, "benchmark")[0][1]
    input_texts = [
        clean_texts[0],
        "buy$$$ now### " * 80,
        clean_texts[0],
        f"{clean_texts[1]} {passage}",
    ]
    input_texts.append(f'{clean_texts[2]} token = "{"3fa9" * 10}"')

    docs = input_df = with_conflicting_columns(
        create_df(spark, list(enumerate(input_texts)))
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == input_df.columns
        stage_input_df, docs = docs, materialize(stage(spark, docs, sample_corpus))
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs.select("doc_id"))])
    assert doc_ids_by_stage == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4], [0, 4]]
    expected_texts = [clean_texts[0], f'{clean_texts[2]} token = "[REDACTED]"']
    assert rows(stage_input_df.select("text", "n_chars")) == rows(
        [(text, len(text)) for text in expected_texts]
    )


def test_packed_documents_match_brute_force_reference(spark, corpus, tmp_path):
    docs = read_table(spark, corpus, "documents")
    high_quality_docs = rows(corpus_pipeline.keep_good_documents(spark, docs, corpus))
    rows_by_member = {(doc[0], fingerprint(doc[1])): doc for doc in high_quality_docs}
    deduplicated = [
        rows_by_member[rows(group)[0]]
        for group in brute_force_near_duplicate_groups(high_quality_docs)
    ]
    write_corpus(
        tmp_path, documents=deduplicated, benchmark=read_rows(corpus, "benchmark")
    )
    uncontaminated_sql = f"SELECT doc_id FROM ({load_sql_statement('contamination')}) WHERE NOT contaminated"
    packed = corpus_pipeline.run(spark, corpus).filter("piece = 0").select("doc_id")
    assert rows(packed) == rows(query_corpus(tmp_path, uncontaminated_sql))


def test_cli_writes_redacted_tokens_and_cleans_up_intermediate_tables(spark, tmp_path):
    def list_work_tables():
        return set(Path(get_shared_root(spark)).glob("work-*"))

    # The password is a dummy value. Without labels, every document passes the quality filter.
    story = prose("story", 80)
    password_prefix = f"{prose('setting', 60)}\npassword = "
    documents = [(1, story), (2, story), (3, f"{password_prefix}Zq81xxTr5LmW")]
    corpus = write_corpus(tmp_path, documents=documents)
    output = str(tmp_path / "sequences")
    existing_tables = list_work_tables()
    corpus_pipeline.main(["--corpus", corpus, "--output", output])
    assert len(list_work_tables() - existing_tables) == 1

    ((_, ids, doc_ids, offsets),) = rows(pq.read_table(output))
    tokens_by_doc = dict(
        zip(doc_ids, map(list, np.split(np.frombuffer(ids, "<u2"), offsets[1:])))
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    expected_texts = {1: story, 3: f"{password_prefix}[REDACTED]"}
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for doc_id, text in expected_texts.items()
    }

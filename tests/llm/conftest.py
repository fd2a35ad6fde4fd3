"""Shared corpus fixtures."""

import os

import pytest

from tests.llm.support import (
    make_edge_case_benchmark,
    make_edge_case_documents,
    write_corpus,
)


@pytest.fixture(scope="session")
def sample_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    labels = [
        (doc_id, int(len(text or "") > 100))
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    labels += [(500, None), (600, 0), (12345, 1)]
    return write_corpus(
        corpus_dir,
        documents=make_edge_case_documents(),
        benchmark=make_edge_case_benchmark(),
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)

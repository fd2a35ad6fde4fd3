"""Test the CRF against a brute-force reference, and the secret scan on held-out secrets.

Every credential in this file is synthetic test data.
"""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import prose, read_rows, sha256
from tests.support import rows
from tillroll.llm.crf import LinearChainCRF, forward_backward
from tillroll.llm.tables import read_table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_baseline_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASELINE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def path_scores(scores, transitions):
    for path in product(range(3), repeat=len(scores)):
        transition_score = transitions[[0, *path], [*path, 0]].sum()
        yield path, transition_score + sum(scores[i, tag] for i, tag in enumerate(path))


@pytest.mark.parametrize("seed", range(20))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 5, 5, 6, 12])
    emissions = rng.normal(-2, 4, (12, 2))
    transitions = rng.normal(0, 1.5, (3, 3))
    scores = np.pad(emissions, [(0, 0), (1, 0)])
    best_tags = []
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in [(0, 5), (5, 6), (6, 12)]:
        score_by_path = dict(path_scores(scores[start:end], transitions))
        best_tags += max(score_by_path, key=score_by_path.get)
        normalizer = np.exp(list(score_by_path.values())).sum()
        for path, score in score_by_path.items():
            marginals[range(start, end), path] += np.exp(score) / normalizer
            np.add.at(
                transition_counts, ([0, *path], [*path, 0]), np.exp(score) / normalizer
            )
    assert (
        LinearChainCRF(None, transitions).decode(emissions, offsets).tolist()
        == best_tags
    )
    actual = forward_backward(scores, offsets, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )

"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Sequences are batched by concatenating their tokens. ``offsets`` holds the start of each sequence,
followed by the end of the last. Each sequence is implicitly padded with outside tags on both ends.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)


class LinearChainCRF(NamedTuple):
    """Parameters of a linear-chain CRF.

    ``weights[feature]`` scores the begin and inside tags relative to outside.
    ``transitions[from, to]`` scores each tag transition.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute begin and inside emission scores from arrays with one feature per token."""
        return sum(self.weights.take(feature, axis=0) for feature in features)

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags using Viterbi decoding.

        If a token's emissions favour outside by more than any two transitions can offset, it is
        outside on the best path. This prunes nearly all tokens and splits the chain into
        independent runs, which are decoded as a batch. The result is exact.
        """
        two_step_scores = self.transitions[:, :, None] + self.transitions[None]
        max_gain = (two_step_scores[:, 1:] - two_step_scores[:, :1]).max(axis=(0, 2))
        is_candidate = (emissions[:, 0] > -max_gain[0]) | (
            emissions[:, 1] > -max_gain[1]
        )
        candidates = np.flatnonzero(is_candidate)
        is_run_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
            candidates, offsets
        )
        run_offsets = np.append(np.flatnonzero(is_run_start), len(candidates))
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        scores = _pad_outside_tag(emissions[candidates])
        tags[candidates] = viterbi(scores, run_offsets, self.transitions)
        return tags


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the tags that maximise the sum of emission and transition scores in each sequence."""
    steps, last_tokens = _index_timesteps(offsets)
    best_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.int8)
    for step, tokens in enumerate(steps):
        if step:
            path_scores = best_scores[tokens - 1, :, None] + transitions
            backpointers[tokens] = path_scores.argmax(axis=1)
        best_scores[tokens] += path_scores.max(axis=1) if step else transitions[OUTSIDE]
    tags = np.zeros(len(scores), np.int8)
    tags[last_tokens] = (best_scores[last_tokens] + transitions[:, OUTSIDE]).argmax(
        axis=1
    )
    for tokens in steps[:0:-1]:
        tags[tokens - 1] = backpointers[tokens, tags[tokens]]
    return tags


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts using forward-backward."""
    steps, last_tokens = _index_timesteps(offsets)
    unary = np.exp(scores - scores.max(axis=1, keepdims=True))
    pairwise = np.exp(transitions)
    prev_forward, forward, backward = (np.zeros_like(unary) for _ in range(3))
    for step, tokens in enumerate(steps):
        prev_forward[tokens] = forward[tokens - 1] if step else np.eye(3)[OUTSIDE]
        forward[tokens] = _normalize_rows(
            prev_forward[tokens] @ pairwise * unary[tokens]
        )
    backward[last_tokens] = pairwise[:, OUTSIDE]
    for tokens in steps[:0:-1]:
        backward[tokens - 1] = _normalize_rows(
            (unary[tokens] * backward[tokens]) @ pairwise.T
        )

    suffix = unary * backward
    suffix /= (prev_forward @ pairwise * suffix).sum(axis=1, keepdims=True)
    marginals = prev_forward @ pairwise * suffix
    counts = prev_forward.T @ suffix * pairwise
    counts[:, OUTSIDE] += marginals[last_tokens].sum(axis=0)
    return marginals, counts


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    feature_count: int,
    epochs: int = 40,
    learning_rate: float = 0.25,
    l2_penalty: float = 0.3,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``tags`` with Adam.

    ``features`` has one column per token.
    """
    feature_ids, features = np.unique(features, return_inverse=True)
    steps, last_tokens = _index_timesteps(offsets)
    prev_tags = np.roll(tags, 1)
    prev_tags[steps[0]] = OUTSIDE
    observed = np.bincount(prev_tags * 3 + tags, minlength=9).reshape(3, 3)
    observed[:, OUTSIDE] += np.bincount(tags[last_tokens], minlength=3)

    params = np.zeros(2 * len(feature_ids) + 9)
    model = LinearChainCRF(params[9:].reshape(-1, 2), params[:9].reshape(3, 3))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for epoch in range(1, epochs + 1):
        scores = _pad_outside_tag(model.emissions(features))
        marginals, counts = forward_backward(scores, offsets, model.transitions)
        errors = [marginals[:, tag] - (tags == tag) for tag in (BEGIN, INSIDE)]
        weight_grads = [
            sum(np.bincount(row, error, len(feature_ids)) for row in features)
            for error in errors
        ]
        gradient = (
            np.append(counts - observed, np.column_stack(weight_grads))
            + l2_penalty * params
        )
        first_moment += (gradient - first_moment) / min(epoch, 3)
        second_moment += (gradient**2 - second_moment) / min(epoch, 3)
        # An epsilon of 1 keeps a feature seen only once from updating as fast as a frequent one.
        params -= (
            learning_rate
            * min(1, 2 - 2 * epoch / (epochs + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1)
        )
    weights = np.zeros((feature_count, 2), np.float32)
    weights[feature_ids] = model.weights
    return LinearChainCRF(weights, model.transitions.copy())


def _index_timesteps(offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the token indices per timestep and the last token index of each non-empty sequence."""
    sizes = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-sizes, kind="stable")]
    batch_sizes = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    return [starts[:n] + step for step, n in enumerate(batch_sizes)], offsets[1:][
        sizes > 0
    ] - 1


def _pad_outside_tag(emissions: np.ndarray) -> np.ndarray:
    return np.pad(emissions, [(0, 0), (1, 0)])


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)

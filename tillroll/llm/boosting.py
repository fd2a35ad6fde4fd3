"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

NUM_BINS = 64
L2_PENALTY = 1.0
# Minimum Hessian sum per leaf, i.e. the sum of p * (1 - p) over its examples.
MIN_LEAF_WEIGHT = 0.25


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    An example goes to the right child if its feature value exceeds the threshold. Nodes that
    don't split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, examples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Each level is vectorized over examples and trees."""
        tree_count, inner_count = self.features.shape
        trees = np.arange(tree_count)
        nodes = np.zeros((len(examples), tree_count), np.intp)
        for _ in range(inner_count.bit_length()):
            values = np.take_along_axis(examples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - inner_count].sum(axis=1)
        )


def fit_boosted_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.15,
) -> TreeEnsemble:
    """Fit trees by Newton boosting on the log loss, with labels in [0, 1].

    With no training examples, the model always predicts 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (n_trees, 2**depth - 1)
    model = TreeEnsemble(
        prior,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((n_trees, 2**depth)),
    )
    if not len(labels):
        return model
    edges = np.array([_compute_bin_edges(column) for column in examples.T])
    binned = np.array(
        [np.searchsorted(cuts, column) for cuts, column in zip(edges, examples.T)]
    )
    log_odds = np.full(len(labels), prior)
    row_indices = np.arange(len(labels))
    for tree in range(n_trees):
        predicted = _sigmoid(log_odds)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(labels), np.intp)
        for width in (2**level for level in range(depth)):
            feature, split_bin = _find_best_splits(
                binned, node, width, gradient, hessian
            )
            model.features[tree, width - 1 : 2 * width - 1] = feature
            model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], row_indices] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, values, 2**depth) for values in (gradient, hessian)
        )
        model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + L2_PENALTY)
        log_odds += model.leaves[tree, node]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges, each midway between two observed values; the last is infinite.

    Most edges follow quantiles. The rest lie in the widest gaps, where classes tend to separate.
    """
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, NUM_BINS * 3 // 4), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: NUM_BINS // 4]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    edges = (
        distinct[lower_indices] + np.append(distinct, np.inf)[lower_indices + 1]
    ) / 2
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    width: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the left child's last bin for each node in a level."""
    histogram_indices = binned + node * NUM_BINS

    def sum_by_child(values: np.ndarray) -> np.ndarray:
        hist = np.array(
            [np.bincount(row, values, width * NUM_BINS) for row in histogram_indices]
        )
        left = hist.reshape(-1, width, NUM_BINS).swapaxes(0, 1).cumsum(axis=2)
        return np.array([left, left[..., -1:] - left])

    grad_sum = sum_by_child(gradient)
    hess_sum = sum_by_child(hessian)
    score = (grad_sum**2 / (hess_sum + L2_PENALTY)).sum(axis=0)
    is_valid = hess_sum.min(axis=0) >= MIN_LEAF_WEIGHT
    gain = np.where(is_valid, score - score[..., -1:], 0).reshape(width, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), NUM_BINS)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, NUM_BINS - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

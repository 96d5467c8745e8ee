"""Gradient-boosted trees for binary classification, grown level-wise on histograms of binned features."""

from __future__ import annotations

import numpy as np

_BINS = 64
_L2 = 1.0
_MIN_HESSIAN = 0.5


class BoostedTrees:
    """An ensemble of complete binary trees stored in flat arrays. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A node with no useful split has an infinite threshold and sends all rows left.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float,
    ):
        self.depth = depth
        self.bias = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        self.features = np.zeros((trees, (1 << depth) - 1), np.int64)
        self.thresholds = np.full((trees, (1 << depth) - 1), np.inf, np.float32)
        self.leaves = np.zeros((trees, 1 << depth))
        if len(labels):
            self._fit(features, labels, learning_rate)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all rows one level at a time."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(features))[:, None]
        nodes = np.zeros((len(features), len(trees)), np.int64)
        for _ in range(self.depth):
            nodes = (
                2 * nodes
                + 1
                + (
                    features[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - self.features.shape[1]].sum(axis=1)
        )

    def _fit(
        self, features: np.ndarray, labels: np.ndarray, learning_rate: float
    ) -> None:
        edges = np.stack([_bin_edges(column) for column in features.T])
        bins = np.stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, features.T)
            ]
        )
        log_odds = np.full(len(labels), self.bias)
        rows = np.arange(len(labels))
        for tree in range(len(self.leaves)):
            predicted = _sigmoid(log_odds)
            gradients, hessians = labels - predicted, predicted * (1 - predicted)
            nodes = np.zeros(len(labels), np.int64)
            for level in range(self.depth):
                feature, split_bin = _find_best_splits(
                    bins, nodes, 1 << level, gradients, hessians
                )
                self.features[tree, (1 << level) - 1 : (2 << level) - 1] = feature
                self.thresholds[tree, (1 << level) - 1 : (2 << level) - 1] = edges[
                    feature, split_bin
                ]
                nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])
            grad_sum, hess_sum = (
                np.bincount(nodes, values, 1 << self.depth)
                for values in (gradients, hessians)
            )
            self.leaves[tree] = learning_rate * grad_sum / (hess_sum + _L2)
            log_odds += self.leaves[tree, nodes]


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, the midpoint of a quantile and the next higher value. The last is infinite."""
    values = np.r_[np.unique(column), np.inf].astype(np.float32)
    quantiles = np.quantile(column, np.arange(1, _BINS + 1) / _BINS, method="lower")
    return (quantiles + values[np.searchsorted(values, quantiles, side="right")]) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the last bin of the left child."""

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(nodes * _BINS + column, values, num_nodes * _BINS)
            for column in bins
        ]
        return (
            np.reshape(histograms, (len(bins), num_nodes, _BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    left_grad = cumulative_histograms(gradients)
    left_hess = cumulative_histograms(hessians)
    total_grad = left_grad[:, :, -1:]
    total_hess = left_hess[:, :, -1:]
    split_score = left_grad**2 / (left_hess + _L2) + (total_grad - left_grad) ** 2 / (
        total_hess - left_hess + _L2
    )
    has_support = np.minimum(left_hess, total_hess - left_hess) >= _MIN_HESSIAN
    gains = np.where(has_support, split_score - total_grad**2 / (total_hess + _L2), 0)
    feature, split_bin = np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=(1, 2)) > 0, split_bin, _BINS - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))

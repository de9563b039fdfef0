"""Histogram gradient-boosted trees for binary classification (Friedman, 2001; Ke et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored as arrays with one row per tree.

    Node ``n`` routes a sample to node ``2n + 2`` if its value of ``features[n]`` exceeds
    ``thresholds[n]``, and to ``2n + 1`` otherwise. Nodes without a split have infinite thresholds.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, with each level vectorised over samples and trees."""
        n_trees, n_internal = self.features.shape
        tree_idx = np.arange(n_trees)
        node_idx = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return _sigmoid(
            self.prior + self.leaves[tree_idx, node_idx - n_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class Booster:
    """Trainer that fits a forest using Newton steps on the logistic loss and quantile splits."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    shrinkage: float = 1.0
    least_leaf_rows: int = 3

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to 0/1 ``labels``. The prior favours 1, giving 0.75 with no samples."""
        prior = float(np.log((labels.sum() + 3) / (len(labels) - labels.sum() + 1)))
        n_internal = 2**self.depth - 1
        forest = Forest(
            prior,
            np.zeros((self.trees, n_internal), np.int64),
            np.full((self.trees, n_internal), np.inf),
            np.zeros((self.trees, n_internal + 1)),
        )
        if not len(labels):
            return forest
        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        margins = np.full(len(labels), prior)
        sample_idx = np.arange(len(labels))
        for tree_idx in range(self.trees):
            probabilities = _sigmoid(margins)
            gradients, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            node_idx = np.zeros(len(labels), np.int64)
            for level in range(self.depth):
                feature, split_bin = self._best_splits(
                    binned, node_idx, 2**level, gradients, hessians
                )
                level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                forest.features[tree_idx, level_nodes] = feature
                forest.thresholds[tree_idx, level_nodes] = edges[feature, split_bin]
                node_idx = 2 * node_idx + (
                    binned[feature[node_idx], sample_idx] > split_bin[node_idx]
                )
            grad_sums, hess_sums = (
                np.bincount(node_idx, weights, n_internal + 1)
                for weights in (gradients, hessians)
            )
            forest.leaves[tree_idx] = (
                self.learning_rate * grad_sums / (hess_sums + self.shrinkage)
            )
            margins += forest.leaves[tree_idx, node_idx]
        return forest

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return upper bin edges midway from each quantile to the next value; the last is inf."""
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.quantile(
            values, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        node_idx: np.ndarray,
        n_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        histogram_idx = node_idx * self.bins + binned

        def compute_split_sums(weights: np.ndarray | None) -> np.ndarray:
            histograms = [
                np.bincount(indices, weights, n_nodes * self.bins)
                for indices in histogram_idx
            ]
            left = (
                np.reshape(histograms, (-1, n_nodes, self.bins))
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )
            return np.array([left, left[:, :, -1:] - left])

        grad_sums, hess_sums, counts = map(
            compute_split_sums, (gradients, hessians, None)
        )
        scores = (grad_sums**2 / (hess_sums + self.shrinkage)).sum(axis=0)
        gain = np.where(
            counts.min(axis=0) >= self.least_leaf_rows, scores - scores[:, :, -1:], 0
        )
        gain = gain.reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), self.bins)
        return feature, np.where(gain.max(axis=1) > 0, split_bin, self.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2

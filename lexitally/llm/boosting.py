"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS_PER_STEP = 8_192


@dataclass(frozen=True)
class BoostingOptions:
    """Boosting hyperparameters. ``max_rows`` caps the size of the labelled training sample."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 5
    max_rows: int = 50_000


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of ``n_bins`` quantile bins, at midpoints between observed values."""
    distinct = np.unique(values)
    indices = np.arange(len(distinct) - 1)
    if len(distinct) > n_bins:
        quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        indices = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
    edges = (distinct[indices] + distinct[indices + 1]) / 2
    return np.append(edges, np.full(n_bins - len(edges), np.inf))


def _find_best_splits(
    histograms: np.ndarray, options: BoostingOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and the last bin that goes to its left child.

    A node with no gain sends all rows left. ``histograms[statistic, feature, node, bin]`` holds
    the sum of residuals (negative gradients), the sum of hessians and the row count.
    """

    def node_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + options.l2)

    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    gains = node_score(left) + node_score(total - left) - node_score(total)
    gains[np.minimum(left[2], total[2] - left[2]) < options.min_leaf_rows] = 0
    gains_by_node = gains.transpose(1, 0, 2).reshape(gains.shape[1], -1)
    feature, split_bin = np.divmod(gains_by_node.argmax(axis=1), options.bins)
    return feature, np.where(
        gains_by_node.max(axis=1) > 1e-9, split_bin, options.bins - 1
    )


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order: node n has children 2n + 1 and 2n + 2.

    A row goes right at a node if its value for ``features[tree, node]`` exceeds
    ``thresholds[tree, node]``. Its log-odds are ``bias`` plus the sum of the ``leaves`` it reaches.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        options: BoostingOptions = BoostingOptions(),
    ) -> BoostedTrees:
        """Grow trees level by level to minimise the logistic loss. ``samples`` must be finite.

        With no samples, the model always predicts 0.5. Ties between splits go to the first feature.
        """
        edges = np.array(
            [_compute_bin_edges(values, options.bins) for values in samples.T]
        )
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        n_internal = (1 << options.depth) - 1
        model = cls(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            np.zeros((options.trees, n_internal), np.int64),
            np.zeros((options.trees, n_internal)),
            np.zeros((options.trees, n_internal + 1)),
        )
        log_odds = np.full(len(labels), model.bias)
        for tree in range(options.trees):
            probs = _sigmoid(log_odds)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node = np.zeros(len(labels), np.int64)
            for width in 1 << np.arange(options.depth):
                flat_bins = node * options.bins + binned
                sums = [
                    [
                        np.bincount(column, weights, width * options.bins)
                        for column in flat_bins
                    ]
                    for weights in (residuals, hessians, None)
                ]
                histograms = np.array(sums, np.float64).reshape(
                    3, -1, width, options.bins
                )
                feature, split_bin = _find_best_splits(histograms, options)
                model.features[tree, width - 1 : 2 * width - 1] = feature
                model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                    feature, split_bin
                ]
                node = 2 * node + (
                    binned[feature[node], np.arange(len(node))] > split_bin[node]
                )
            residual_sum, hessian_sum = (
                np.bincount(node, values, n_internal + 1)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = (
                options.learning_rate * residual_sum / (hessian_sum + options.l2)
            )
            log_odds += model.leaves[tree, node]
        return model

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorised over samples and trees."""
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        log_odds = np.empty(len(samples))
        for start in range(0, len(samples), _ROWS_PER_STEP):
            chunk = slice(start, start + _ROWS_PER_STEP)
            node = np.zeros((len(samples[chunk]), len(trees)), np.int64)
            for _ in range(n_internal.bit_length()):
                values = np.take_along_axis(
                    samples[chunk], self.features[trees, node], axis=1
                )
                node = 2 * node + 1 + (values > self.thresholds[trees, node])
            log_odds[chunk] = self.bias + self.leaves[trees, node - n_internal].sum(
                axis=1
            )
        return _sigmoid(log_odds)

"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from hazeline.llm.arrays import logistic


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 128
    l2: float = 1.0
    min_leaf: int = 2
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row, in heap order: node i has children 2i + 1 and 2i + 2.

    Values above a node's threshold go to the right child. A node that does not split has an infinite threshold.
    """

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorised over rows and trees, one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        node = np.zeros((len(x), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(x, self.features[trees, node], 1)
                    > self.thresholds[trees, node]
                )
            )
        return logistic(self.start + self.leaves[trees, node - n_internal].sum(1))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges at midpoints between adjacent values: half at quantiles, half in the widest gaps."""
    distinct, counts = np.unique_counts(values)
    quantiles = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), n_bins // 2)
    )
    gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 2 - 1]
    splits = np.union1d(quantiles[quantiles < len(distinct) - 1], gaps)
    return np.pad(
        (distinct[splits] + distinct[splits + 1]) / 2,
        (0, n_bins - len(splits)),
        constant_values=np.inf,
    )


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    hist_weights: tuple,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-child bin per node in a level; with no gain, all bins go left."""
    indices = node * settings.n_bins + bins
    shape = (n_nodes, settings.n_bins)
    histograms = [
        [np.bincount(row, values, np.prod(shape)).reshape(shape) for row in indices]
        for values in hist_weights
    ]
    left = np.cumsum(histograms, axis=-1)
    total = left[..., -1:]

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    is_valid_split = np.minimum(left[2], total[2] - left[2]) >= settings.min_leaf
    gains = np.where(
        is_valid_split,
        score_leaf(left) + score_leaf(total - left) - score_leaf(total),
        0,
    )
    feature = gains.max(2).argmax(0)
    gains = gains[feature, np.arange(n_nodes)]
    # Empty bins in a node have tied gains; pick the middle one for the widest margin on both sides.
    is_best = gains == gains.max(1, keepdims=True)
    middle_bin = (2 * is_best.cumsum(1) > is_best.sum(1, keepdims=True)).argmax(1)
    return feature, np.where(gains.max(1) > 1e-9, middle_bin, settings.n_bins - 1)


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, settings: BoostingSettings = BoostingSettings()
) -> BoostedTrees:
    """Fit the ensemble by minimising log loss with Newton steps. With no training rows, it always predicts 0.5."""
    edges = np.array([_bin_edges(column, settings.n_bins) for column in x.T])
    bins = np.array(
        [np.searchsorted(row, column) for row, column in zip(edges, x.T)], np.int16
    )
    base_margin = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    margin = np.full(len(y), base_margin)
    rng = np.random.default_rng(settings.seed)
    trees = []
    for _ in range(settings.n_trees):
        p = logistic(margin)
        gradient, hessian = p - y, p * (1 - p)
        sampled_features = rng.permutation(len(bins))[
            : max(1, round(settings.feature_share * len(bins)))
        ]
        node, features, thresholds = np.zeros(len(y), np.int64), [], []
        for level in range(settings.depth):
            best_idx, split_bin = _find_best_splits(
                bins[sampled_features],
                node,
                2**level,
                (gradient, hessian, None),
                settings,
            )
            features += sampled_features[best_idx].tolist()
            thresholds += edges[sampled_features[best_idx], split_bin].tolist()
            node = 2 * node + (
                bins[sampled_features[best_idx][node], np.arange(len(y))]
                > split_bin[node]
            )
        gradient_sum, hessian_sum = (
            np.bincount(node, values, 2**settings.depth)
            for values in (gradient, hessian)
        )
        leaves = -settings.learning_rate * gradient_sum / (hessian_sum + settings.l2)
        margin += leaves[node]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(base_margin, *map(np.array, zip(*trees)))

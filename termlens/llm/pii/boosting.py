"""Gradient-boosted oblivious trees for binary classification on small non-negative integer features.

All nodes at the same depth of an oblivious tree share one split, so the whole ensemble can be evaluated with a few
array operations. Each task can therefore score its candidates locally, without shuffling candidates or texts.
"""

from typing import NamedTuple

import numpy as np

_MAX_FEATURE_VALUE = 31
_L2_REGULARIZATION = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of oblivious trees.

    At depth ``d``, tree ``t`` tests whether feature ``features[t, d]`` exceeds the threshold ``limits[t, d]``.
    The outcomes form the bits of an index into ``leaves``.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row."""
        num_trees, depth = self.features.shape
        leaf_indices = (rows[:, self.features] > self.limits) @ (1 << np.arange(depth))
        return self.leaves[np.arange(num_trees), leaf_indices].sum(axis=1)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit trees that minimise the logistic loss, using Newton steps and histogram-based splits.

    Duplicate rows are first collapsed into weighted samples.
    """
    samples, weights = np.unique(
        np.column_stack([np.minimum(rows, _MAX_FEATURE_VALUE), labels]),
        axis=0,
        return_counts=True,
    )
    rows = samples[:, :-1]
    labels = samples[:, -1]
    margins = np.zeros(len(samples))
    trees = []
    for _ in range(num_trees):
        probabilities = logistic(margins)
        gradients, hessians = weights * (
            labels - probabilities
        ), weights * probabilities * (1 - probabilities)
        leaf_indices, splits = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            feature, threshold = _find_best_split(
                rows, leaf_indices, gradients, hessians
            )
            leaf_indices += (rows[:, feature] > threshold) << level
            splits.append((feature, threshold))
        sums = [
            np.bincount(leaf_indices, values, 1 << depth)
            for values in (gradients, hessians)
        ]
        leaf_values = learning_rate * sums[0] / (sums[1] + _L2_REGULARIZATION)
        margins += leaf_values[leaf_indices]
        trees.append((*zip(*splits), leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_split(
    rows: np.ndarray, nodes: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple:
    shape = (nodes.max() + 1, rows.shape[1], _MAX_FEATURE_VALUE + 1)
    bin_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + rows
    ).ravel()

    def sum_left_right(values: np.ndarray) -> np.ndarray:
        left_sums = (
            np.bincount(bin_indices, np.repeat(values, shape[1]), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
        )
        return np.stack([left_sums, left_sums[..., -1:] - left_sums])[..., :-1]

    gains = (
        sum_left_right(gradients) ** 2 / (sum_left_right(hessians) + _L2_REGULARIZATION)
    ).sum(axis=(0, 1))
    return np.unravel_index(gains.argmax(), gains.shape)


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression from margin to probability by pooling adjacent violators, and return its knots."""
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.column_stack(
        [counts, values * counts, np.bincount(inverse, labels)]
    ):
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, margin_sums, positives = np.array(pools).T
    return margin_sums / counts, positives / counts

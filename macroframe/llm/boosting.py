"""Gradient-boosted trees for binary classification (Friedman 2001), small enough to serialize with a task.

The trees are fitted on a bounded sample and applied during candidate generation, where a Spark ML model would
require materializing every candidate as a row first.
"""

from dataclasses import dataclass

import numpy as np

MAX_SPLIT_THRESHOLDS = 31


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A row goes right when its feature exceeds the split threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.intp)
        row_indices = np.arange(len(rows))
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (rows[row_indices, self.features[node]] > self.cuts[node])
            )
        return self.leaves[node - len(self.features)]


def predict_margins(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Return the uncalibrated log-odds of the positive class."""
    return sum((tree.predict(rows) for tree in trees), np.zeros(len(rows)))


def fit_boosted_trees(
    rows: np.ndarray,
    targets: np.ndarray,
    count: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit ``count`` trees, each taking a Newton step on the logistic loss of the current ensemble."""
    thresholds = np.array([_compute_split_thresholds(column) for column in rows.T])
    bins = np.column_stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, rows.T)
        ]
    )
    trees, margins = [], np.zeros(len(rows))
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                bins,
                thresholds,
                learning_rate * (targets - probs),
                probs * (1 - probs),
                depth,
            )
        )
        margins += trees[-1].predict(rows)
    return trees


def calibrate(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt 1999)."""
    n_pos = targets.sum()
    n_neg = len(targets) - targets.sum()
    smoothed_targets = np.where(targets, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * (probs * (1 - probs))) @ design + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (smoothed_targets - probs))
    return coefficients


def _compute_split_thresholds(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    if len(values) > MAX_SPLIT_THRESHOLDS:
        return np.quantile(
            column,
            np.arange(1, MAX_SPLIT_THRESHOLDS + 1) / (MAX_SPLIT_THRESHOLDS + 1),
            method="lower",
        )
    return np.pad(values, (0, MAX_SPLIT_THRESHOLDS - len(values)), mode="edge")


def _grow_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level using histogram-based splits. Leaf values have an L2 penalty of 1."""
    node = np.zeros(len(bins), np.intp)
    row_indices = np.arange(len(bins))
    features, split_thresholds = [], []
    for level in range(depth):
        shape = 1 << level, bins.shape[1], MAX_SPLIT_THRESHOLDS + 1
        hist_indices = (
            (node[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + bins
        ).ravel()
        cum_resid, cum_hess = (
            np.bincount(hist_indices, np.repeat(values, shape[1]), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gain = cum_resid**2 / (cum_hess + 1) + (
            cum_resid[..., -1:] - cum_resid
        ) ** 2 / (cum_hess[..., -1:] - cum_hess + 1)
        feature, split_bin = np.divmod(
            gain[..., :-1].reshape(shape[0], -1).argmax(axis=1), MAX_SPLIT_THRESHOLDS
        )
        features.append(feature)
        split_thresholds.append(thresholds[feature, split_bin])
        node = 2 * node + (bins[row_indices, feature[node]] > split_bin[node])
    leaves = np.bincount(node, residuals, 1 << depth) / (
        np.bincount(node, hessians, 1 << depth) + 1
    )
    return Tree(np.concatenate(features), np.concatenate(split_thresholds), leaves)

"""Gradient-boosted trees stored as flat NumPy arrays, fitted on a bounded sample and scored on executors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from canvass.schema import DEFAULT_SEED

_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for boosting with logistic loss and second-order split gains."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.3
    l2: float = 1.0
    min_child_weight: float = 1.0
    bins: int = 64
    feature_share: float = 1.0
    """Fraction of features sampled for each tree, using a fixed seed."""


@dataclass(frozen=True)
class TreeEnsemble:
    """Flattened nodes of all trees. A row goes to ``left`` if its feature is <= the threshold, else to ``left + 1``.

    A leaf points to itself and has an infinite threshold, so every traversal takes the same number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    intercept: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1 for each row of a matrix of finite features."""
        result = np.empty(len(rows))
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            batch = rows[start : start + _ROWS_PER_BATCH]
            flat_batch = batch.ravel()
            row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                goes_right = flat_batch.take(
                    row_offsets + self.feature.take(nodes)
                ) > self.threshold.take(nodes)
                nodes = self.left.take(nodes) + goes_right
            result[start : start + len(batch)] = self.intercept + self.value.take(
                nodes
            ).sum(axis=1)
        return result


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
    monotone: Sequence[int] | None = None,
) -> TreeEnsemble:
    """Fit an ensemble to binary labels. With no training rows, every predicted probability is 0.5.

    ``monotone`` sets per-feature monotonic constraints: 1 makes the prediction non-decreasing in that
    feature, and -1 makes it non-increasing.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        rows,
        params,
        np.zeros(rows.shape[1]) if monotone is None else np.asarray(monotone),
    )
    margins = np.full(len(rows), intercept)
    roots = []
    rng = np.random.default_rng(DEFAULT_SEED)
    for _ in range(params.trees):
        probabilities = sigmoid(margins)
        roots.append(len(builder.nodes))
        feature_mask = (
            rng.permutation(rows.shape[1]) < params.feature_share * rows.shape[1]
        )
        margins += builder.grow(
            probabilities - labels, probabilities * (1 - probabilities), feature_mask
        )
    feature, threshold, left, value = map(np.array, zip(*builder.nodes))
    return TreeEnsemble(
        feature,
        threshold.astype(rows.dtype),
        left,
        value,
        np.array(roots),
        params.depth,
        intercept,
    )


class _TreeBuilder:
    """Builds trees sequentially on binned features, appending (feature, threshold, left, value) to ``nodes``."""

    def __init__(self, rows: np.ndarray, params: BoostingParams, monotone: np.ndarray):
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._settings = params
        self._monotone = monotone
        self._cuts = [_compute_bin_edges(column, params.bins) for column in rows.T]
        binned = [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(self._cuts, rows.T)
        ]
        self._cells = np.stack(binned, axis=1) + params.bins * np.arange(rows.shape[1])

    def grow(
        self, gradients: np.ndarray, hessians: np.ndarray, feature_mask: np.ndarray
    ) -> np.ndarray:
        """Add a tree using the features in ``feature_mask`` and return each row's margin update."""
        shape = (len(self._cuts), self._settings.bins)

        def build_histogram(row_idx: np.ndarray) -> np.ndarray:
            bin_idx = self._cells[row_idx].ravel()
            weight_arrays = (
                np.repeat(stats[row_idx], shape[0]) for stats in (gradients, hessians)
            )
            return np.array(
                [
                    np.bincount(bin_idx, weights, shape[0] * shape[1]).reshape(shape)
                    for weights in weight_arrays
                ]
            )

        margin_updates = np.zeros(len(gradients))
        all_row_idx = np.arange(len(gradients))
        stack = [
            (
                len(self.nodes),
                0,
                all_row_idx,
                build_histogram(all_row_idx),
                (-np.inf, np.inf),
            )
        ]
        self.nodes.append(None)
        while stack:
            node, depth, row_idx, hist, bounds = stack.pop()
            split = (
                self._best_split(hist, bounds, feature_mask)
                if depth < self._settings.depth
                else None
            )
            if split is None:
                value = self._settings.learning_rate * float(
                    self._leaf(hist[:, 0].sum(axis=1), bounds)[0]
                )
                self.nodes[node], margin_updates[row_idx] = (
                    0,
                    np.inf,
                    node,
                    value,
                ), value
                continue
            feature, split_bin, child_bounds = split
            goes_left = self._cells[row_idx, feature] <= feature * shape[1] + split_bin
            child_row_idx = [row_idx[goes_left], row_idx[~goes_left]]
            smaller_side = int(len(child_row_idx[1]) < len(child_row_idx[0]))
            smaller_hist = build_histogram(child_row_idx[smaller_side])
            self.nodes[node] = (
                feature,
                self._cuts[feature][split_bin],
                len(self.nodes),
                0.0,
            )
            for side in (0, 1):
                child_hist = (
                    smaller_hist if side == smaller_side else hist - smaller_hist
                )
                stack.append(
                    (
                        len(self.nodes),
                        depth + 1,
                        child_row_idx[side],
                        child_hist,
                        child_bounds[side],
                    )
                )
                self.nodes.append(None)
        return margin_updates

    def _leaf(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        gradient = sums[0]
        hessian = sums[1] + self._settings.l2
        value = np.clip(-gradient / hessian, *bounds)
        return value, -value * (gradient + 0.5 * hessian * value)

    def _best_split(
        self, hist: np.ndarray, bounds: tuple[float, float], feature_mask: np.ndarray
    ) -> tuple | None:
        """Return the best split as (feature, last left bin, child leaf bounds), or None if no split has a gain.

        A split on a constrained feature bounds both subtrees at the midpoint of the two child values,
        so later splits cannot violate monotonicity.
        """
        left = hist.cumsum(axis=2)
        total = left[:, :, -1:]
        right = total - left
        (left_value, left_gain), (right_value, right_gain) = self._leaf(
            left, bounds
        ), self._leaf(right, bounds)
        is_valid = np.minimum(left[1], right[1]) >= max(
            self._settings.min_child_weight, 1e-6
        )
        is_valid &= feature_mask[:, None] & (
            self._monotone[:, None] * (right_value - left_value) >= 0
        )
        gains = np.where(
            is_valid, left_gain + right_gain - self._leaf(total, bounds)[1], 0.0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 1e-9:
            return None
        midpoint = (left_value[best] + right_value[best]) / 2
        increasing_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
        child_bounds = {
            1: increasing_bounds,
            -1: increasing_bounds[::-1],
            0: [bounds, bounds],
        }[self._monotone[best[0]]]
        return int(best[0]), int(best[1]), child_bounds


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return fewer than ``num_bins`` edges: midpoints of adjacent values, chosen at quantiles and the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] + np.diff(distinct) / 2
    if len(midpoints) < num_bins:
        return midpoints
    widest_gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4]
    ranks = np.linspace(0, len(values), num_bins - len(widest_gap_idx) + 1)[1:-1]
    quantile_idx = np.minimum(
        np.searchsorted(counts.cumsum(), ranks), len(midpoints) - 1
    )
    return midpoints[np.union1d(widest_gap_idx, quantile_idx)]

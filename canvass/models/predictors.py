"""The three types of fitted model: linear, tree ensemble and RBF kernel.

``z`` is a matrix of model inputs with one row per term and one column per customer. Sums are
accumulated in a fixed order rather than with matrix products, so a customer's score is bitwise
identical regardless of which other customers are in the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace

import numpy as np

# Takes replacement values for some inputs, keyed by row index in ``z``, and returns the resulting margins.
PerturbationFn = Callable[[Mapping[int, np.ndarray]], np.ndarray]

# Maximum number of tree levels traversed with one bit per node and customer.
MAX_BITPACKED_LEVELS = 8

# Number of doubles processed per step, chosen to fit in a CPU core's cache.
_WORKING_SET_SIZE = 32_768
# In deep trees, customers that have reached a leaf are dropped from the active set at this step interval.
_COMPACTION_INTERVAL = 5


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Apply the logistic function, suppressing overflow warnings."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def compute_path_indices(
    goes_right: np.ndarray, levels: Sequence[np.ndarray], num_samples: int
) -> np.ndarray:
    """Return the index of the node reached per tree and customer after 1 to ``MAX_BITPACKED_LEVELS`` levels.

    ``goes_right`` has one row of packed bits per split condition, and ``levels`` gives the condition for
    each tree and node. Each level lists the left children of the previous level, then the right children.
    """
    reached = np.full((len(levels[0]), 1, goes_right.shape[1]), 255, np.uint8)
    path_indices = np.zeros((len(reached), num_samples), np.uint8)
    for depth, condition_ids in enumerate(levels):
        right = goes_right.take(condition_ids, axis=0)
        right &= reached
        path_indices += np.unpackbits(
            np.bitwise_or.reduce(right, axis=1), axis=1, count=num_samples
        ) * np.uint8(2**depth)
        if depth + 1 < len(levels):
            reached = np.concatenate([reached ^ right, right], axis=1)
    return path_indices


def _sum_parts(initial: float, size: int, parts: Iterable[np.ndarray]) -> np.ndarray:
    total = np.full(size, float(initial))
    for part in parts:
        total += part
    return total


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Linear model: the intercept plus a weighted sum of the inputs."""

    intercept: float
    weights: np.ndarray

    def margin(self, z: np.ndarray) -> np.ndarray:
        return _sum_parts(self.intercept, z.shape[1], self.weights[:, None] * z)

    def variation(self, z: np.ndarray) -> PerturbationFn:
        margin = self.margin(z)
        return lambda overrides: margin + sum(
            self.weights[idx] * (overrides[idx] - z[idx]) for idx in overrides
        )


@dataclass(frozen=True, eq=False)
class KernelModel:
    """RBF model: the intercept plus a weighted sum of exp(-gamma * squared distance) over the rows of ``anchors``."""

    intercept: float
    gamma: float
    weights: np.ndarray
    anchors: np.ndarray

    def margin(self, z: np.ndarray) -> np.ndarray:
        return self.variation(z)({})

    def variation(self, z: np.ndarray) -> PerturbationFn:
        num_samples = z.shape[1]
        chunk_size = max(1, _WORKING_SET_SIZE // max(1, num_samples))
        chunks = [
            slice(start, start + chunk_size)
            for start in range(0, len(self.anchors), chunk_size)
        ]
        exponents = [self._exponents(z, self.anchors[chunk]) for chunk in chunks]

        def perturb(overrides: Mapping[int, np.ndarray]) -> np.ndarray:
            # Each squared difference changes by (new - old) * (new + old - 2 * anchor).
            updates = [
                (idx, -self.gamma * (values - z[idx]), values + z[idx])
                for idx, values in overrides.items()
            ]
            total = np.full(num_samples, float(self.intercept))
            for chunk, exponent in zip(chunks, exponents):
                for idx, scaled_diff, value_sum in updates:
                    delta = value_sum - 2 * self.anchors[chunk, idx, None]
                    delta *= scaled_diff
                    exponent = np.add(delta, exponent, out=delta)
                similarities = np.exp(exponent, out=exponent if updates else None)
                similarities *= self.weights[chunk, None]
                for weighted in similarities:
                    total += weighted
            return total

        return perturb

    def _exponents(self, z: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        squared_distances, diff = np.zeros((2, len(anchors), z.shape[1]))
        for values, coordinates in zip(z, anchors.T):
            np.subtract(values, coordinates[:, None], out=diff)
            squared_distances += np.square(diff, out=diff)
        return -self.gamma * squared_distances


@dataclass(frozen=True, eq=False)
class TreeModel:
    """Tree ensemble: the intercept plus the value of the leaf reached in each tree.

    The arrays have one entry per node. Inputs below the split threshold ``cut`` go to the left child
    and all others go to the right. A leaf has ``feature`` -1 and is its own child.
    """

    intercept: float
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def joined(cls, models: Sequence[TreeModel]) -> TreeModel:
        """Merge the models into one ensemble whose margin is the sum of their margins."""
        offsets = np.cumsum([0, *(len(model.feature) for model in models)]).tolist()
        shifted = (
            (
                model.roots + offset,
                model.feature,
                model.cut,
                model.children + offset,
                model.value,
                model.cover,
            )
            for model, offset in zip(models, offsets)
        )
        return cls(
            sum(model.intercept for model in models),
            *map(np.concatenate, zip(*shifted)),
        )

    @cached_property
    def tree_of_node(self) -> np.ndarray:
        """The tree index of each node. A tree's nodes are contiguous, starting with its root."""
        return (
            np.searchsorted(self.roots, np.arange(len(self.feature)), side="right") - 1
        )

    @cached_property
    def depth(self) -> int:
        num_levels, nodes = 0, self.roots
        while len(nodes := self.children[nodes[self.feature[nodes] >= 0]].ravel()):
            num_levels += 1
        return num_levels

    @cached_property
    def _unfolded(self) -> SimpleNamespace:
        """Shallow trees padded to equal depth: distinct thresholds per feature, node conditions and leaf values."""
        split_nodes = np.flatnonzero(self.feature >= 0)
        cuts = {}
        condition_ids = np.zeros(len(self.feature), np.intp)
        num_conditions = 1
        for feature_idx in np.unique(self.feature[split_nodes]).tolist():
            feature_nodes = split_nodes[self.feature[split_nodes] == feature_idx]
            thresholds, inverse = np.unique(
                self.cut[feature_nodes], return_inverse=True
            )
            cuts[feature_idx] = (
                slice(num_conditions, num_conditions + len(thresholds)),
                thresholds[:, None],
                np.unique(self.tree_of_node[feature_nodes]),
            )
            condition_ids[feature_nodes], num_conditions = (
                num_conditions + inverse,
                num_conditions + len(thresholds),
            )
        levels, nodes = [], self.roots[:, None]
        for _ in range(self.depth):
            levels.append(condition_ids[nodes])
            nodes = np.hstack([self.children[nodes, 0], self.children[nodes, 1]])
        return SimpleNamespace(
            cuts=cuts,
            tests=num_conditions,
            levels=levels,
            leaves=self.value[nodes].astype(float),
        )

    def margin(self, z: np.ndarray) -> np.ndarray:
        return self.variation(z)({})

    def variation(self, z: np.ndarray) -> PerturbationFn:
        """Return a perturbation function that re-evaluates only the trees that split on a changed input."""
        return (
            self._bitwise_variation(z)
            if 0 < self.depth <= MAX_BITPACKED_LEVELS
            else self._stepwise_variation(z)
        )

    def _bitwise_variation(self, z: np.ndarray) -> PerturbationFn:
        """Build a bit-packed perturbation function that evaluates each distinct split once for all trees."""
        padded, num_samples = self._unfolded, z.shape[1]
        chunk_size = max(
            1,
            32
            * _WORKING_SET_SIZE
            // (max(1, num_samples) * max(8, 2**self.depth // 8)),
        )

        def evaluate_splits(
            goes_right: np.ndarray, inputs: Mapping[int, np.ndarray]
        ) -> np.ndarray:
            for feature_idx in inputs.keys() & padded.cuts.keys():
                condition_slice, thresholds, _ = padded.cuts[feature_idx]
                goes_right[condition_slice] = np.packbits(
                    inputs[feature_idx] >= thresholds, axis=1
                )
            return goes_right

        def iter_leaf_values(
            goes_right: np.ndarray, trees: np.ndarray
        ) -> Iterator[np.ndarray]:
            for chunk in np.split(trees, range(chunk_size, len(trees), chunk_size)):
                paths = compute_path_indices(
                    goes_right, [level[chunk] for level in padded.levels], num_samples
                )
                yield from map(np.ndarray.take, padded.leaves[chunk], paths)

        base_splits = evaluate_splits(
            np.zeros((padded.tests, (num_samples + 7) // 8), np.uint8),
            dict(enumerate(z)),
        )
        base_leaves = list(iter_leaf_values(base_splits, np.arange(len(self.roots))))
        margin = _sum_parts(self.intercept, num_samples, base_leaves)

        def perturb(overrides: Mapping[int, np.ndarray]) -> np.ndarray:
            if not (
                affected := [
                    padded.cuts[idx][-1] for idx in overrides if idx in padded.cuts
                ]
            ):
                return margin.copy()
            trees = np.unique(np.concatenate(affected))
            new_leaves = iter_leaf_values(
                evaluate_splits(base_splits.copy(), overrides), trees
            )
            return margin + _sum_parts(
                0,
                num_samples,
                (
                    values - base_leaves[tree]
                    for tree, values in zip(trees.tolist(), new_leaves)
                ),
            )

        return perturb

    def _stepwise_variation(self, z: np.ndarray) -> PerturbationFn:
        base_leaves = self._leaf_values(z, self.roots)
        margin = _sum_parts(self.intercept, z.shape[1], base_leaves)

        def perturb(overrides: Mapping[int, np.ndarray]) -> np.ndarray:
            if not overrides:
                return margin.copy()
            perturbed = np.array(
                [overrides.get(idx, values) for idx, values in enumerate(z)]
            )
            trees = np.unique(self.tree_of_node[np.isin(self.feature, list(overrides))])
            return margin + _sum_parts(
                0,
                z.shape[1],
                self._leaf_values(perturbed, self.roots[trees]) - base_leaves[trees],
            )

        return perturb

    def _leaf_values(self, z: np.ndarray, roots: np.ndarray) -> np.ndarray:
        num_samples = np.intp(z.shape[1])
        inputs = z.ravel()
        values = np.empty(len(roots) * num_samples)
        for start in range(0, len(values), _WORKING_SET_SIZE):
            flat_idx = np.arange(start, min(start + _WORKING_SET_SIZE, len(values)))
            tree = flat_idx // num_samples
            node = roots.take(tree).astype(np.intp)
            customer = flat_idx - tree * num_samples
            while len(node):
                for _ in range(_COMPACTION_INTERVAL):
                    goes_right = inputs.take(
                        self.feature.take(node) * num_samples + customer
                    ) >= self.cut.take(node)
                    node = self.children.take(2 * node + goes_right).astype(np.intp)
                values[flat_idx] = self.value.take(node)
                active = np.flatnonzero(self.feature.take(node) >= 0)
                node = node.take(active)
                customer = customer.take(active)
                flat_idx = flat_idx.take(active)
        return values.reshape(len(roots), num_samples)


Predictor = LinearModel | KernelModel | TreeModel

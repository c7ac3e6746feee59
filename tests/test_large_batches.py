"""Correctness and memory usage tests for vectorised batch operations."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from canvass.models.predictors import KernelModel, TreeModel
from canvass.models.training import TrainingSets
from canvass.operators import blocks


def normal(*shape):
    return np.random.default_rng(shape).normal(size=shape)


def measure_peak_memory(func):
    """Call ``func`` and return its result and peak traced memory in MB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def make_full_tree(depth):
    rng = np.random.default_rng(depth)
    node_ids = np.arange(2 ** (depth + 1) - 1)
    is_split = node_ids < 2**depth - 1
    cover = 1 + rng.random(len(node_ids))
    children = np.where(
        is_split[:, None], 2 * node_ids[:, None] + [1, 2], node_ids[:, None]
    )
    for parent in node_ids[is_split][::-1]:
        cover[parent] = cover[children[parent]].sum()
    feature, (threshold, value) = np.where(
        is_split, rng.integers(5, size=len(node_ids)), -1
    ), normal(2, len(node_ids))
    return TreeModel(
        0.0, node_ids[:1], feature, threshold.round(1), children, value, cover
    )


def test_rebatch_preserves_all_records_in_order():
    records = pa.record_batch({"n": np.arange(23)})
    batches = list(blocks.rebatch([records[:3], records[:0], records[3:]], 10))
    assert [batch["n"].to_pylist() for batch in batches] == [
        [*range(10)],
        [*range(10, 20)],
        [20, 21, 22],
    ]


def test_shallow_tree_margin_and_variation_skip_traversal(monkeypatch):
    model = TreeModel.joined([make_full_tree(depth) for depth in (0, 3, 8)])
    z = normal(5, 1001).round(1)
    expected = model._leaf_values(z, model.roots).sum(axis=0)
    expected_perturbed = model._leaf_values(np.vstack([z[1], z[1:]]), model.roots).sum(
        axis=0
    )
    monkeypatch.delattr(TreeModel, "_leaf_values")
    np.testing.assert_array_equal(model.margin(z), expected)
    np.testing.assert_allclose(
        model.variation(z)({0: z[1]}), expected_perturbed, atol=1e-12
    )


def test_tree_traversal_stops_early_for_rows_in_shallow_leaves():
    class ReadCountingArray(np.ndarray):
        def take(self, indices):
            read_counts.append(indices.size)
            return np.asarray(self).take(indices)

    node_ids, read_counts = np.arange(81), []
    is_split = (node_ids % 2 == 0) & (node_ids < 80)
    children = np.where(
        is_split[:, None], node_ids[:, None] + [1, 2], node_ids[:, None]
    )
    skewed_tree = TreeModel(
        0.0,
        node_ids[:1],
        np.where(is_split, 0, -1),
        node_ids / 2 + 0.5,
        children,
        node_ids // 2,
        np.ones(81),
    )
    z = np.append(np.zeros(20_000), np.arange(41))[None]
    np.testing.assert_array_equal(
        TreeModel.joined([skewed_tree, skewed_tree]).margin(z.view(ReadCountingArray)),
        2 * z[0],
    )
    assert sum(read_counts) < 2 * 6 * z.size


def test_overlapping_training_sets_share_cached_rows(spark):
    rows = pd.DataFrame({"row_id": range(90), "x": normal(90)})
    rows = rows.assign(scope=0, fold=1 + rows.index % 3, response=rows.index % 2)
    training_sets = TrainingSets.learn(spark.createDataFrame(rows), ["x"], [0, 1, 2])
    shared_blocks, split_by_set = training_sets.shared_blocks(
        training_sets.preprocessing
    )
    with shared_blocks:
        assert shared_blocks.total(lambda block: [("rows", len(block.y))]) == {
            "rows": 90
        }
        sum_squares = shared_blocks.total(
            lambda block: [
                (subset.key, np.square(subset.z).sum())
                for subset in split_by_set(block)
            ]
        )
    assert sum_squares == pytest.approx({(0, 0): 90, (0, 1): 60, (0, 2): 60})


def test_kernel_model_variation_uses_bounded_memory():
    model = KernelModel(0.5, 0.1, normal(160), normal(160, 4))
    z = normal(4, 2048)
    score_perturbed = model.variation(z)
    margins, peak_mb = measure_peak_memory(lambda: score_perturbed({0: z[2], 1: z[3]}))
    np.testing.assert_allclose(margins, model.margin(z[[2, 3, 2, 3]]), atol=1e-12)
    np.testing.assert_array_equal(score_perturbed({0: z[0]}), model.margin(z))
    assert peak_mb < 2

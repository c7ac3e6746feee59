import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from canvass.functions.features import MODEL_FEATURES
from canvass.models.bundle import bundles_to_dataframe, load_bundles
from canvass.models.preprocessing import (
    MAX_TREE_BINS,
    f_survival_function,
    fit_preprocessing,
)
from canvass.models.training import TrainingSets
from canvass.operators import blocks
from canvass.plans.inputs import read_hash_fold_rows
from tests import builders, naive
from tests.naive import to_sorted_pandas

TRAINING_SET_KEY = (0, 1)


@pytest.fixture(scope="module")
def rows(spark, built_dir):
    return to_sorted_pandas(read_hash_fold_rows(spark, built_dir), "row_id")


def reference_model_inputs(rows, fold=1):
    train_mask = rows["fold"] != fold
    z = naive.standardise_features(rows[list(MODEL_FEATURES)], train_mask)
    return (
        z[naive.select_best_features(z[train_mask], rows["response"][train_mask])],
        train_mask,
    )


@pytest.fixture(scope="module")
def ring(spark):
    """Build a dataset with responders inside a circle, so the classes are not linearly separable.

    The dataset is large enough to span multiple Spark tasks.
    """
    rng = np.random.default_rng(6)
    points = pd.DataFrame(
        rng.normal(size=(9000, 3)), columns=["x", "y", "noise"]
    ).assign(constant=1.0)
    points["response"] = (
        points["x"] ** 2 + points["y"] ** 2 + rng.normal(0, 0.3, 9000) < 0.8
    ).astype(int)
    points = points.assign(scope=0, fold=1 + points.index % 3, row_id=points.index)
    return points, TrainingSets.learn(
        spark.createDataFrame(points), ["noise", "constant", "x", "y"], [1], 32
    )


def build_training_inputs(ring, bundle):
    """Return the row IDs, labels, model inputs and candidate splits for the ``ring`` training rows."""
    points, training_sets = ring
    train_rows = points[points["fold"] != 1]
    z = np.array(
        [term.apply(train_rows[term.feature].to_numpy()) for term in bundle.terms]
    )
    splits = [
        (i, threshold)
        for i, name in enumerate(bundle.features)
        for threshold in training_sets[TRAINING_SET_KEY].features[name].cuts
    ]
    return train_rows["row_id"].to_numpy(), train_rows["response"].to_numpy(), z, splits


def test_preprocessing_handles_constant_empty_and_separating_features(spark):
    features = {
        "constant": "0.1D",
        "empty": "double(NULL)",
        "separating": "id % 2 / 10",
        "large": "1e12 + id",
    }
    columns = (f"{expr} AS {name}" for name, expr in features.items())
    df = spark.range(30).selectExpr(
        "0 AS scope", "2 AS fold", "id % 2 AS response", *columns
    )
    fitted = fit_preprocessing(df, list(features), [1, 2])
    assert list(fitted) == [TRAINING_SET_KEY]
    constant, empty, separating, large = fitted[TRAINING_SET_KEY].report(percentile=50)
    assert (
        constant["spread"],
        constant["anova_f"],
        empty["fill"],
        empty["selected"],
    ) == (0, None, 0, False)
    assert (separating["anova_f"], separating["p_value"], separating["selected"]) == (
        math.inf,
        0,
        True,
    )
    assert large["spread"] == pytest.approx(np.arange(30).std(), rel=1e-12)


@pytest.mark.parametrize("f", [0, 1e-6, 0.5, 3.84, 30, 1e4])
def test_p_values_match_closed_forms(f):
    assert f_survival_function(f, 1) == pytest.approx(
        1 - 2 * math.atan(math.sqrt(f)) / math.pi, abs=1e-12
    )
    assert f_survival_function(f, 2) == pytest.approx(
        1 - math.sqrt(f / (f + 2)), abs=1e-12
    )
    assert f_survival_function(f, 10**12) == pytest.approx(
        math.erfc(math.sqrt(f / 2)), abs=1e-10
    )


def test_bundles_round_trip_and_scores_are_independent_of_batch_size(spark):
    bundle_records = sorted(
        builders.bundles(), key=lambda bundle: bundle["bundle_name"]
    )
    loaded = load_bundles(
        spark.createDataFrame(
            builders.make_arrow_table("saved_bundles", bundle_records)
        )
    )
    z = np.random.default_rng(0).normal(size=(5, 37))
    for original, bundle in zip(
        bundle_records, load_bundles(bundles_to_dataframe(spark, loaded))
    ):
        np.testing.assert_allclose(
            bundle.score(z), naive.scores(original, z.T), rtol=1e-12
        )
        assert bundle.score(z).tolist() == [
            bundle.score(z[:, [i]])[0] for i in range(37)
        ]


def test_load_bundles_rejects_tree_referencing_missing_node(spark):
    bundle_records = builders.bundles()
    bundle_records[1]["nodes"] = [
        node for node in bundle_records[1]["nodes"] if node["node"] != 4
    ]
    with pytest.raises(ValueError, match="names a node or a term"):
        load_bundles(
            spark.createDataFrame(
                builders.make_arrow_table("saved_bundles", bundle_records)
            )
        )


def test_preprocessing_rejects_bin_count_above_single_byte_limit(ring):
    with pytest.raises(ValueError, match="bins"):
        fit_preprocessing(ring[1].rows, ["x"], [1], MAX_TREE_BINS + 1)

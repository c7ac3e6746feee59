"""Naive reference implementations of the library's computations, and helpers to compare results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from canvass.plans.sql import build_standalone_sql


def run_sql_statement(data_dir, name):
    """Run the named library SQL statement in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(build_standalone_sql(name)).to_arrow_table()


def to_sorted_pandas(df, *sort_cols):
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match in columns, types, null counts and rows, ignoring row order and rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    sort_cols = sorted(
        actual.column_names, key=lambda name: actual.schema.field(name).type == "double"
    )
    left, right = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in sort_cols:
        if left[name].type == "double":
            np.testing.assert_allclose(
                left[name], right[name], rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            assert left[name].to_pylist() == right[name].to_pylist(), name


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def average_precision(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    predicted_positive = scores >= scores[labels == 1, None]
    return (predicted_positive @ labels / predicted_positive.sum(axis=1)).mean()


def policy(labels, scores, groups, min_selection_ratio=0.8):
    """Return the global threshold, selected alpha and per-group thresholds found by exhaustive search."""
    labels, scores, groups = np.asarray(labels), np.asarray(scores), np.asarray(groups)
    _, global_threshold = max(
        (2 * labels[scores >= t].sum() / (labels.sum() + (scores >= t).sum()), t)
        for t in scores
    )
    group_thresholds = {
        name: np.quantile(
            scores[groups == name], 1 - (scores >= global_threshold).mean()
        )
        for name in set(groups)
    }
    for step in range(21):
        blended = {
            name: (1 - step / 20) * global_threshold
            + step / 20 * group_thresholds[name]
            for name in group_thresholds
        }
        rates = [
            (scores[groups == name] >= blended[name] - 1e-12).mean()
            for name in group_thresholds
        ]
        if len(rates) > 1 and min(rates) / max(rates) + 1e-12 >= min_selection_ratio:
            return global_threshold, step / 20, blended
    return global_threshold, 0.0, dict.fromkeys(group_thresholds, global_threshold)


def logistic(z, labels, cost):
    """Fit a class-balanced, L2-regularised logistic regression and return its coefficients and intercept."""
    x = np.column_stack([z, np.ones(len(z))])
    labels = np.asarray(labels)
    weights = cost * len(labels) / (2 * np.bincount(labels)[labels])
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    coefs = np.zeros(x.shape[1])
    for _ in range(60):
        probs = 1 / (1 + np.exp(-x @ coefs))
        hessian = x.T @ (x * (weights * probs * (1 - probs))[:, None]) + ridge
        coefs -= 0.7 * np.linalg.solve(
            hessian, x.T @ (weights * (probs - labels)) + ridge @ coefs
        )
    return coefs


def standardise_features(features, train_mask):
    """Impute, cap and scale all rows using statistics from the ``train_mask`` rows; drop constant features."""
    imputed = features.fillna(features[train_mask].median().fillna(0))
    for name in (
        "income",
        "spend_per_recorded_purchase",
        "deal_share_proxy",
        "spend_to_income_proxy",
    ):
        imputed[name] = imputed[name].clip(
            upper=imputed.loc[train_mask, name].quantile(0.99)
        )
    imputed = imputed.loc[:, imputed[train_mask].nunique() > 1]
    return (imputed - imputed[train_mask].mean()) / imputed[train_mask].std(ddof=0)


def select_best_features(z, labels):
    """Select the top 80% of standardised features by absolute correlation (the ANOVA ranking for two classes)."""
    abs_corr = (
        z.corrwith(labels).abs().round(11).sort_values(ascending=False, kind="stable")
    )
    return [name for name in z if name in abs_corr.index[: len(abs_corr) * 4 // 5]]


def build_bundle_inputs(bundle, features):
    """Build the model input matrix, one row per customer, from a stored bundle's terms."""
    columns = [
        (
            features[term["feature"]].fillna(term["fill"]).clip(upper=term["cap"])
            - term["mean"]
        )
        / term["spread"]
        for term in bundle["terms"]
    ]
    return np.column_stack(columns)


def margin(bundle, z, known_features=None):
    """Compute a bundle's margin for one customer; splits outside ``known_features`` use a cover-weighted average."""
    feature_names = [term["feature"] for term in bundle["terms"]]
    nodes = {(node["tree"], node["node"]): node for node in bundle["nodes"]}

    def evaluate_node(node):
        if node["feature"] is None:
            return node["leaf"]
        left, right = (
            nodes[node["tree"], node[side]] for side in ("left_node", "right_node")
        )
        feature_idx = feature_names.index(node["feature"])
        if known_features is None or feature_idx in known_features:
            return evaluate_node(left if z[feature_idx] < node["cut"] else right)
        return (
            left["cover"] * evaluate_node(left) + right["cover"] * evaluate_node(right)
        ) / node["cover"]

    if nodes:
        return bundle["intercept"] + sum(
            evaluate_node(node) for node in nodes.values() if node["node"] == 0
        )
    if bundle["anchors"]:
        kernel_terms = (
            a["weight"] * math.exp(-bundle["gamma"] * math.dist(z, a["coords"]) ** 2)
            for a in bundle["anchors"]
        )
        return bundle["intercept"] + sum(kernel_terms)
    return bundle["intercept"] + sum(
        term["weight"] * value for term, value in zip(bundle["terms"], z)
    )


def scores(bundle, inputs):
    return np.array([1 / (1 + math.exp(-margin(bundle, z))) for z in inputs])


def shapley_values(value_fn, n_players):
    """Compute exact Shapley values by summing marginal contributions over all coalitions, weighted by size."""
    coalitions = [
        frozenset(p for p in range(n_players) if bits >> p & 1)
        for bits in range(2**n_players)
    ]
    values = {coalition: value_fn(coalition) for coalition in coalitions}
    return [
        sum(
            (values[coalition | {player}] - values[coalition])
            / (n_players * math.comb(n_players - 1, len(coalition)))
            for coalition in coalitions
            if player not in coalition
        )
        for player in range(n_players)
    ]


def assign_nearest_centre(points, centres):
    return np.square(points[:, None] - centres).sum(axis=2).argmin(axis=1)


def run_lloyd(points, centres, n_iterations):
    for _ in range(n_iterations):
        labels = assign_nearest_centre(points, centres)
        centres = np.array(
            [
                points[labels == n].mean(axis=0) if n in labels else c
                for n, c in enumerate(centres)
            ]
        )
    return centres


def within_cluster_sum_of_squares(points, labels):
    return sum(
        np.square(cluster - cluster.mean()).to_numpy().sum()
        for _, cluster in pd.DataFrame(points).groupby(labels)
    )


def find_lowest_inertia(points, k):
    rng = np.random.default_rng(0)
    candidate_centres = (
        run_lloyd(points, rng.choice(points, k, replace=False), 40) for _ in range(20)
    )
    return min(
        within_cluster_sum_of_squares(points, assign_nearest_centre(points, centres))
        for centres in candidate_centres
    )


def silhouette(points, labels):
    distances = np.sqrt(np.square(points[:, None] - points).sum(axis=2))
    coefficients = []
    for label, row in zip(labels, distances):
        n_other_members = (labels == label).sum() - 1
        intra_dist = row[labels == label].sum() / max(n_other_members, 1)
        inter_dist = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        coefficients.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_other_members
            else 0
        )
    return np.mean(coefficients)


def adjusted_rand(labels_a, labels_b):
    pair_indices = np.triu_indices(len(labels_a), 1)
    same_in_a = (labels_a[:, None] == labels_a)[pair_indices]
    same_in_b = (labels_b[:, None] == labels_b)[pair_indices]
    expected_index = same_in_a.mean() * same_in_b.mean()
    return ((same_in_a & same_in_b).mean() - expected_index) / (
        (same_in_a.mean() + same_in_b.mean()) / 2 - expected_index
    )

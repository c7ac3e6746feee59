"""Tests for calibration, revalidation and lineage of saved models."""

import hashlib
from datetime import date

import numpy as np
import pandas as pd
import pytest
from canvass.models.bundle import load_bundles
from canvass.operators.cleaning import clean_customers
from canvass.operators.features import model_features
from canvass.plans import upkeep
from canvass.plans.policies import calibrated_probabilities
from canvass.sources.releases import JobOutput
from tests import builders, naive
from tests.naive import to_sorted_pandas


def compute_reference_scores(spark, customers):
    """Return eligible customers with ``score``, ``group_name`` and the stored ``threshold``, keyed by bundle name."""
    cleaned_df = clean_customers(builders.snapshot(spark, customers))
    rows = to_sorted_pandas(
        model_features(cleaned_df, ["customer_id", "response"]), "customer_id"
    )
    children = rows["children_at_home"]
    group_masks = {
        "Children at home": children > 0,
        "No children at home": children <= 0,
    }
    rows["group_name"] = np.select(
        list(group_masks.values()), list(group_masks), "Unknown"
    )
    rows["threshold"] = rows["group_name"].map(
        {"Children at home": 0.4, "No children at home": 0.5}
    )
    return {
        bundle["bundle_name"]: rows.assign(
            score=naive.scores(bundle, naive.build_bundle_inputs(bundle, rows)).round(9)
        )
        for bundle in builders.bundles()
    }


def test_isotonic_calibration_matches_max_min_formula(spark, tmp_path, like_a_cluster):
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(
        {"customer_id": range(600), "fold": rng.integers(1, 3, 600), "model_name": "m"}
    )
    rows["split_role"] = rng.choice(["policy_validation", "outer_test"], 600)
    rows["score"] = rng.random(600).round(2)
    rows["response"] = 1 * (rng.random(600) < rows["score"])
    rows.loc[600], rows.loc[601] = (600, 3, "m", "outer_test", 0.5, 1), (
        601,
        1,
        "m",
        "outer_test",
        1.5,
        1,
    )
    data_dir = builders.write_tables(tmp_path, fold_scores=rows.to_dict("records") * 2)
    result = to_sorted_pandas(calibrated_probabilities(spark, data_dir))

    assert len(result) == (rows["split_role"] == "outer_test").sum() - 1
    assert result["probability"].isna().equals(result["fold"] == 3)
    for fold, validation_rows in rows[
        rows["split_role"] == "policy_validation"
    ].groupby("fold"):
        score_counts = validation_rows.groupby("score")["response"].agg(["sum", "size"])
        cum_positives, cum_rows = (
            np.append(0, score_counts[name].cumsum()) for name in score_counts
        )
        fitted = [
            max(
                (
                    (cum_positives[i + 1 :] - cum_positives[start])
                    / (cum_rows[i + 1 :] - cum_rows[start])
                ).min()
                for start in range(i + 1)
            )
            for i in range(len(score_counts))
        ]
        fold_rows = result[result["fold"] == fold]
        np.testing.assert_allclose(
            fold_rows["probability"],
            np.interp(fold_rows["score"], score_counts.index, fitted),
        )


def test_refreshed_policies_match_reference(spark, built_dir, tmp_path):
    result = upkeep.bundle_policy_refresh(spark, built_dir, str(tmp_path)).collect()
    saved_bundles = {
        bundle.name: bundle
        for bundle in load_bundles(
            JobOutput(spark, str(tmp_path)).current().table("bundle")
        )
    }
    assert len(result) == 9
    for name, rows in compute_reference_scores(
        spark, builders.make_population(700) + builders.make_edge_case_customers()
    ).items():
        global_threshold, alpha, thresholds = naive.policy(
            rows["response"], rows["score"], rows["group_name"]
        )
        assert saved_bundles[name].thresholds == pytest.approx(thresholds)
        for row in (row for row in result if row.bundle_name == name):
            group = rows[rows["group_name"] == row.group_name]
            new_pred = group["score"] >= thresholds[row.group_name] - 1e-12
            old_pred = group["score"] >= group["threshold"]
            changes = (
                (
                    old_pred.sum(),
                    (new_pred & ~old_pred).sum(),
                    (old_pred & ~new_pred).sum(),
                )
                if row.group_name != "Unknown"
                else [None] * 3
            )
            assert row[3:6] == pytest.approx(
                (alpha, global_threshold, thresholds[row.group_name])
            )
            assert row[7:] == (len(group), new_pred.sum(), *changes)


def test_new_cohort_contains_only_unseen_labelled_customers(spark, tmp_path):
    customers = [*builders.make_population(200), builders.customer(300, kidhome=None)]
    existing, cohort = customers[:80], customers[80:]
    excluded = [
        existing[0] | {"recency": 1},
        existing[1] | {"customer_id": 301},
        builders.customer(302, response=None),
    ]
    excluded += [builders.customer(303, income=0.0), cohort[0] | {"recency": 999}]
    rows_by_file = {"a.csv": excluded, "b.csv": cohort}
    files = {
        name: [builders.HEADER, *map(builders.line, rows)]
        for name, rows in rows_by_file.items()
    }
    tables = {"campaign_customers": existing, "saved_bundles": builders.bundles()}
    data_dir = builders.write_tables(
        tmp_path, **tables, snapshot_lines=builders.to_numbered_lines(files)
    )
    output = JobOutput(spark, str(tmp_path / "out"))
    reference_scores = compute_reference_scores(spark, cohort)

    for row in upkeep.new_cohort_validation(spark, data_dir, output.path).collect():
        rows = reference_scores.pop(row.bundle_name)
        labels = rows["response"]
        decided_rows = rows.dropna(subset="threshold")
        lift = rows.nlargest(25, "score")["response"].mean() / labels.mean()
        ranking_metrics = naive.roc_auc(labels, rows["score"]), naive.average_precision(
            labels, rows["score"]
        )
        contact, responded = (
            decided_rows["score"] >= decided_rows["threshold"],
            decided_rows["response"] == 1,
        )
        confusion_counts = [
            ((contact == pred) & (responded == label)).sum()
            for pred, label in ((1, 1), (1, 0), (0, 0), (0, 1))
        ]
        rates = contact.groupby(decided_rows["group_name"]).mean()
        profit = 8 * confusion_counts[0] - 3 * confusion_counts[1]
        assert row[1:-1] == pytest.approx(
            (
                121,
                1,
                *ranking_metrics,
                lift,
                *confusion_counts,
                profit,
                rates.min() / rates.max(),
            )
        )
        assert row.gates_met == (ranking_metrics[0] >= 0.8 and lift >= 2 and profit > 0)
    assert not reference_scores
    reasons = ["known_id", "known_profile", "no_label", "income_ineligible"]
    assert dict(output.current().table("left_out").collect()) == dict.fromkeys(
        reasons, 1
    )

    builders.write_tables(
        tmp_path,
        snapshot_lines=builders.to_numbered_lines({"a.csv": [builders.HEADER]}),
    )
    empty_cohort_metrics = [
        row[1:] for row in upkeep.new_cohort_validation(spark, data_dir).collect()
    ]
    assert (
        empty_cohort_metrics
        == [(0, 0, None, None, None, 0, 0, 0, 0, 0, None, False)] * 3
    )

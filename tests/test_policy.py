import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from canvass.operators.policy import fit_policies, require_known_groups
from canvass.plans.policies import (
    contact_policy_fit,
    frozen_policy_decisions,
    policy_comparison,
)
from canvass.sources.releases import JobOutput
from tests import naive
from tests.naive import to_sorted_pandas


def scored(spark, responses, scores, groups, key="only"):
    columns = {
        "key": key,
        "response": responses,
        "score": scores,
        "group_name": list(map(str, groups)),
    }
    return spark.createDataFrame(pd.DataFrame(columns))


def read_json_lines(release, name):
    part_files = Path(release.child(f"{name}.jsonl")).glob("part-*")
    return [
        json.loads(line, parse_constant=pytest.fail)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def test_fitted_policies_match_brute_force_search(spark, like_a_cluster):
    rng = np.random.default_rng(4)
    keys = rng.integers(8, size=900)
    groups = rng.choice(list("AAABBC"), 900)
    scores = (rng.random(900) * np.where(groups == "A", 1, 0.7)).round(2)
    responses = (rng.random(900) < scores**2).astype(int)
    fitted = to_sorted_pandas(
        fit_policies(scored(spark, responses, scores, groups, keys), ["key"]).thresholds
    )
    assert fitted["alpha"].nunique() > 2
    for key, policy_rows in fitted.groupby("key"):
        global_threshold, alpha, thresholds = naive.policy(
            responses[keys == key], scores[keys == key], groups[keys == key]
        )
        assert set(zip(policy_rows["global_threshold"], policy_rows["alpha"])) == {
            (global_threshold, alpha)
        }
        assert dict(
            zip(policy_rows["group_name"], policy_rows["threshold"])
        ) == pytest.approx(thresholds)


def test_policy_selects_no_contacts_without_responders(spark):
    scored_df = scored(spark, [0, 0, 0, 0], [0.1, 1.0, 0.3, 0.7], "AABB")
    policies = fit_policies(scored_df, ["key"])
    record = policies.records().first()
    assert (record.status, record.alpha) == ("target_not_achieved_global_fallback", 0)
    assert {
        (row.policy_pred, row.global_pred)
        for row in policies.apply(scored_df).collect()
    } == {(0, 0)}


def test_unseen_group_gets_null_decision_and_fails_validation(spark):
    policies = fit_policies(scored(spark, [0, 1], [0.25, 0.75], "AA"), ["key"])
    assert policies.records().first().status == "insufficient_groups"
    decisions_df = policies.apply(scored(spark, [1, 1], [0.8, 0.8], ["A", "Newcomers"]))
    assert {
        row.group_name: (row.policy_pred, row.global_pred)
        for row in decisions_df.collect()
    } == {
        "A": (1, 1),
        "Newcomers": (None, 1),
    }
    with pytest.raises(ValueError, match="Newcomers"):
        require_known_groups(decisions_df)


@pytest.mark.parametrize("floor", [0, -0.5, 1.01, float("nan")])
def test_rejects_invalid_parity_floor(spark, floor):
    with pytest.raises(ValueError, match="parity floor"):
        fit_policies(scored(spark, [1], [0.5], "A"), ["key"], floor)


def test_policies_are_saved_as_strict_json_with_search_grids(
    spark, dirty_dir, tmp_path
):
    thresholds = contact_policy_fit(spark, dirty_dir, str(tmp_path)).collect()
    release = JobOutput(spark, str(tmp_path)).current()
    saved_policies = {
        (record["fold"], record["model_name"]): record
        for record in read_json_lines(release, "policies")
    }
    for row in thresholds:
        record = saved_policies[row.fold, row.model_name]
        assert (record["group_thresholds"][row.group_name], record["status"]) == (
            row.threshold,
            row.status,
        )
        assert [step["step"] for step in record["grid"]] == list(range(21))
    assert "bad_score" in {row.reason for row in release.table("quarantine").collect()}


def test_undefined_metrics_are_null_in_json_report(spark, dirty_dir, tmp_path):
    policy_comparison(spark, dirty_dir, str(tmp_path))
    report = read_json_lines(
        JobOutput(spark, str(tmp_path)).current(), "policy_comparison"
    )
    assert {
        record["precision"] for record in report if record["policy"] == "nobody"
    } == {None}


def test_null_decisions_are_routed_to_review_or_raise_in_strict_mode(
    spark, dirty_dir, tmp_path
):
    output = JobOutput(spark, str(tmp_path))
    with pytest.raises(ValueError, match="No children at home"):
        frozen_policy_decisions(spark, dirty_dir, output.path, strict=True)
    assert output.latest() is None
    undecided_count = (
        frozen_policy_decisions(spark, dirty_dir, output.path)
        .where("policy_pred IS NULL")
        .count()
    )
    assert output.current().table("awaiting_review").count() == undecided_count > 0

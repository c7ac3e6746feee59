"""Test reports on small datasets against hand-computed expected values."""

import math

import pytest
from pyspark.sql.functions import lit

from canvass.operators import drift, score_logs
from canvass.operators.policy import fit_policies
from canvass.operators.ranking import compute_calibration
from canvass.operators.running import with_running_totals


def table(df, *columns):
    return [
        pytest.approx(tuple(row))
        for row in df.select(*columns).sort(*columns).collect()
    ]


def test_distribution_drift_reports_ks_distance(spark):
    baseline_df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")
    current_df = spark.createDataFrame(
        [(1, 4), (1, 6), (1, None), (2, 1), (2, 3)], "month int, x int"
    )
    report_df = drift.compute_distribution_drift(
        baseline_df, current_df, "month", ["x"]
    )
    columns = (
        "month",
        "baseline_mean",
        "current_mean",
        "current_missing_share",
        "ks_distance",
    )
    assert table(report_df, *columns) == [
        (1, 2.5, 5, 1 / 3, 0.75),
        (2, 2.5, 2, 0, 0.25),
    ]


def test_contact_rate_drift_is_computed_per_group(spark):
    def make_decisions_df(*rows):
        df = spark.createDataFrame(list(rows), "group_name string, contact int")
        return df.selectExpr("*", "'m' AS bundle_name", "1 AS month", "0.5D AS score")

    baseline_df = make_decisions_df(("A", 1), ("A", 0), ("A", 0), ("A", 0), ("B", 0))
    report_df = drift.compute_contact_rate_drift(
        baseline_df, make_decisions_df(("A", 1), ("A", 0), ("B", 1), ("C", 1)), "month"
    )
    columns = "group_name", "contact_rate", "baseline_contact_rate", "rate_ratio"
    assert table(report_df, *columns) == [
        ("A", 0.5, 0.25, 2),
        ("B", 1, 0, None),
        ("C", 1, None, None),
    ]


def test_calibration_weights_bins_by_row_count(spark):
    df = spark.createDataFrame(
        [(0.1, 0), (0.2, 0), (0.3, 1), (1.0, 1)], "score double, response int"
    )
    report_df = compute_calibration(df.withColumn("k", lit(1)), ["k"], bins=2)
    columns = (
        "bin",
        "n",
        "mean_score",
        "response_rate",
        "brier_score",
        "calibration_error",
    )
    assert table(report_df, *columns) == [
        (0, 3, 0.2, 1 / 3, 0.135, 0.1),
        (1, 1, 1, 1, 0.135, 0.1),
    ]


def test_hyperparameter_setting_with_missing_fold_is_not_ranked(spark):
    responder_scores = {
        ("a", 0): [0.9, 0.5],
        ("a", 1): [0.9],
        ("b", 0): [0.9, 0.9],
        ("b", 1): [0.8, 0.8],
    }
    rows = [
        (*setting, fold, score, response)
        for setting, scores in responder_scores.items()
        for fold, responder_score in enumerate(scores)
        for score, response in ((responder_score, 1), (0.5, 0))
    ]
    log_df = spark.createDataFrame(
        rows,
        "model_name string, setting int, inner_fold int, score double, response int",
    )
    assert table(
        score_logs.rank_search_results(log_df),
        "model_name",
        "setting",
        "mean_auc",
        "sd_auc",
        "model_rank",
    ) == [
        ("a", 0, 0.75, 0.25, 2),
        ("a", 1, None, None, None),
        ("b", 0, 1, 0, 1),
        ("b", 1, 1, 0, None),
    ]


def test_leakage_check_flags_validation_test_overlap_and_multiple_test_folds(spark):
    test = "outer_test"
    validation = "policy_validation"
    roles = [
        (10, 1, test),
        (11, 1, validation),
        (20, 1, test),
        (21, 2, test),
        (30, 1, test),
        (31, 2, validation),
    ]
    log_df = spark.createDataFrame(
        roles * 2, "customer_id long, fold int, split_role string"
    )
    customers_df = spark.range(40).selectExpr(
        "id AS customer_id", "id div 10 AS profile_group"
    )
    columns = (
        "profile_group",
        "fold",
        "test_customers",
        "validation_customers",
        "other_test_folds",
    )
    leaks = table(score_logs.find_leaking_groups(log_df, customers_df), *columns)
    assert leaks == [(1, 1, 1, 1, 0), (2, 1, 1, 0, 1), (2, 2, 1, 0, 1)]


def test_parity_can_pass_on_validation_and_fail_on_test(spark):
    def make_scored_df(*rows):
        df = spark.createDataFrame(
            list(rows), "group_name string, score double, response int"
        )
        return df.withColumn("k", lit(1))

    policies = fit_policies(
        make_scored_df(("A", 0.9, 1), ("A", 0.1, 0), ("B", 0.8, 1), ("B", 0.2, 0)),
        ["k"],
    )
    report_df = policies.diagnose(
        make_scored_df(("A", 0.85, 1), ("B", 0.8, 0), ("B", 0.79, 1), ("C", 0.99, 1))
    )
    columns = (
        "alpha",
        "validation_ratio",
        "test_rows",
        "awaiting_review",
        "test_ratio",
        "parity_holds",
    )
    assert table(report_df, *columns) == [(0, 1, 3, 1, 0.5, False)]


def test_running_totals_accumulate_across_arrow_batches(spark):
    df = spark.range(20).selectExpr("id div 7 AS k", "id", "2 AS amount")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        result_df = with_running_totals(df, ["k"], ["id"], ["amount"])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = [(n, 2 * (n % 7 + 1), 14 if n < 14 else 12) for n in range(20)]
    assert table(result_df, "id", "running_amount", "total_amount") == expected

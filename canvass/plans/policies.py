"""Jobs that fit and evaluate frozen contact policies from logged cross-validation scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
)

from canvass.functions.groups import (
    AUDIT_SOURCE_COLUMNS,
    audit_attributes,
    children_group,
)
from canvass.operators import evaluation, fairness, isotonic, score_logs
from canvass.operators.bootstrap import bootstrap_intervals
from canvass.operators.policy import (
    PARITY_FLOOR,
    Policies,
    find_best_f1_thresholds,
    fit_and_apply_policies,
    fit_policies,
    require_known_groups,
)
from canvass.operators.quantiles import QUARTILES, compute_exact_quantiles
from canvass.operators.ranking import compute_roc_pr_curves
from canvass.parallel import run_concurrently
from canvass.plans.inputs import read_customers, read_grouped_customers
from canvass.schema import OUTER_TEST, POLICY_VALIDATION
from canvass.sources.releases import JobOutput, Release
from canvass.sources.scratch import collect_at_most, materialize
from canvass.sources.tables import read_table

MAX_FOLDS = 1_000

_POLICY_KEYS = ["fold", "model_name"]
_MODEL_KEYS = ["model_name"]
_BRIER_LABELS = {"score": "before", "probability": "after"}


def score_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the score log per fold and model."""
    return score_logs.validate_fold_scores(_read_score_log(spark, data_dir))


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profile groups that leak across splits in the score log."""
    return score_logs.find_leaking_groups(
        _read_score_log(spark, data_dir), read_grouped_customers(spark, data_dir)
    )


def search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best hyperparameters and rank the models using the logged tuning scores."""
    return score_logs.rank_search_results(read_table(spark, data_dir, "tuning_scores"))


def f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises validation F1 for each fold and model."""
    return find_best_f1_thresholds(
        _rows(_read_score_log(spark, data_dir), POLICY_VALIDATION), _POLICY_KEYS
    )


def calibrated_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate test scores to response probabilities with isotonic regression fitted on each fold's validation rows."""
    log = _read_score_log(spark, data_dir)
    valid_df = score_logs.get_valid_rows(log).select(
        *_POLICY_KEYS, "customer_id", "response", "score", "split_role"
    )
    validation_df, test_df = (
        valid_df.filter(col("split_role") == role)
        for role in (POLICY_VALIDATION, OUTER_TEST)
    )
    brier_aggs = (
        expr(f"avg(pow({column} - response, 2)) AS brier_{suffix}")
        for column, suffix in _BRIER_LABELS.items()
    )
    with JobOutput(spark, output_dir).publish() as release:
        mappings = isotonic.fit_isotonic_mappings(validation_df, _POLICY_KEYS)
        release.write_tables(
            {"mappings": mappings, "quarantine": score_logs.get_invalid_rows(log)}
        )
        calibrated_df = isotonic.apply_isotonic_mappings(
            test_df.drop("split_role"), release.table("mappings"), _POLICY_KEYS
        )
        probabilities = release.write_table("probabilities", calibrated_df)
        release.write_report(
            "brier_scores", probabilities.groupBy(_POLICY_KEYS).agg(*brier_aggs)
        )
    return probabilities


def policy_alpha_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1-parity trade-off as thresholds move from one global value to one per children group."""
    return _fit_log_policies(_read_score_log(spark, data_dir)).grid


def contact_policy_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parity_floor: float = PARITY_FLOOR,
) -> DataFrame:
    """Fit and publish the frozen threshold for each fold, model and children group."""
    log = _read_score_log(spark, data_dir)
    policies = _fit_log_policies(log, parity_floor)
    with JobOutput(spark, output_dir).publish() as release:
        release.write_tables(
            {"quarantine": score_logs.get_invalid_rows(log)},
            reports={"policies": policies.records()},
        )
    return policies.thresholds.drop("target_rate")


def frozen_policy_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply the three policies to the test rows; in strict mode, an unseen group fails the job."""
    columns = [
        "customer_id",
        "group_name",
        "response",
        "score",
        *evaluation.POLICY_COLUMNS.values(),
    ]
    with JobOutput(spark, output_dir).publish() as release:
        decisions = release.write_table(
            "decisions",
            _build_all_decisions(_read_score_log(spark, data_dir)).select(
                *_POLICY_KEYS, *columns
            ),
        )
        if strict:
            require_known_groups(decisions)
        release.write_table("awaiting_review", decisions.filter("policy_pred IS NULL"))
    return decisions


def policy_diagnostics(
    spark: SparkSession, data_dir: str, parity_floor: float = PARITY_FLOOR
) -> DataFrame:
    """Check whether the parity reached on the validation rows holds on the test rows, per fold and model."""
    log = _read_score_log(spark, data_dir)
    return _fit_log_policies(log, parity_floor).diagnose(_rows(log, OUTER_TEST))


def pooled_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, pooling the test rows of all folds."""
    return compute_roc_pr_curves(
        _rows(_read_score_log(spark, data_dir), OUTER_TEST), _MODEL_KEYS
    )


def outer_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the frozen policy of each fold and model on its test rows."""
    return evaluation.decision_metrics(
        _build_adjusted_decisions(_read_score_log(spark, data_dir)),
        _POLICY_KEYS,
        "policy_pred",
    )


def model_outer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of six metrics across folds for each model."""
    return evaluation.summarise_folds(outer_fold_metrics(spark, data_dir), _MODEL_KEYS)


def policy_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare five contact policies on response, volume and illustrative value for each model."""
    log = _read_score_log(spark, data_dir)
    with JobOutput(spark, output_dir).publish() as release:
        release.write_tables(
            {"quarantine": score_logs.get_invalid_rows(log)},
            reports={
                "policy_comparison": lambda: evaluation.compare_policies(
                    _build_policy_decisions(log), _MODEL_KEYS
                )
            },
        )
    return release.table("policy_comparison")


def write_value_scenarios(
    release: Release, decisions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Write the value scenarios both in long format and pivoted by contact cost."""
    scenarios = release.write_table(
        "value_sensitivity", evaluation.value_scenarios(decisions, keys)
    )
    release.write_table("value_by_cost", evaluation.value_by_cost(scenarios, keys))
    return scenarios


def value_sensitivity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the value of each model's decisions under nine combinations of response value and contact cost."""
    with JobOutput(spark, output_dir).publish() as release:
        return write_value_scenarios(
            release,
            _build_adjusted_decisions(_read_score_log(spark, data_dir)),
            _MODEL_KEYS,
        )


def acceptance_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model against the acceptance criteria for ranking quality, lift and positive value."""
    decisions = materialize(_build_policy_decisions(_read_score_log(spark, data_dir)))
    fold_metrics, pooled_metrics = run_concurrently(
        spark,
        lambda: evaluation.decision_metrics(decisions, _POLICY_KEYS, "policy_pred"),
        lambda: evaluation.compare_policies(decisions, _MODEL_KEYS),
    )
    return evaluation.acceptance_gates(fold_metrics, pooled_metrics, _MODEL_KEYS)


def write_fairness_audit(
    release: Release, rates: DataFrame, keys: Sequence[str]
) -> None:
    """Write group rates to ``fairness_groups`` and their gaps to ``fairness_summary``, as tables and strict JSON."""
    group_rates = release.write_report("fairness_groups", rates)
    release.write_report("fairness_summary", fairness.attribute_gaps(group_rates, keys))


def policy_fairness_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute between-group gaps per model, policy and attribute, pooling the decisions of all folds."""
    decisions = _with_audit_groups(spark, data_dir, _build_policy_decisions)
    with JobOutput(spark, output_dir).publish() as release:
        write_fairness_audit(
            release,
            fairness.audit_policies(decisions, _MODEL_KEYS, evaluation.POLICY_COLUMNS),
            [*_MODEL_KEYS, "policy"],
        )
    return release.table("fairness_summary")


def fold_fairness_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the adjusted policy's rates and confidence intervals per fold, model and group."""
    decisions = _with_audit_groups(spark, data_dir, _build_adjusted_decisions)
    with JobOutput(spark, output_dir).publish() as release:
        write_fairness_audit(
            release,
            fairness.audit(decisions, _POLICY_KEYS, "policy_pred"),
            _POLICY_KEYS,
        )
    return release.table("fairness_groups")


def cluster_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for six pooled metrics per model from 400 resamples of whole profile groups."""
    log = _read_score_log(spark, data_dir)
    groups = read_grouped_customers(spark, data_dir).select(
        "customer_id", "profile_group"
    )
    decisions, materialized_groups = run_concurrently(
        spark, lambda: _build_adjusted_decisions(log), lambda: materialize(groups)
    )
    return bootstrap_intervals(
        decisions.join(materialized_groups, "customer_id"), "model_name"
    )


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_scores")


def _rows(log: DataFrame, role: str) -> DataFrame:
    role_df = log.filter(col("split_role") == role).withColumn(
        "group_name", children_group()
    )
    return score_logs.get_valid_rows(
        role_df.select(*_POLICY_KEYS, "customer_id", "group_name", "response", "score")
    )


def _fit_log_policies(log: DataFrame, parity_floor: float = PARITY_FLOOR) -> Policies:
    """Eagerly fit and materialise the policies, using only the validation rows."""
    return fit_policies(_rows(log, POLICY_VALIDATION), _POLICY_KEYS, parity_floor)


def _build_all_decisions(log: DataFrame) -> DataFrame:
    _, decisions = fit_and_apply_policies(
        _rows(log, POLICY_VALIDATION), _rows(log, OUTER_TEST), _POLICY_KEYS
    )
    return decisions


def _build_policy_decisions(log: DataFrame) -> DataFrame:
    return _build_all_decisions(log).filter("policy_pred IS NOT NULL")


def _build_adjusted_decisions(log: DataFrame) -> DataFrame:
    """Build decisions without the fixed-budget policy, which avoids sorting the test rows."""
    return (
        _fit_log_policies(log)
        .apply(_rows(log, OUTER_TEST))
        .filter("policy_pred IS NOT NULL")
    )


def _with_audit_groups(
    spark: SparkSession,
    data_dir: str,
    build_decisions: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return eligible customers' decisions with audit groups; a fold's income quartiles use customers not logged in it."""
    log = _read_score_log(spark, data_dir)

    def load_customers_and_income_edges() -> tuple[DataFrame, DataFrame]:
        customers = materialize(read_customers(spark, data_dir, AUDIT_SOURCE_COLUMNS))
        all_folds = lit(
            [
                row.fold
                for row in collect_at_most(
                    log.select("fold").distinct(), MAX_FOLDS, "folds"
                )
            ]
        )
        logged_folds = log.groupBy("customer_id").agg(
            collect_set("fold").alias("logged")
        )
        unlogged_folds = array_except(all_folds, coalesce("logged", array()))
        unlogged_incomes = materialize(
            customers.join(logged_folds, "customer_id", "left").select(
                "income", unlogged_folds.alias("folds")
            )
        )
        fold_incomes = unlogged_incomes.select("income", explode("folds").alias("fold"))
        return customers, compute_exact_quantiles(
            fold_incomes, ["fold"], QUARTILES, "income"
        )

    decisions, (customers, income_edges) = run_concurrently(
        spark, lambda: build_decisions(log), load_customers_and_income_edges
    )
    joined_df = decisions.join(customers, "customer_id").join(
        income_edges, "fold", "left"
    )
    return joined_df.withColumns(audit_attributes(col("quantiles")))

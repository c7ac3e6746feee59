"""Validate saved models on newly labelled customers and refresh their policies. Models are not retrained."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, isnull, lit, when

from canvass.functions.groups import AUDIT_SOURCE_COLUMNS
from canvass.functions.numeric import is_binary
from canvass.functions.rates import (
    CONFUSION_COLUMNS,
    TOLERANCE,
    CampaignEconomics,
    confusion_counts,
    rate,
    ratio_between_groups,
    sum_columns,
)
from canvass.models.bundle import (
    MAX_BUNDLES,
    ModelBundle,
    bundles_to_dataframe,
    load_bundles,
)
from canvass.models.scoring import decide_contacts
from canvass.operators.cleaning import profile_digest, screen
from canvass.operators.evaluation import MIN_MEAN_AUC, MIN_TOP20_LIFT
from canvass.operators.fingerprints import table_fingerprint
from canvass.operators.ingest import judge_lines, latest_records
from canvass.operators.policy import fit_policies
from canvass.operators.ranking import compute_ranking_metrics, with_budget_rank
from canvass.parallel import run_concurrently
from canvass.plans.inputs import read_customers, read_snapshot
from canvass.plans.policies import write_fairness_audit
from canvass.plans.scoring import audit_decisions
from canvass.schema import PROFILE_COLUMNS
from canvass.sources.releases import JobOutput
from canvass.sources.scratch import collect_at_most, materialize
from canvass.sources.tables import read_table, create_local_df

# Round scores before ranking so that floating-point error in a sum cannot break a tie.
SCORE_DECIMALS = 9
NOT_INDEPENDENT_NOTE = "no independent test: these customers set the thresholds"

_BUNDLE_KEYS = ["bundle_name"]
_GROUP_KEYS = ["bundle_name", "group_name"]
_RANKING_METRICS = ["roc_auc", "average_precision", "top20_lift"]


def bundle_policy_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit policies on current customers and report contact changes per saved bundle and children group.

    The release stores the updated bundles as ``bundle`` and the originals as ``previous_bundle``.
    """
    saved_bundles_df = read_table(spark, data_dir, "saved_bundles")
    bundles = load_bundles(saved_bundles_df)
    customers = read_customers(spark, data_dir, [*PROFILE_COLUMNS, "response"])
    scored = materialize(
        _build_rounded_decisions(customers, bundles)
        .drop("contact")
        .withColumnRenamed("threshold", "old_threshold")
    )
    policies = fit_policies(scored, _BUNDLE_KEYS)
    thresholds_by_bundle = dict(
        collect_at_most(
            policies.records().select(*_BUNDLE_KEYS, "group_thresholds"),
            MAX_BUNDLES,
            "policies",
        )
    )
    updated_bundles = [
        replace(
            bundle,
            thresholds=thresholds_by_bundle.get(bundle.name, bundle.thresholds),
            tolerance=TOLERANCE,
        )
        for bundle in bundles
    ]

    decisions = policies.apply(scored).selectExpr(
        "*", "policy_pred AS contact", "int(score >= old_threshold) AS before"
    )
    changes = decisions.groupBy(*_GROUP_KEYS, "old_threshold").agg(
        expr("count(*) AS customers"),
        expr("sum(contact) AS contacts"),
        expr("sum(before) AS old_contacts"),
        expr("sum(contact * (1 - before)) AS gained"),
        expr("sum(before * (1 - contact)) AS lost"),
    )
    thresholds = policies.thresholds.select(
        *_GROUP_KEYS, "status", "alpha", "global_threshold", "threshold"
    )
    report = thresholds.join(changes, _GROUP_KEYS)
    audit = audit_decisions(decisions, bundles).withColumn(
        "evidence", lit(NOT_INDEPENDENT_NOTE)
    )

    with JobOutput(spark, output_dir).publish() as release:
        reloaded_bundles = load_bundles(
            release.write_table("bundle", bundles_to_dataframe(spark, updated_bundles))
        )
        original_fingerprint, reloaded_fingerprint, *_ = run_concurrently(
            spark,
            lambda: table_fingerprint(
                scored.select("customer_id", *_BUNDLE_KEYS, "score")
            ),
            lambda: table_fingerprint(
                _build_rounded_decisions(customers, reloaded_bundles).select(
                    "customer_id", *_BUNDLE_KEYS, "score"
                )
            ),
            lambda: release.write_tables(
                {"previous_bundle": saved_bundles_df, "policy_changes": report}
            ),
            lambda: write_fairness_audit(release, audit, [*_BUNDLE_KEYS, "evidence"]),
        )
        if original_fingerprint != reloaded_fingerprint or [
            bundle.thresholds for bundle in reloaded_bundles
        ] != [bundle.thresholds for bundle in updated_bundles]:
            raise RuntimeError(
                "The saved bundles do not reproduce their scores and new thresholds"
            )
    return release.table("policy_changes")


def new_cohort_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    economics: CampaignEconomics = CampaignEconomics(),
) -> DataFrame:
    """Evaluate each saved bundle's ranking and targeting on delivered customers with no id or profile match in the snapshot."""
    bundles = load_bundles(read_table(spark, data_dir, "saved_bundles"))
    delivered = materialize(_read_delivered_customers(spark, data_dir))
    exclusion_counts = (
        delivered.filter("reason IS NOT NULL")
        .groupBy("reason")
        .agg(count("*").alias("customers"))
    )
    with JobOutput(spark, output_dir).publish() as release:
        decisions = release.write_table(
            "decisions",
            _build_rounded_decisions(delivered.filter("reason IS NULL"), bundles),
        )
        run_concurrently(
            spark,
            lambda: release.write_report(
                "validation", _compute_validation_metrics(decisions, bundles, economics)
            ),
            lambda: release.write_report("left_out", exclusion_counts),
            lambda: write_fairness_audit(
                release, audit_decisions(decisions, bundles), _BUNDLE_KEYS
            ),
        )
    return release.table("validation")


def _build_rounded_decisions(
    customers: DataFrame, bundles: Sequence[ModelBundle]
) -> DataFrame:
    decisions = decide_contacts(
        customers, bundles, ["customer_id", "response", *AUDIT_SOURCE_COLUMNS]
    )
    return decisions.withColumn("score", F.round("score", SCORE_DECIMALS))


def _read_delivered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered customer's latest cleaned record, with the first exclusion ``reason`` or null if none applies."""
    delivered = screen(
        latest_records(judge_lines(read_table(spark, data_dir, "snapshot_lines")))
    )
    digest_columns = profile_digest(delivered)
    known_ids = (
        read_snapshot(spark, data_dir)
        .selectExpr("customer_id", "'known_id' AS known_id")
        .distinct()
    )
    known_profiles = (
        read_customers(spark, data_dir)
        .withColumns(digest_columns)
        .selectExpr(*digest_columns, "'known_profile' AS known_profile")
    )
    reason = coalesce(
        "known_id", when(~is_binary("response"), "no_label"), "refusal", "known_profile"
    )
    joined_on_id = delivered.withColumns(digest_columns).join(
        known_ids, "customer_id", "left"
    )
    joined = joined_on_id.join(known_profiles.distinct(), list(digest_columns), "left")
    return joined.select(
        "customer_id", *PROFILE_COLUMNS, "response", reason.alias("reason")
    )


def _compute_validation_metrics(
    decisions: DataFrame, bundles: Sequence[ModelBundle], economics: CampaignEconomics
) -> DataFrame:
    spark = decisions.sparkSession
    scores = decisions.select(*_BUNDLE_KEYS, "customer_id", "score", "response")
    ranking_metrics, ranked_scores = run_concurrently(
        spark,
        lambda: compute_ranking_metrics(scores, _BUNDLE_KEYS),
        lambda: with_budget_rank(scores, _BUNDLE_KEYS, "customer_id"),
    )
    lift = expr(
        "try_divide(avg(if(in_budget, response, NULL)), avg(response)) AS top20_lift"
    )
    targeting_metrics = (
        decisions.groupBy(_GROUP_KEYS)
        .agg(
            *confusion_counts("contact"),
            count_if(isnull("contact")).alias("review_rows"),
        )
        .withColumn("share", rate("contact_fraction"))
        .groupBy(_BUNDLE_KEYS)
        .agg(
            *sum_columns(*CONFUSION_COLUMNS, "review_rows"),
            when(count("share") > 1, ratio_between_groups("share")).alias(
                "selection_rate_ratio"
            ),
        )
    )
    quality_gates_sql = (
        f"roc_auc >= {MIN_MEAN_AUC}D AND top20_lift >= {MIN_TOP20_LIFT}D AND profit > 0"
    )
    return (
        create_local_df(
            spark, [(bundle.name,) for bundle in bundles], "bundle_name string"
        )
        .join(ranking_metrics, _BUNDLE_KEYS, "left")
        .join(ranked_scores.groupBy(_BUNDLE_KEYS).agg(lift), _BUNDLE_KEYS, "left")
        .join(targeting_metrics, _BUNDLE_KEYS, "left")
        .fillna(0, ["n", "review_rows", *CONFUSION_COLUMNS])
        .withColumns(economics.columns())
        .select(
            *_BUNDLE_KEYS,
            "n",
            "review_rows",
            *_RANKING_METRICS,
            *CONFUSION_COLUMNS,
            "profit",
            "selection_rate_ratio",
        )
        .withColumn("gates_met", expr(f"coalesce({quality_gates_sql}, false)"))
    )

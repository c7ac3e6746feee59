"""Jobs for point-in-time features and out-of-time model evaluation."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from canvass.models.linear import fit_logistic
from canvass.models.scoring import build_score_column
from canvass.models.training import FitRequest, TrainingSets
from canvass.operators.activity import (
    BEHAVIOUR_COLUMNS,
    compute_behaviour_at_launch,
    compute_behaviour_as_of,
)
from canvass.operators.ranking import compute_ranking_metrics, with_budget_rank
from canvass.parallel import run_concurrently
from canvass.plans.inputs import read_snapshot
from canvass.schema import SNAPSHOT_DATE
from canvass.sources.releases import JobOutput
from canvass.sources.scratch import materialize
from canvass.sources.tables import read_table

FIRST_SCORED_LAUNCH = date(2014, 1, 1)


def snapshot_from_activity(
    spark: SparkSession, data_dir: str, cutoff: date = SNAPSHOT_DATE
) -> DataFrame:
    """Rebuild the snapshot's behaviour columns from the activity feed as of ``cutoff``."""
    return compute_behaviour_as_of(
        read_snapshot(spark, data_dir),
        read_table(spark, data_dir, "customer_activity"),
        cutoff,
    )


def asof_campaign_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only: list[int] | None = None,
) -> DataFrame:
    """Build behaviour features as of campaign launch, plus the outcome, for each customer with a decision.

    ``only`` limits the rebuild to the given campaign IDs; stored rows for other campaigns are unchanged.
    """
    output = JobOutput(spark, output_dir)
    features = _build_features_at_launch(spark, data_dir, only).hint(
        "rebalance", "campaign_id"
    )
    with output.publish(campaigns=only) as release:
        release.write_table("features", features, partition_by=["campaign_id"])
    return read_campaign_features(output)


def read_campaign_features(output: JobOutput) -> DataFrame:
    """Read each campaign's features from the latest release that built them."""
    feature_dfs, rebuilt_campaign_ids = [], []
    for release in output.releases():
        feature_dfs.append(
            release.table("features").filter(
                ~col("campaign_id").isin(rebuilt_campaign_ids)
            )
        )
        if release.facts["campaigns"] is None:
            break
        rebuilt_campaign_ids += release.facts["campaigns"]
    return reduce(DataFrame.unionByName, feature_dfs)


def time_based_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start_date: date = FIRST_SCORED_LAUNCH,
) -> DataFrame:
    """Train a logistic model on earlier campaigns, then score later ones and flag the top 20% of each."""
    feature_columns = [*BEHAVIOUR_COLUMNS, "prev_accepted"]
    features = materialize(_build_features_at_launch(spark, data_dir))
    is_test = col("launch_date") >= lit(test_start_date)

    train_df = features.filter(~is_test & col("response").isNotNull()).selectExpr(
        "0 AS scope",
        "1 AS fold",
        "xxhash64(campaign_id, customer_id) AS row_id",
        "response",
        *feature_columns,
    )
    training_sets = TrainingSets.learn(train_df, feature_columns, [0])
    [bundle] = fit_logistic(
        training_sets,
        [FitRequest("logistic", {"C": 1, "penalty": "l2"}, (0, 0), feature_columns)],
    )

    columns = ["campaign_id", "customer_id", "response"]
    scored_df = features.filter(is_test).select(
        *columns, build_score_column(bundle).alias("score")
    )
    labelled_df = scored_df.dropna(subset="response")
    with JobOutput(spark, output_dir).publish() as release:
        ranked_df, _ = run_concurrently(
            spark,
            lambda: with_budget_rank(scored_df, ["campaign_id"], "customer_id"),
            lambda: release.write_table(
                "campaign_ranking",
                compute_ranking_metrics(labelled_df, ["campaign_id"]),
            ),
        )
    return ranked_df.selectExpr(*columns, "score", "int(in_budget) AS top20_pred")


def _build_features_at_launch(
    spark: SparkSession, data_dir: str, only: list[int] | None = None
) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("contact_log", "campaigns", "customer_activity")
    )
    return compute_behaviour_at_launch(*tables, only)

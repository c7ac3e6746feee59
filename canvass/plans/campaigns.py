"""Jobs that evaluate and audit the logged contact decisions of past campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide

from canvass.functions.rates import (
    CONFUSION_COLUMNS,
    CampaignEconomics,
    confusion_counts,
    rate,
    sum_columns,
)
from canvass.operators import fairness, ranking
from canvass.operators.evaluation import decision_metrics
from canvass.operators.score_logs import get_invalid_rows, get_valid_rows
from canvass.plans.inputs import read_audited_customers, read_segment_features
from canvass.segments.segmenter import assign, load_segmenter
from canvass.sources.releases import JobOutput
from canvass.sources.scratch import materialize
from canvass.sources.tables import read_table

_CAMPAIGN_KEYS = ["campaign_id"]


def campaign_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute confusion counts, ranking metrics and illustrative value from each campaign's valid decisions."""
    validated_columns = ["score", "contacted", "response"]
    valid_df = _read_valid_decisions(spark, data_dir, *validated_columns)
    with JobOutput(spark, output_dir).publish() as release:
        release.write_tables(
            {
                "campaign_metrics": lambda: decision_metrics(
                    valid_df, _CAMPAIGN_KEYS, "contacted"
                ),
                "quarantine": get_invalid_rows(
                    read_table(spark, data_dir, "contact_log"), validated_columns
                ),
            }
        )
    return release.table("campaign_metrics")


def campaign_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each campaign."""
    return ranking.compute_roc_pr_curves(
        _read_valid_decisions(spark, data_dir, "score", "response"), _CAMPAIGN_KEYS
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's ranking metrics and top-20% score cutoff without sorting."""
    decisions = materialize(
        _read_valid_decisions(spark, data_dir, "score", "response").drop("decision_id")
    )
    estimates = ranking.estimate_ranking_metrics(decisions, _CAMPAIGN_KEYS)
    return estimates.withColumnsRenamed(
        {"responders": "positives", "cutoff": "top20_cutoff"}
    )


def top_fraction_targeting(
    spark: SparkSession, data_dir: str, fraction: float = ranking.BUDGET_FRACTION
) -> DataFrame:
    """Rank each campaign's decisions by score and return the top ``fraction`` (20% by default)."""
    decisions = _read_valid_decisions(spark, data_dir, "score", by_customer=True)
    return (
        ranking.with_budget_rank(decisions, _CAMPAIGN_KEYS, "decision_id", fraction)
        .filter("in_budget")
        .drop("in_budget")
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well scores are calibrated as response probabilities, per campaign and score decile."""
    return ranking.compute_calibration(
        _read_valid_decisions(spark, data_dir, "score", "response"), _CAMPAIGN_KEYS
    )


def fairness_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contact, response and error rates per campaign and audit group; unmatched customers are Unknown."""
    counts = _aggregate_by_customer(spark, data_dir)
    audit_groups = read_audited_customers(spark, data_dir)
    return fairness.group_rates(
        counts.join(audit_groups, "customer_id", "left"), _CAMPAIGN_KEYS
    )


def fairness_axis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parity and equalised-odds gaps per campaign and attribute."""
    return fairness.attribute_gaps(
        fairness_group_rates(spark, data_dir), _CAMPAIGN_KEYS
    )


def segment_campaign_outcomes(
    spark: SparkSession, data_dir: str, segmenter_name: str = "autumn_three"
) -> DataFrame:
    """Aggregate contacts and outcomes by campaign and saved segment; unsegmented customers get segment -1."""
    segmenter = load_segmenter(
        read_table(spark, data_dir, "saved_segmenters"), segmenter_name
    )
    contacts = expr("tp + fp")
    return (
        _aggregate_by_customer(spark, data_dir)
        .join(
            assign(read_segment_features(spark, data_dir), [segmenter]),
            "customer_id",
            "left",
        )
        .groupBy("campaign_id", expr("coalesce(segment, -1) AS segment"))
        .agg(count("*").alias("customers"), *sum_columns(*CONFUSION_COLUMNS))
        .select(
            "campaign_id",
            "segment",
            rate("n").alias("decisions"),
            "customers",
            rate("contact_fraction").alias("contact_rate"),
            rate("prevalence").alias("response_rate"),
            CampaignEconomics().columns()["profit"].alias("profit"),
            try_divide(
                contacts, F.sum(contacts).over(Window.partitionBy(_CAMPAIGN_KEYS))
            ).alias("contact_share"),
        )
    )


def _read_valid_decisions(
    spark: SparkSession,
    data_dir: str,
    *validated_columns: str,
    by_customer: bool = False,
) -> DataFrame:
    """Read the IDs and ``validated_columns`` of the deduplicated decisions that are valid in those columns."""
    id_columns = [
        "decision_id",
        "campaign_id",
        *(["customer_id"] if by_customer else []),
    ]
    return get_valid_rows(
        read_table(spark, data_dir, "contact_log").select(
            *id_columns, *validated_columns
        ),
        validated_columns,
    )


def _aggregate_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate confusion counts per campaign and customer to avoid skew in the downstream join."""
    decisions = _read_valid_decisions(
        spark, data_dir, "contacted", "response", by_customer=True
    )
    return decisions.groupBy("campaign_id", "customer_id").agg(
        *confusion_counts("contacted")
    )

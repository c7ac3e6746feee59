"""Drift metrics comparing scoring requests with the training snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from canvass.operators.reshape import unpivot_numeric
from canvass.operators.running import with_running_totals
from canvass.sources.scratch import materialize


def compute_distribution_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    period_col: str,
    features: Sequence[str],
) -> DataFrame:
    """Compute counts, means, the missing rate and the exact Kolmogorov-Smirnov distance per period and feature.

    The baseline is sorted once, not once per period.
    """
    long_df = unpivot_numeric(current_df, features, keep=[period_col]).unionByName(
        unpivot_numeric(baseline_df, features), True
    )
    value_counts = materialize(
        long_df.groupBy(period_col, "feature", "value").agg(count("*").alias("size"))
    )

    non_null_count_sql = "sum(if(value IS NULL, 0, size))"
    stats = value_counts.groupBy(period_col, "feature").agg(
        expr(f"{non_null_count_sql} AS n"),
        expr(f"try_divide(sum(value * size), {non_null_count_sql}) AS mean"),
        expr("sum(if(value IS NULL, size, 0)) / sum(size) AS missing_share"),
    )
    baseline_stats = stats.filter(f"{period_col} IS NULL").selectExpr(
        "feature", "n AS baseline_n", "mean AS baseline_mean"
    )
    return (
        stats.filter(f"{period_col} IS NOT NULL")
        .join(baseline_stats, "feature", "left")
        .join(
            _compute_ks_distances(value_counts, period_col),
            [period_col, "feature"],
            "left",
        )
        .selectExpr(
            period_col,
            "feature",
            "coalesce(baseline_n, 0) AS baseline_n",
            "n AS current_n",
            "baseline_mean",
            "mean AS current_mean",
            "missing_share AS current_missing_share",
            "ks_distance",
        )
    )


def compute_contact_rate_drift(
    baseline_df: DataFrame, current_df: DataFrame, period_col: str
) -> DataFrame:
    """Compare the current contact rate with the baseline rate per bundle, period and group."""
    keys = ["bundle_name", "group_name"]
    baseline_rates = baseline_df.groupBy(keys).agg(
        avg("contact").alias("baseline_contact_rate")
    )
    current_rates = current_df.groupBy("bundle_name", period_col, "group_name").agg(
        count("*").alias("requests"),
        avg("score").alias("mean_score"),
        avg("contact").alias("contact_rate"),
    )
    return current_rates.join(baseline_rates, keys, "left").selectExpr(
        *current_rates.columns,
        "baseline_contact_rate",
        "try_divide(contact_rate, baseline_contact_rate) AS rate_ratio",
    )


def _compute_ks_distances(value_counts: DataFrame, period_col: str) -> DataFrame:
    """Compute the KS distance from the baseline per period and feature.

    The largest CDF gap occurs at or just below a value observed in the period, so only those points are evaluated.
    """
    counts_by_value = (
        value_counts.filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(
            expr(f"sum(if({period_col} IS NULL, size, 0)) AS base"),
            expr(
                f"collect_list(if({period_col} IS NULL, NULL, struct({period_col}, size))) AS periods"
            ),
        )
    )
    with_baseline_cdf = with_running_totals(
        counts_by_value, ["feature"], ["value"], ["base"]
    ).selectExpr(
        "feature",
        "value",
        "try_divide(running_base, total_base) AS base_up_to",
        "try_divide(running_base - base, total_base) AS base_below",
        "inline(periods)",
    )
    gap_at_value_sql = "abs(running_size / total_size - base_up_to)"
    gap_below_value_sql = "abs((running_size - size) / total_size - base_below)"
    return (
        with_running_totals(
            with_baseline_cdf, [period_col, "feature"], ["value"], ["size"]
        )
        .groupBy(period_col, "feature")
        .agg(
            expr(
                f"max(greatest({gap_at_value_sql}, {gap_below_value_sql})) AS ks_distance"
            )
        )
    )

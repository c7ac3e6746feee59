"""Ranking metrics: ROC and precision-recall curves, AUC, fixed-budget selection and calibration.

Inputs must contain a valid ``score``, a ``response`` of 0 or 1, and non-null keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
)

from canvass.functions.numeric import double_array
from canvass.operators.running import with_running_totals
from canvass.sources.scratch import materialize

BUDGET_FRACTION = 0.2


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        expr("count_if(response = 1) AS positives"),
        expr("count_if(response = 0) AS negatives"),
    ]


def build_score_curve(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return class counts per key and distinct score, with running totals in descending score order.

    Tied scores are combined before the first shuffle. ``extra_aggs`` are additional aggregates per score.
    """
    score_counts = df.groupBy(*keys, "score").agg(*class_count_aggs(), *extra_aggs)
    return with_running_totals(
        score_counts, keys, [desc("score")], ["positives", "negatives"]
    )


def curve_area_aggs() -> list[Column]:
    """Return ``roc_auc`` and ``average_precision`` aggregates for a score curve; null if only one class is present."""
    concordant_pairs_sql = "sum(negatives * (running_positives - positives / 2))"
    precision_sql = (
        "try_divide(running_positives, running_positives + running_negatives)"
    )
    average_precision_sql = (
        f"try_divide(sum(positives * {precision_sql}), sum(positives))"
    )
    return [
        expr(
            f"try_divide({concordant_pairs_sql}, double(sum(positives)) * sum(negatives)) AS roc_auc"
        ),
        expr(
            f"if(sum(negatives) > 0, {average_precision_sql}, NULL) AS average_precision"
        ),
    ]


def compute_ranking_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``responders`` and the exact ``roc_auc`` and ``average_precision`` per key."""
    count_aggs = [
        expr("sum(positives + negatives) AS n"),
        expr("sum(positives) AS responders"),
    ]
    return (
        build_score_curve(df, keys).groupBy(*keys).agg(*count_aggs, *curve_area_aggs())
    )


def compute_roc_pr_curves(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return build_score_curve(df, keys).selectExpr(
        *keys,
        "score AS threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
        "running_positives / (running_positives + running_negatives) AS precision",
    )


def with_budget_rank(
    df: DataFrame,
    keys: Sequence[str],
    tie_breaker: str,
    fraction: float = BUDGET_FRACTION,
) -> DataFrame:
    """Add a 1-based ``budget_rank`` by descending score and an ``in_budget`` flag for the top fraction, rounded up."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The budget must be a fraction from 0 to 1, not {fraction}")
    ranked_df = with_running_totals(
        df.withColumn("one", lit(1)), keys, [desc("score"), tie_breaker], ["one"]
    )
    # Use decimal arithmetic, because 15 * 0.2 is slightly above 3 in doubles.
    in_budget = col("running_one") - 1 < col("total_one") * lit(Decimal(str(fraction)))
    return ranked_df.select(
        *df.columns,
        col("running_one").alias("budget_rank"),
        in_budget.alias("in_budget"),
    )


def compute_calibration(
    df: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean score and response rate per score bin, plus each key's Brier score and calibration error."""
    key_window = Window.partitionBy(*keys)
    total_count = F.sum("n").over(key_window)
    return (
        df.groupBy(*keys, expr(f"int(least(floor({bins} * score), {bins - 1})) AS bin"))
        .agg(
            count("*").alias("n"),
            avg("score").alias("mean_score"),
            avg("response").alias("response_rate"),
            expr("sum((score - response) * (score - response)) AS squared_error"),
        )
        .withColumn("distance", expr("n * abs(mean_score - response_rate)"))
        .withColumns(
            {
                "brier_score": F.sum("squared_error").over(key_window) / total_count,
                "calibration_error": F.sum("distance").over(key_window) / total_count,
            }
        )
        .drop("squared_error", "distance")
    )


def with_score_bins(df: DataFrame, keys: Sequence[str], depth: int = 10) -> DataFrame:
    """Add a ``bin`` index that increases with the score and has fewer than ``2 ** (depth + 1)`` values per key.

    Bin edges are approximate quantiles of the responders' scores, and a score equal to an edge gets its
    own bin. A bin with multiple distinct scores therefore holds only about ``2 ** -depth`` of the
    responders, which bounds the error of treating its scores as tied, however skewed the distribution.
    """
    levels = double_array(step / 2**depth for step in range(1, 2**depth))
    approx_quantiles = array_distinct(percentile_approx("score", levels, 8 * 2**depth))
    edges = materialize(
        df.filter("response = 1").groupBy(*keys).agg(approx_quantiles.alias("edges"))
    )

    # Unrolled binary search: "passed" ends as the number of edges at or below the score.
    search_df = df.join(edges, list(keys), "left").withColumn("passed", lit(0))
    for stride in (2**power for power in reversed(range(depth))):
        next_index_sql = (
            f"if(get(edges, passed + {stride - 1}) <= score, passed + {stride}, passed)"
        )
        search_df = search_df.withColumn("passed", expr(next_index_sql))
    return search_df.selectExpr(
        *df.columns, "2 * passed - if(get(edges, passed - 1) = score, 1, 0) AS bin"
    )


def build_binned_curve(bin_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a score curve from class counts per ``bin``. Each key has few bins, so a plain window is sufficient."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bin_counts.withColumns(
        {
            f"running_{c}": F.sum(c).over(running_window)
            for c in ("positives", "negatives")
        }
    )


def estimate_ranking_metrics(
    df: DataFrame, keys: Sequence[str], fraction: float = BUDGET_FRACTION
) -> DataFrame:
    """Compute exact counts and approximate ROC-AUC, average precision and budget ``cutoff`` without a full sort."""
    bin_counts = (
        with_score_bins(df, keys).groupBy(*keys, "bin").agg(*class_count_aggs())
    )
    count_aggs = [
        expr("sum(positives + negatives) AS n"),
        expr("sum(positives) AS responders"),
    ]
    cutoffs = df.groupBy(*keys).agg(
        percentile_approx("score", 1 - fraction, 2000).alias("cutoff")
    )
    return (
        build_binned_curve(bin_counts, keys)
        .groupBy(*keys)
        .agg(*count_aggs, *curve_area_aggs())
        .join(cutoffs, list(keys))
    )

"""Fit contact policies on validation data and apply them, unchanged, to other data.

A policy starts from the global threshold that maximizes F1. Each group also gets a quantile threshold
that would match its selection rate to the overall rate. ``alpha`` blends the two, and the policy
uses the smallest ``alpha`` whose selection rate ratio meets the parity floor.

Inputs must contain ``score``, ``response`` and ``group_name``. One policy is fitted per key, such as
a fold and model, and all policies are fitted in the same Spark jobs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from canvass.functions.numeric import sql_double
from canvass.functions.rates import TOLERANCE, gap_between_groups, ratio_between_groups
from canvass.operators.quantiles import interpolated_quantile
from canvass.operators.ranking import build_score_curve, with_budget_rank
from canvass.parallel import run_concurrently
from canvass.schema import require_columns
from canvass.sources.scratch import materialize

PARITY_FLOOR = 0.8
ALPHA_STEPS = 20
SELECT_NONE_THRESHOLD = math.nextafter(1.0, math.inf)

# Possible statuses of a fitted policy.
STATUS_ACHIEVED = "target_achieved_on_validation"
STATUS_INSUFFICIENT_GROUPS = "insufficient_groups"
STATUS_NOT_ACHIEVED = "target_not_achieved_global_fallback"

_SELECTED_COUNT_SQL = "(running_positives + running_negatives)"
_TOTAL_COUNT_SQL = "(total_positives + total_negatives)"


def is_selected_sql(score: str, threshold: str, tolerance: float = TOLERANCE) -> str:
    """Return a SQL predicate for whether a score meets a group's threshold. A threshold above 1 selects no rows."""
    return f"({threshold} <= 1 AND {score} >= {threshold} - {sql_double(tolerance)})"


@dataclass(frozen=True)
class Policies:
    """Fitted policies, with ``thresholds`` per key and group and the search ``grid`` per key and alpha step."""

    keys: Sequence[str]
    thresholds: DataFrame
    grid: DataFrame
    parity_floor: float

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the global and group thresholds, ``policy_pred`` and ``global_pred``; null if no threshold matches."""
        threshold_lookup = self.thresholds.groupBy(*self.keys).agg(
            F.max("global_threshold").alias("global_threshold"),
            _collect_group_map("threshold").alias("by_group"),
        )
        group_threshold_sql = "try_element_at(by_group, group_name)"
        return df.join(threshold_lookup, list(self.keys), "left").selectExpr(
            *df.columns,
            "global_threshold",
            f"{group_threshold_sql} AS group_threshold",
            f"int({is_selected_sql('score', group_threshold_sql)}) AS policy_pred",
            "int(score >= global_threshold) AS global_pred",
        )

    def diagnose(self, df: DataFrame) -> DataFrame:
        """Compare each policy's selection rate ratio on the validation data with its ratio on ``df``."""
        validation_stats = self.thresholds.groupBy(*self.keys, "status", "alpha").agg(
            F.sum("validation_rows").alias("validation_rows"),
            F.max("selection_rate_ratio").alias("validation_ratio"),
        )
        test_stats = (
            self.apply(df)
            .groupBy(*self.keys, "group_name")
            .agg(count("*").alias("size"), avg("policy_pred").alias("rate"))
            .groupBy(*self.keys)
            .agg(
                expr("sum(if(rate IS NULL, 0, size)) AS test_rows"),
                expr("sum(if(rate IS NULL, size, 0)) AS awaiting_review"),
                expr(
                    "if(count(rate) > 1, try_divide(min(rate), max(rate)), NULL) AS test_ratio"
                ),
            )
        )
        return (
            validation_stats.join(test_stats, list(self.keys), "left")
            .withColumn(
                "parity_holds", col("test_ratio") + TOLERANCE >= self.parity_floor
            )
            .fillna({"test_rows": 0, "awaiting_review": 0, "parity_holds": False})
        )

    def records(self) -> DataFrame:
        """Return one self-contained record per policy, with its thresholds, status and full search grid."""
        grid_struct = struct(
            [name for name in self.grid.columns if name not in self.keys]
        )
        grids = self.grid.groupBy(*self.keys).agg(
            sort_array(collect_list(grid_struct)).alias("grid")
        )
        policy_cols = [
            "status",
            "alpha",
            "global_threshold",
            "target_rate",
            "selection_rate_ratio",
            "f1",
        ]
        return (
            self.thresholds.groupBy(*self.keys, *policy_cols)
            .agg(
                lit(self.parity_floor).alias("parity_floor"),
                F.sum("validation_rows").alias("validation_rows"),
                _collect_group_map("quantile_threshold").alias("quantile_thresholds"),
                _collect_group_map("threshold").alias("group_thresholds"),
                _collect_group_map("selection_rate").alias("group_selection_rates"),
            )
            .join(grids, list(self.keys))
        )


def find_best_f1_thresholds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the threshold that maximizes F1 for each key, breaking ties in favor of the higher threshold."""
    return _select_best_f1(build_score_curve(df, keys), keys)


def fit_policies(
    df: DataFrame, keys: Sequence[str], parity_floor: float = PARITY_FLOOR
) -> Policies:
    """Fit a policy per key, falling back to the global threshold if no alpha meets the parity floor."""
    if not 0 < parity_floor <= 1:
        raise ValueError(
            f"The parity floor must be above 0 and at most 1, not {parity_floor}"
        )
    require_columns(df, [*keys, "score", "response", "group_name"])
    first_feasible_sql = f"min(if(selection_rate_ratio + {TOLERANCE} >= {sql_double(parity_floor)}, step, NULL))"
    chosen_step = expr(first_feasible_sql).over(Window.partitionBy(*keys))
    grid_results = materialize(
        _evaluate_alpha_grid(df, keys).withColumn("chosen", chosen_step)
    )

    thresholds = grid_results.filter("step = coalesce(chosen, 0)").selectExpr(
        *keys,
        "group_name",
        f"if(chosen IS NOT NULL, '{STATUS_ACHIEVED}', if(groups = 1, '{STATUS_INSUFFICIENT_GROUPS}', '{STATUS_NOT_ACHIEVED}')) AS status",
        "alpha",
        "global_threshold",
        "quantile_threshold",
        "threshold",
        "validation_rows",
        "selection_rate",
        "selection_rate_ratio",
        "f1",
        "target_rate",
    )
    grid = grid_results.select(
        *keys,
        "step",
        "alpha",
        "f1",
        "contact_fraction",
        "selection_rate_ratio",
        "parity_gap",
    )
    return Policies(tuple(keys), thresholds, grid.distinct(), parity_floor)


def fit_and_apply_policies(
    validation_df: DataFrame,
    test_df: DataFrame,
    keys: Sequence[str],
    parity_floor: float = PARITY_FLOOR,
) -> tuple[Policies, DataFrame]:
    """Fit policies on the validation set and return them along with their decisions on the test set.

    The decisions include ``top20_pred``, the fixed-budget baseline. It does not depend on a policy, so it
    is ranked concurrently with fitting. The policies are materialized before being applied to the test set.
    """
    policies, ranked_df = run_concurrently(
        validation_df.sparkSession,
        lambda: fit_policies(validation_df, keys, parity_floor),
        lambda: with_budget_rank(test_df, keys, "customer_id"),
    )
    decisions = policies.apply(ranked_df).withColumn(
        "top20_pred", col("in_budget").cast("int")
    )
    return policies, decisions.drop("budget_rank", "in_budget")


def require_known_groups(decisions: DataFrame) -> None:
    """Raise a ValueError listing any groups that have no policy threshold."""
    unseen_groups = (
        decisions.filter("policy_pred IS NULL").select("group_name").distinct()
    )
    names = [row.group_name for row in unseen_groups.orderBy("group_name").take(100)]
    if names:
        raise ValueError(
            f"The policy has no threshold for these unseen groups: {', '.join(names)}"
        )


def _collect_group_map(column: str) -> Column:
    return expr(
        f"map_from_entries(sort_array(collect_list(struct(group_name, {column}))))"
    )


def _select_best_f1(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    f1_sql = f"2 * running_positives / (total_positives + {_SELECTED_COUNT_SQL})"
    return (
        curve.groupBy(*keys)
        .agg(
            expr("sum(positives + negatives) AS n"),
            expr("sum(positives) AS positives"),
            expr(
                f"max(struct({f1_sql} AS f1, score, {_SELECTED_COUNT_SQL} AS selected)) AS best"
            ),
        )
        .selectExpr(
            *keys,
            "n",
            "positives",
            f"if(positives > 0, best.score, {SELECT_NONE_THRESHOLD!r}D) AS global_threshold",
            "best.f1 AS f1",
            "if(positives > 0, best.selected, 0) AS selected_n",
        )
        .withColumn("target_rate", expr("selected_n / n"))
    )


def _blended_threshold_sql(alpha: str) -> str:
    """Return the SQL expression for a group's threshold at the given alpha."""
    return f"if(target_rate = 0, global_threshold, (1 - {alpha}) * global_threshold + {alpha} * quantile_threshold)"


def _with_blend_endpoints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's score curve with the ``global_threshold`` and the group's ``quantile_threshold``."""
    group_keys = [*keys, "group_name"]
    # Emit each row twice, for its group and for the pooled population, so one sort yields all curves.
    stacked_df = df.selectExpr(
        *keys,
        "score",
        "response",
        "stack(2, false, group_name, true, '') AS (pooled, group_name)",
    )
    curves = materialize(build_score_curve(stacked_df, ["pooled", *group_keys]))
    global_thresholds = _select_best_f1(curves.filter("pooled"), keys).select(
        *keys, "global_threshold", "target_rate"
    )
    group_curves = curves.filter("NOT pooled")

    quantile = interpolated_quantile(
        col("score"),
        expr(f"{_TOTAL_COUNT_SQL} - {_SELECTED_COUNT_SQL} + positives + negatives"),
        expr(f"(1 - target_rate) * ({_TOTAL_COUNT_SQL} - 1)"),
    )
    quantile_threshold = coalesce(
        expr("CASE target_rate WHEN 0 THEN global_threshold WHEN 1 THEN 0 END"),
        quantile,
    )
    endpoints = (
        group_curves.join(materialize(global_thresholds), list(keys))
        .groupBy(*group_keys, "global_threshold", "target_rate")
        .agg(quantile_threshold.alias("quantile_threshold"))
    )
    return group_curves.join(materialize(endpoints), group_keys)


def _evaluate_alpha_grid(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the threshold, selection counts and overall metrics per key, group and alpha step.

    Scores are first aggregated by a bitmask of the steps that select them, which avoids exploding
    every score once per step. A group has only about as many distinct bitmasks as there are steps.
    """
    group_cols = [
        *keys,
        "group_name",
        "global_threshold",
        "target_rate",
        "quantile_threshold",
    ]
    thresholds = (
        _blended_threshold_sql(sql_double(step / ALPHA_STEPS))
        for step in range(ALPHA_STEPS + 1)
    )
    bitmask_sql = " + ".join(
        f"if({is_selected_sql('score', threshold)}, {2**step}, 0)"
        for step, threshold in enumerate(thresholds)
    )

    step_window = Window.partitionBy(*keys, "step")
    count_cols = ("validation_rows", "responders", "selected", "tp")
    totals = {f"all_{name}": F.sum(name).over(step_window) for name in count_cols}
    parity_metrics = {
        "groups": count("*").over(step_window),
        "selection_rate_ratio": ratio_between_groups("selection_rate", step_window),
        "parity_gap": gap_between_groups("selection_rate", step_window),
    }
    return (
        _with_blend_endpoints(df, keys)
        .groupBy(*group_cols, expr(f"{bitmask_sql} AS steps"))
        .agg(
            expr("sum(positives + negatives) AS size"),
            expr("sum(positives) AS positives"),
        )
        .repartition(*keys)
        .selectExpr("*", f"explode(sequence(0, {ALPHA_STEPS})) AS step")
        .groupBy(*group_cols, "step")
        .agg(
            expr("sum(size) AS validation_rows"),
            expr("sum(positives) AS responders"),
            expr("sum(getbit(steps, step) * size) AS selected"),
            expr("sum(getbit(steps, step) * positives) AS tp"),
        )
        .selectExpr(
            "*",
            f"step / {ALPHA_STEPS} AS alpha",
            "selected / validation_rows AS selection_rate",
        )
        .withColumns({**totals, **parity_metrics})
        .selectExpr(
            "*",
            f"{_blended_threshold_sql('alpha')} AS threshold",
            "coalesce(try_divide(2 * all_tp, all_responders + all_selected), 0) AS f1",
            "all_selected / all_validation_rows AS contact_fraction",
        )
    )

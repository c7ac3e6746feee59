"""Confusion matrix counts and derived metrics. An undefined rate is null, never 0."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, raise_error, sqrt, try_divide, when

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")

# z-score for a two-sided 95% confidence interval.
Z_95 = 1.959963984540054

# Floating-point tolerance for comparing thresholds, ratios and means.
TOLERANCE = 1e-12

_ROW_COUNT_EXPR = "(tp + fp + tn + fn)"
_METRIC_EXPRS = {
    "n": _ROW_COUNT_EXPR,
    "accuracy": f"try_divide(tp + tn, {_ROW_COUNT_EXPR})",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
    "specificity": "try_divide(tn, tn + fp)",
    "false_positive_rate": "try_divide(fp, tn + fp)",
    "contact_fraction": f"try_divide(tp + fp, {_ROW_COUNT_EXPR})",
    "prevalence": f"try_divide(tp + fn, {_ROW_COUNT_EXPR})",
}


@dataclass(frozen=True)
class CampaignEconomics:
    """Illustrative unit economics. Profit reflects observed outcomes, not a campaign's causal effect."""

    value_per_response: int = 11
    cost_per_contact: int = 3

    def columns(self) -> dict[str, Column]:
        """Compute ``spend``, ``profit``, ``roi`` and ``cost_per_responder`` from the confusion counts."""
        spend = (col("tp") + col("fp")) * self.cost_per_contact
        profit = col("tp") * self.value_per_response - spend
        return {
            "spend": spend,
            "profit": profit,
            "roi": try_divide(profit, spend),
            "cost_per_responder": try_divide(spend, "tp"),
        }


def confusion_counts(prediction_col: str, label_col: str = "response") -> list[Column]:
    """Return ``tp``, ``fp``, ``tn`` and ``fn`` aggregates for binary prediction and label columns."""
    return [
        expr(
            f"count_if({prediction_col} = {predicted} AND {label_col} = {actual})"
        ).alias(name)
        for name, predicted, actual in (
            ("tp", 1, 1),
            ("fp", 1, 0),
            ("tn", 0, 0),
            ("fn", 0, 1),
        )
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return sum aggregates that roll up finer-grained counts, preserving the column names."""
    return [F.sum(name).alias(name) for name in names]


def rate(name: str) -> Column:
    """Compute the named metric from the ``tp``, ``fp``, ``tn`` and ``fn`` columns."""
    return expr(_METRIC_EXPRS[name])


def metric_columns() -> dict[str, Column]:
    """Return all metrics by name, for ``withColumns``."""
    return {name: rate(name) for name in _METRIC_EXPRS}


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return Wilson score bounds for a proportion: null for zero trials, and exactly 0 or 1 at the extremes."""
    failures = trials - successes
    midpoint = successes + z * z / 2
    half_width = z * sqrt(try_divide(successes, trials) * failures + z * z / 4)
    input_guard = when(
        (successes < 0) | (failures < 0),
        raise_error("Successes must lie between 0 and the trials"),
    ).when(trials == 0, None)
    return (
        input_guard.when(successes == 0, 0.0).otherwise(
            (midpoint - half_width) / (trials + z * z)
        ),
        input_guard.when(failures == 0, 1.0).otherwise(
            (midpoint + half_width) / (trials + z * z)
        ),
    )


def gap_between_groups(rate_col: str, window: WindowSpec | None = None) -> Column:
    """Return the max minus min rate across groups; null for a single group or if any group's rate is null.

    This is an aggregate over one row per group, or a window expression if ``window`` is given.
    """
    num_groups, num_non_null, min_rate, max_rate = _group_extrema(rate_col, window)
    return when((num_groups > 1) & (num_non_null == num_groups), max_rate - min_rate)


def ratio_between_groups(rate_col: str, window: WindowSpec | None = None) -> Column:
    """Return the min/max rate ratio across groups; null for a single group or if the max is 0."""
    num_groups, _, min_rate, max_rate = _group_extrema(rate_col, window)
    return when(num_groups > 1, try_divide(min_rate, max_rate))


def _group_extrema(rate_col: str, window: WindowSpec | None) -> list[Column]:
    aggregates = [count("*"), count(rate_col), F.min(rate_col), F.max(rate_col)]
    return (
        aggregates
        if window is None
        else [aggregate.over(window) for aggregate in aggregates]
    )

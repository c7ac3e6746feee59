"""Imputation, capping, scaling and feature selection, fitted independently for each training set.

Each row has a ``scope`` and a ``fold``. A training set is all rows of a scope except one holdout
fold; holding out fold 0 excludes nothing. All training sets are fitted in the same few scans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, explode, expr, lit

from canvass.functions.features import CAPPED_FEATURES
from canvass.functions.rates import sum_columns
from canvass.models.terms import Term
from canvass.operators.quantiles import compute_order_statistics
from canvass.schema import require_columns
from canvass.sources.scratch import collect_at_most, materialize
from canvass.sources.tables import create_local_df

CAP_QUANTILE = 0.99
KEPT_PERCENTILE = 80
MAX_TRAINING_SETS = 1_000

# Trees split a feature only at the boundaries between this many equal-frequency bins.
TREE_BINS = 32
# Forests store the bin index in one byte.
MAX_TREE_BINS = 255

# Relative tolerance within which two F-statistics count as tied.
_F_TIE_TOLERANCE = 1e-9

_FEATURE_KEYS = ["scope", "left_out", "feature"]
_QUADRATURE = np.polynomial.legendre.leggauss(96)

TrainingSetKey = tuple[int, int]


@dataclass(frozen=True)
class FeatureStats:
    """Statistics for one feature in one training set. ``quantiles`` are unscaled values at evenly spaced levels."""

    term: Term
    anova_f: float | None
    quantiles: tuple[float, ...]

    @property
    def cuts(self) -> np.ndarray:
        """Candidate tree split thresholds for the scaled feature, just above each distinct quantile."""
        return np.unique(self.term.apply(np.array(self.quantiles))) + 1e-9


@dataclass(frozen=True)
class Preprocessing:
    """Per-feature statistics, in input order, and class counts for one training set."""

    features: dict[str, FeatureStats]
    positives: int
    negatives: int

    @property
    def rows(self) -> int:
        return self.positives + self.negatives

    def terms(self, names: Sequence[str]) -> tuple[Term, ...]:
        """Return the fitted transformations for the named features."""
        return tuple(self.features[name].term for name in names)

    def class_weights(self) -> tuple[float, float]:
        """Return balanced class weights as (non-responder, responder)."""
        if not (self.positives and self.negatives):
            raise ValueError(
                "A model needs both responders and non-responders among its training rows"
            )
        return self.rows / (2 * self.negatives), self.rows / (2 * self.positives)

    def ranks(self) -> dict[str, int]:
        """Rank the features that have an F-statistic, highest first from 1. Ties within tolerance share a rank."""
        f_values = {
            name: stats.anova_f
            for name, stats in self.features.items()
            if stats.anova_f is not None
        }
        return {
            name: 1
            + sum(other > f * (1 + _F_TIE_TOLERANCE) for other in f_values.values())
            for name, f in f_values.items()
        }

    def selected(self, percentile: int = KEPT_PERCENTILE) -> tuple[str, ...]:
        """Return the top ``percentile`` percent (rounded down) of non-constant features, in input order."""
        num_non_constant = sum(
            stats.term.spread > 0 for stats in self.features.values()
        )
        ranks = self.ranks()
        top_features = sorted(ranks, key=ranks.get)[
            : num_non_constant * percentile // 100
        ]
        return tuple(name for name in self.features if name in top_features)

    def report(self, percentile: int = KEPT_PERCENTILE) -> list[dict]:
        """Return one record per feature with its fitted parameters, ANOVA result and selection flag."""
        ranks = self.ranks()
        selected = self.selected(percentile)
        return [
            {
                **vars(stats.term),
                "passed_variance_filter": stats.term.spread > 0,
                "anova_f": stats.anova_f,
                "p_value": (
                    None
                    if stats.anova_f is None
                    else f_survival_function(stats.anova_f, self.rows - 2)
                ),
                "anova_rank": ranks.get(name),
                "selected": name in selected,
            }
            for name, stats in self.features.items()
        ]


REPORT_SCHEMA = (
    "feature string, fill double, cap double, mean double, spread double, "
    "passed_variance_filter boolean, anova_f double, p_value double, anova_rank int, selected boolean"
)


def explode_training_sets(df: DataFrame, holdout_folds: Sequence[int]) -> DataFrame:
    """Replicate each row for every training set it belongs to, identified by the ``left_out`` column."""
    return df.withColumn("left_out", explode(lit(list(holdout_folds)))).filter(
        "left_out != fold"
    )


def fit_preprocessing(
    df: DataFrame,
    features: Sequence[str],
    holdout_folds: Sequence[int],
    num_bins: int = 2,
) -> dict[TrainingSetKey, Preprocessing]:
    """Fit preprocessing for every non-empty training set, keyed by scope and holdout fold.

    Quantiles are stored at the boundaries between ``num_bins`` equal-frequency bins.
    """
    require_columns(df, ["scope", "fold", "response", *features])
    if not 2 <= num_bins <= MAX_TREE_BINS:
        raise ValueError(
            f"The number of bins must lie between 2 and {MAX_TREE_BINS}, not {num_bins}"
        )
    counts_df = _count_feature_values(df, features, holdout_folds)
    levels = [step / num_bins for step in range(1, num_bins)]
    order_stats = compute_order_statistics(
        counts_df,
        _FEATURE_KEYS,
        [0.5, *levels],
        weight="positives + negatives",
        filled_levels=[CAP_QUANTILE],
    )

    def get_fill_and_cap(key: tuple[int, int, int]) -> tuple[float, float | None]:
        is_capped = features[key[-1]] in CAPPED_FEATURES
        if key not in order_stats:
            return 0.0, 0.0 if is_capped else None
        fill = order_stats[key].quantile(0.5)
        return fill, (
            order_stats[key].filled_quantile(CAP_QUANTILE, fill) if is_capped else None
        )

    fill_cap_rows = [(*key, *get_fill_and_cap(key)) for key in order_stats]
    fill_cap_df = create_local_df(
        df.sparkSession,
        fill_cap_rows,
        "scope int, left_out int, feature int, fill double, cap double",
    )
    moments_df = (
        counts_df.join(broadcast(fill_cap_df), _FEATURE_KEYS, "left")
        .selectExpr("*", "if(value IS NULL, 0, least(value, cap) - fill) AS deviation")
        .groupBy(_FEATURE_KEYS)
        .agg(_class_moments("positives"), _class_moments("negatives"))
    )

    fitted: dict[TrainingSetKey, Preprocessing] = {}
    for row in sorted(
        collect_at_most(
            moments_df, MAX_TRAINING_SETS * len(features), "training sets and features"
        )
    ):
        key, name = row[: len(_FEATURE_KEYS)], features[row.feature]
        fill, cap = get_fill_and_cap(key)
        mean_offset, stddev, anova_f = _compute_anova([row.positives, row.negatives])
        quantiles = (
            tuple(order_stats[key].quantile(level) for level in levels)
            if key in order_stats
            else ()
        )
        preprocessing = fitted.setdefault(
            (row.scope, row.left_out),
            Preprocessing({}, row.positives.n, row.negatives.n),
        )
        preprocessing.features[name] = FeatureStats(
            Term(name, fill, fill + mean_offset, stddev, cap), anova_f, quantiles
        )
    return fitted


def f_survival_function(f: float, dof: int) -> float:
    """Return P(F > ``f``) for an F distribution with 1 and ``dof`` degrees of freedom.

    With F = dof * tan(angle)^2, the angle has a density proportional to cos(angle)^(dof - 1),
    which is smooth and narrow enough for Gauss-Legendre quadrature at any sample size.
    """
    nodes, weights = _QUADRATURE

    def integrate_tail(start: float) -> float:
        width = min(math.pi / 2 - start, 12 / math.sqrt(dof))
        angles = start + width * (nodes + 1) / 2
        return width * weights @ np.exp((1 - dof) / 2 * np.log1p(np.tan(angles) ** 2))

    return float(integrate_tail(math.atan(math.sqrt(f / dof))) / integrate_tail(0.0))


def _count_feature_values(
    df: DataFrame, features: Sequence[str], holdout_folds: Sequence[int]
) -> DataFrame:
    """Unpivot each training set into ``feature`` index and value rows with positive and negative counts."""
    unpivoted_df = df.selectExpr(
        "scope",
        "fold",
        "bigint(response) AS positives",
        "bigint(1 - response) AS negatives",
        f"posexplode(array({', '.join(f'double({name})' for name in features)})) AS (feature, value)",
    )
    if len(holdout_folds) == 1:
        return unpivoted_df.filter(f"fold != {holdout_folds[0]}").withColumn(
            "left_out", lit(holdout_folds[0])
        )
    # Pre-aggregate equal values so that overlapping training sets don't each read every unpivoted row.
    counts_df = unpivoted_df.groupBy("scope", "fold", "feature", "value").agg(
        *sum_columns("positives", "negatives")
    )
    return explode_training_sets(materialize(counts_df), holdout_folds)


def _class_moments(count_col: str) -> Column:
    """Aggregate one class's moments, centred on the median to keep the variance precise for large values."""
    return expr(f"""struct(
            sum({count_col}) AS n,
            sum({count_col} * deviation) AS total,
            sum({count_col} * deviation * deviation) AS squares,
            min(if({count_col} > 0, deviation, NULL)) AS lowest,
            max(if({count_col} > 0, deviation, NULL)) AS highest
        ) AS {count_col}""")


def _compute_anova(class_moments: Sequence[Row]) -> tuple[float, float, float | None]:
    """Return the mean's offset from the median, the population standard deviation and the ANOVA F-statistic."""
    classes = [moments for moments in class_moments if moments.n]
    num_rows = sum(moments.n for moments in classes)
    grand_mean = sum(moments.total for moments in classes) / num_rows
    if min(moments.lowest for moments in classes) == max(
        moments.highest for moments in classes
    ):
        return grand_mean, 0.0, None

    ss_within = sum(
        max(moments.squares - moments.total * moments.total / moments.n, 0.0)
        for moments in classes
        if moments.lowest < moments.highest
    )
    ss_between = sum(
        moments.n * (moments.total / moments.n - grand_mean) ** 2 for moments in classes
    )
    anova_f = None
    if len(classes) == 2 and num_rows > 2:
        anova_f = ss_between * (num_rows - 2) / ss_within if ss_within else math.inf
    return grand_mean, math.sqrt((ss_within + ss_between) / num_rows), anova_f

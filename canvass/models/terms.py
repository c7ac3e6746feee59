"""Fitted per-feature transformations that convert raw features into model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from canvass.functions.numeric import sql_double


@dataclass(frozen=True)
class Term:
    """Imputes missing values, optionally applies a cap and log1p, then standardises. Zero ``spread`` yields 0."""

    feature: str
    fill: float
    mean: float = 0.0
    spread: float = 1.0
    cap: float | None = None
    take_log: bool = False

    def sql(self, weight: float = 1.0) -> str:
        """Return a SQL expression for the transformed feature times ``weight``. It never evaluates to null."""
        if not self.spread:
            return "0D"
        expr = f"coalesce({self.feature}, {sql_double(self.fill)})"
        if self.cap is not None:
            expr = f"least({expr}, {sql_double(self.cap)})"
        if self.take_log:
            expr = f"coalesce(log1p({expr}), double('nan'))"
        return (
            f"(({expr} - {sql_double(self.mean)}) * {sql_double(weight / self.spread)})"
        )

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Transform a NumPy array, treating NaN as missing."""
        if not self.spread:
            return np.zeros(values.shape)
        values = np.where(np.isnan(values), self.fill, values)
        if self.cap is not None:
            values = np.minimum(values, self.cap)
        if self.take_log:
            values = np.log1p(values)
        return (values - self.mean) / self.spread


def inputs_sql(terms: Sequence[Term]) -> str:
    """Return a SQL expression for the array of transformed features."""
    return f"array({', '.join(term.sql() for term in terms)})"


def weighted_sum_sql(
    terms: Sequence[Term], weights: Sequence[float], intercept: float = 0.0
) -> str:
    """Return a SQL expression for ``intercept`` plus the weighted sum of the transformed features."""
    return f"({' + '.join([sql_double(intercept), *map(Term.sql, terms, weights)])})"


def apply_terms(terms: Sequence[Term], features: np.ndarray) -> np.ndarray:
    """Transform a feature matrix of shape (terms, customers) into model inputs."""
    return np.array(
        [term.apply(values) for term, values in zip(terms, features, strict=True)]
    )

"""Build feature tables from cleaned customer records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import least, lit

from canvass.functions.features import (
    COUNT_FEATURES,
    MODEL_FEATURES,
    SEGMENT_FEATURES,
    named,
    references_column,
)
from canvass.schema import PROFILE_COLUMNS, SNAPSHOT_DATE, require_columns


def get_source_columns(
    names: Iterable[str], definitions: Mapping[str, str] = MODEL_FEATURES
) -> list[str]:
    """The snapshot columns from which the named features are derived."""
    feature_sql = " ".join(definitions[name] for name in names)
    return [
        column for column in PROFILE_COLUMNS if references_column(feature_sql, column)
    ]


def model_features(
    customers: DataFrame,
    keep: Sequence[str] = ("customer_id",),
    names: Iterable[str] = tuple(MODEL_FEATURES),
    day: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Select the ``keep`` columns and the requested model features, computed as doubles as of ``day``."""
    names = list(names)
    require_columns(customers, [*keep, *get_source_columns(names)])
    return customers.selectExpr(*keep, *named(MODEL_FEATURES, names, day))


def segmentation_features(
    customers: DataFrame,
    keep: Sequence[str] = ("customer_id",),
    day: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Select the ``keep`` columns and the 13 segmentation features as of ``day``, without filtering rows."""
    require_columns(
        customers, [*keep, *get_source_columns(SEGMENT_FEATURES, SEGMENT_FEATURES)]
    )
    return customers.selectExpr(*keep, *named(SEGMENT_FEATURES, day=day))


def has_negative_count() -> Column:
    """Return a predicate for rows with a negative total or count feature, which cannot be log-transformed."""
    return least(lit(0.0), *COUNT_FEATURES) < 0


def require_finite(df: DataFrame, columns: Iterable[str], label: str) -> DataFrame:
    """Add a lazy assertion that fails the query if the columns contain NaN or infinity. Nulls are allowed.

    The check is a one-row generator because Spark would push a filter down and compute every column twice.
    """
    max_abs_sql = f"greatest(0D, {', '.join(f'abs({name})' for name in columns)})"
    assertion_sql = (
        f"assert_true({max_abs_sql} < double('inf'), '{label} must be finite')"
    )
    return df.selectExpr("*", f"explode(array({assertion_sql})) AS _checked").drop(
        "_checked"
    )

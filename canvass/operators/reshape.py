"""Unpivot columns into rows in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def unpivot_numeric(
    df: DataFrame,
    columns: Iterable[str],
    name_col: str = "feature",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to long format, returning the ``keep`` columns, the source column name in ``name_col``, and ``value``.

    Values are cast to double, and NaN becomes null. Exploding one plain array generates far less code than
    ``unpivot`` does for dozens of columns.
    """
    columns = list(columns)
    values_sql = ", ".join(f"double({column})" for column in columns)
    names_sql = ", ".join(f"'{column}'" for column in columns)
    return df.selectExpr(
        *keep, f"posexplode(array({values_sql})) AS (_place, value)"
    ).selectExpr(
        *keep,
        f"array({names_sql})[_place] AS {name_col}",
        "nanvl(value, NULL) AS value",
    )

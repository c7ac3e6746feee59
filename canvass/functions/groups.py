"""The five demographic attributes used in fairness audits of contact decisions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from canvass.functions.numeric import finite_or_null
from canvass.schema import SNAPSHOT_DATE

AUDIT_ATTRIBUTES = (
    "age_band",
    "income_quartile",
    "education",
    "children_at_home",
    "household",
)
AUDIT_SOURCE_COLUMNS = (
    "year_birth",
    "income",
    "education",
    "kidhome",
    "teenhome",
    "marital_status",
)

UNKNOWN = "Unknown"
WITH_CHILDREN = "Children at home"
WITHOUT_CHILDREN = "No children at home"

# Marital statuses by household type, and age bands mapped to their minimum age.
PARTNERED_STATUSES = ("Married", "Together")
UNPARTNERED_STATUSES = ("Single", "Divorced", "Widow", "Alone")
AGE_BANDS = {"Under 35": 0, "35–49": 35, "50–64": 50, "65+": 65}


def age_band(reference_date: date = SNAPSHOT_DATE) -> Column:
    """Return the age band as of the reference year, or Unknown for a missing or negative age."""
    band = lit(UNKNOWN)
    for label, min_age in AGE_BANDS.items():
        band = when(
            col("year_birth") <= reference_date.year - min_age, label
        ).otherwise(band)
    return band


def income_quartile(edges: Column) -> Column:
    """Bucket income into Q1 to Q4 using an array of three edges, each an inclusive upper bound."""
    income = finite_or_null(col("income"))
    return (
        when(income <= edges[0], "Q1")
        .when(income <= edges[1], "Q2")
        .when(income <= edges[2], "Q3")
        .when(income > edges[2], "Q4")
        .otherwise(UNKNOWN)
    )


def children_group() -> Column:
    """Return the children-at-home group used to adjust contact policies, or Unknown if either count is null."""
    num_children = col("kidhome").cast("bigint") + col("teenhome")
    return (
        when(num_children > 0, WITH_CHILDREN)
        .when(num_children <= 0, WITHOUT_CHILDREN)
        .otherwise(UNKNOWN)
    )


def household() -> Column:
    """Map marital status to Partnered or Not partnered; unrecognised values are Unknown, not assumed single."""
    status = col("marital_status")
    return (
        when(status.isin(*PARTNERED_STATUSES), "Partnered")
        .when(status.isin(*UNPARTNERED_STATUSES), "Not partnered")
        .otherwise(UNKNOWN)
    )


def edges_literal(edges: Sequence[float] | None) -> Column:
    """Return the inner quartile edges as an array literal. Accepts three inner edges, all five, or None (null)."""
    if edges is None:
        return lit(None).cast("array<double>")
    inner_edges = [float(edge) for edge in (edges[1:4] if len(edges) == 5 else edges)]
    if (
        len(inner_edges) != 3
        or inner_edges != sorted(inner_edges)
        or not all(map(math.isfinite, inner_edges))
    ):
        raise ValueError(
            f"Income edges must be three or five finite numbers that never fall: {edges}"
        )
    return lit(inner_edges)


def audit_attributes(
    income_edges: Column, reference_date: date = SNAPSHOT_DATE
) -> dict[str, Column]:
    """Return all five audit attributes by name, for ``withColumns``. The values are never null."""
    return {
        "age_band": age_band(reference_date),
        "income_quartile": income_quartile(income_edges),
        "education": coalesce("education", lit(UNKNOWN)),
        "children_at_home": children_group(),
        "household": household(),
    }

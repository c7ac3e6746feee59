"""Feature definitions as SQL expressions over a cleaned customer record.

Inputs are cast to double first to avoid integer overflow. ``{day}`` is a placeholder
for the reference date.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date

from canvass.functions.groups import PARTNERED_STATUSES
from canvass.schema import (
    ACCEPTANCE_COLUMNS,
    PURCHASE_COLUMNS,
    SNAPSHOT_DATE,
    SPEND_COLUMNS,
)

# Education levels that are one-hot encoded.
EDUCATION_LEVELS = ("Basic", "2n Cycle", "Graduation", "Master", "PhD")


def _cast_exprs(*columns: str) -> dict[str, str]:
    return {name: f"double({name})" for name in columns}


def _flag_expr(condition: str) -> str:
    return f"if({condition}, 1D, 0D)"


def _sum_expr(columns: Iterable[str]) -> str:
    """Build a SQL sum of the columns that treats null as 0."""
    return "(" + " + ".join(f"double(coalesce({name}, 0))" for name in columns) + ")"


def _nullable_sum_expr(columns: Iterable[str]) -> str:
    """Build a SQL sum that ignores nulls and is null when all columns are null."""
    return f"if(coalesce({', '.join(columns)}) IS NULL, NULL, {_sum_expr(columns)})"


def _ratio_expr(numerator: str, denominator: str) -> str:
    return f"if({denominator} = 0, 0D, try_divide({numerator}, {denominator}))"


_AGE_EXPR = "{day.year} - double(year_birth)"
_TENURE_EXPR = "double(datediff(DATE'{day}', dt_customer))"
_CHILDREN_EXPR = "(double(kidhome) + double(teenhome))"
_HAS_PARTNER_EXPR = _flag_expr(f"marital_status IN {PARTNERED_STATUSES}")
_TOTAL_SPEND_EXPR = _sum_expr(SPEND_COLUMNS)
_TOTAL_PURCHASES_EXPR = _sum_expr(PURCHASE_COLUMNS)

# Response model features. Ratios named "proxy" combine values that may cover different time periods.
MODEL_FEATURES = {
    **_cast_exprs(
        "income", "recency", "complain", "num_deals_purchases", "num_web_visits_month"
    ),
    **_cast_exprs(*SPEND_COLUMNS, *PURCHASE_COLUMNS, *ACCEPTANCE_COLUMNS),
    "income_missing": _flag_expr("income IS NULL"),
    "age": _AGE_EXPR,
    "tenure_days": _TENURE_EXPR,
    "children_at_home": _CHILDREN_EXPR,
    "has_children_at_home": _flag_expr(f"{_CHILDREN_EXPR} > 0"),
    "has_partner": _HAS_PARTNER_EXPR,
    "household_size_proxy": f"1 + {_HAS_PARTNER_EXPR} + {_CHILDREN_EXPR}",
    "total_spend": _TOTAL_SPEND_EXPR,
    "total_purchases": _TOTAL_PURCHASES_EXPR,
    "spend_per_recorded_purchase": f"try_divide({_TOTAL_SPEND_EXPR}, {_TOTAL_PURCHASES_EXPR})",
    "no_recorded_purchases": _flag_expr(f"{_TOTAL_PURCHASES_EXPR} = 0"),
    "deal_share_proxy": f"try_divide(num_deals_purchases, {_TOTAL_PURCHASES_EXPR})",
    "web_share": f"try_divide(num_web_purchases, {_TOTAL_PURCHASES_EXPR})",
    "wine_share": f"try_divide(mnt_wines, {_TOTAL_SPEND_EXPR})",
    "meat_share": f"try_divide(mnt_meat_products, {_TOTAL_SPEND_EXPR})",
    "prev_accepted": _sum_expr(ACCEPTANCE_COLUMNS),
    "spend_to_income_proxy": f"try_divide({_TOTAL_SPEND_EXPR}, income)",
    **{
        f"education_{level.lower().replace(' ', '_')}": _flag_expr(
            f"education = '{level}'"
        )
        for level in EDUCATION_LEVELS
    },
    "education_unknown": f"1 - {_flag_expr(f'education IN {EDUCATION_LEVELS}')}",
    "marital_unknown": _flag_expr("marital_status = 'Unknown'"),
}

# Long-tailed model features that are clipped to an upper bound fitted on the training rows.
CAPPED_FEATURES = (
    "income",
    "spend_per_recorded_purchase",
    "deal_share_proxy",
    "spend_to_income_proxy",
)

# Model features derived from previous campaigns, which may be unavailable at scoring time.
HISTORY_FEATURES = (*ACCEPTANCE_COLUMNS, "prev_accepted")

# Model features whose distributions are plotted and monitored for drift.
HEADLINE_FEATURES = (
    "income",
    "age",
    "recency",
    "tenure_days",
    "total_spend",
    "total_purchases",
    "spend_per_recorded_purchase",
    "num_web_visits_month",
)

# Segmentation features, which exclude campaign outcomes. The age column name is the same for
# every reference date, to stay compatible with saved segmenters.
SEGMENT_FEATURES = {
    "income": "double(income)",
    "age_2014": _AGE_EXPR,
    "recency": "double(recency)",
    "tenure_days": _TENURE_EXPR,
    "total_spend": _nullable_sum_expr(SPEND_COLUMNS),
    "total_purchases": _nullable_sum_expr(PURCHASE_COLUMNS),
    "children_at_home": _CHILDREN_EXPR,
    **_cast_exprs("num_deals_purchases", "num_web_visits_month"),
    "wine_spend_share": _ratio_expr("mnt_wines", _nullable_sum_expr(SPEND_COLUMNS)),
    "meat_spend_share": _ratio_expr(
        "mnt_meat_products", _nullable_sum_expr(SPEND_COLUMNS)
    ),
    "web_purchase_share": _ratio_expr(
        "num_web_purchases", _nullable_sum_expr(PURCHASE_COLUMNS)
    ),
    "catalog_purchase_share": _ratio_expr(
        "num_catalog_purchases", _nullable_sum_expr(PURCHASE_COLUMNS)
    ),
}

# Segmentation totals and counts that must be non-negative, and all features transformed with log1p.
COUNT_FEATURES = (
    "total_spend",
    "total_purchases",
    "num_deals_purchases",
    "num_web_visits_month",
)
LOG_TRANSFORMED_FEATURES = ("income", "tenure_days", *COUNT_FEATURES)


def named(
    definitions: Mapping[str, str],
    names: Iterable[str] | None = None,
    day: date = SNAPSHOT_DATE,
) -> list[str]:
    """Return aliased ``selectExpr`` expressions for the given features (default: all) as of ``day``."""
    return [
        f"{definitions[name].format(day=day)} AS {name}"
        for name in (definitions if names is None else names)
    ]


def references_column(definition: str, column: str) -> bool:
    """Return whether a feature definition references the given source column."""
    return re.search(rf"\b{column}\b", definition) is not None

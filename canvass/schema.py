"""Column names, schemas and constants for the customer snapshot."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

# Default as-of date of a snapshot, unless its rules override it.
SNAPSHOT_DATE = date(2014, 6, 30)
DEFAULT_SEED = 42

PRODUCT_FAMILIES = (
    "wines",
    "fruits",
    "meat_products",
    "fish_products",
    "sweet_products",
    "gold_prods",
)
CHANNELS = ("web", "catalog", "store")
SPEND_COLUMNS = tuple(f"mnt_{family}" for family in PRODUCT_FAMILIES)
PURCHASE_COLUMNS = tuple(f"num_{channel}_purchases" for channel in CHANNELS)
ACCEPTANCE_COLUMNS = tuple(f"accepted_cmp{number}" for number in range(1, 6))

# The 29 snapshot columns and their types, in the column order of the delivered files.
SNAPSHOT_TYPES = {
    "customer_id": "bigint",
    "year_birth": "int",
    "education": "string",
    "marital_status": "string",
    "income": "double",
    "kidhome": "int",
    "teenhome": "int",
    "dt_customer": "string",
    "recency": "int",
    **dict.fromkeys(SPEND_COLUMNS, "bigint"),
    "num_deals_purchases": "int",
    **dict.fromkeys(PURCHASE_COLUMNS, "int"),
    "num_web_visits_month": "int",
    "accepted_cmp3": "int",
    "accepted_cmp4": "int",
    "accepted_cmp5": "int",
    "accepted_cmp1": "int",
    "accepted_cmp2": "int",
    "complain": "int",
    "z_cost_contact": "int",
    "z_revenue": "int",
    "response": "int",
}
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_TYPES)

# Columns allowed as model inputs: everything except the id, the label and the scenario constants.
PROFILE_COLUMNS = tuple(
    name
    for name in SNAPSHOT_COLUMNS
    if name not in ("customer_id", "response", "z_cost_contact", "z_revenue")
)

REQUEST_TYPES = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "customer_id": "bigint",
    **{name: SNAPSHOT_TYPES[name] for name in PROFILE_COLUMNS},
}

DECISION_TYPES = {
    "decision_id": "bigint",
    "campaign_id": "bigint",
    "customer_id": "bigint",
    "decided_at": "timestamp_ntz",
    "score": "double",
    "contacted": "int",
    "response": "int",
}

# The splits a customer can be assigned to within an outer fold.
FIT = "fit"
POLICY_VALIDATION = "policy_validation"
OUTER_TEST = "outer_test"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns missing from the DataFrame."""
    missing = sorted(set(required).difference(df.columns))
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")

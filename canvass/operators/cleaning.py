"""Filter, normalise and deduplicate the raw customer snapshot, and assign profile groups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import IntegralType, StringType

from canvass.functions.eligibility import (
    AGE_INELIGIBLE,
    BAD_DATE,
    FUTURE_DATE,
    INCOME_INELIGIBLE,
    EligibilityRules,
    parse_day_month_year,
    recode_marital_status,
)
from canvass.functions.numeric import hash_bucket, nan_to_null
from canvass.schema import PROFILE_COLUMNS, SNAPSHOT_COLUMNS, require_columns

_RULE_COLUMNS = ("year_birth", "income", "dt_customer", "marital_status")


def screen(
    records: DataFrame, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Normalise every record and add ``refusal``: the first eligibility rule it fails, or null.

    This is stateless and drops no rows, so it also works on streaming DataFrames.
    """
    require_columns(records, PROFILE_COLUMNS)
    return records.withColumns(
        {
            **_normalised_columns(records),
            "refusal": rules.refusal(_parse_enrolment_date(records)),
        }
    )


def clean_customers(
    raw: DataFrame,
    columns: Iterable[str] = SNAPSHOT_COLUMNS,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Return normalised, deduplicated eligible records with ``customer_id`` and the given columns.

    A customer's records are exact duplicates, so selecting only the columns a job needs returns the
    same customers with a narrower scan and shuffle.
    """
    columns = list(dict.fromkeys(["customer_id", *columns]))
    require_columns(raw, [*columns, *_RULE_COLUMNS])
    is_eligible = (
        rules.passes_age()
        & rules.passes_income()
        & rules.passes_date(_parse_enrolment_date(raw))
    )
    return (
        raw.filter(is_eligible)
        .withColumns(_normalised_columns(raw))
        .selectExpr(*columns)
        .distinct()
    )


def with_profile_groups(customers: DataFrame) -> DataFrame:
    """Add ``profile_group``: the minimum ``customer_id`` among customers with identical profiles.

    A profile excludes the response, so identical profiles with conflicting labels share a group. Only
    profiles shared by several customers are joined back, and the join key is salted to mitigate skew.
    """
    require_columns(customers, ["customer_id", *PROFILE_COLUMNS])
    digest_cols = profile_digest(customers)
    salted_df = customers.withColumns(
        {**digest_cols, "_salt": customer_join_salt(customers)}
    )
    shared_profiles_df = (
        salted_df.groupBy(*digest_cols, "_salt")
        .agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
        .withColumn("_leader", F.min("first").over(Window.partitionBy(*digest_cols)))
        .filter("last > _leader")
        .select(*digest_cols, "_salt", "_leader")
    )
    return salted_df.join(
        shared_profiles_df, [*digest_cols, "_salt"], "left"
    ).selectExpr(*customers.columns, "coalesce(_leader, customer_id) AS profile_group")


def profile_digest(customers: DataFrame) -> dict[str, Column]:
    """Return two hash columns, keyed by name, that together identify a cleaned customer's profile."""
    return _digest_columns(customers, PROFILE_COLUMNS)


def customer_join_salt(customers: DataFrame) -> Column:
    """Return a join key salt that spreads a skewed group's customers across all shuffle partitions."""
    num_partitions = int(
        customers.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return hash_bucket(4 * num_partitions, 0, "customer_id")


def clean(raw: DataFrame, rules: EligibilityRules = EligibilityRules()) -> DataFrame:
    """The eligible customers with all snapshot columns and ``profile_group``."""
    return with_profile_groups(clean_customers(raw, rules=rules))


def find_invalid_date_records(
    raw: DataFrame, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Return the distinct raw records that fail only date validation, with a ``reason`` column."""
    require_columns(raw, _RULE_COLUMNS)
    flagged_df = raw.withColumn("reason", rules.refusal(_parse_enrolment_date(raw)))
    return flagged_df.filter(col("reason").isin(BAD_DATE, FUTURE_DATE)).distinct()


def compute_cleaning_funnel(
    raw: DataFrame, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Count the rows remaining after each cleaning step, in one scan that shuffles hashes instead of full records."""
    require_columns(raw, SNAPSHOT_COLUMNS)
    dedup_keys = {
        **_digest_columns(raw, SNAPSHOT_COLUMNS),
        "refusal": coalesce(rules.refusal(_parse_enrolment_date(raw)), lit("")),
    }
    deduplicated_df = (
        raw.withColumn("income", nan_to_null("income"))
        .withColumns(dedup_keys)
        .groupBy("customer_id", *dedup_keys)
        .agg(count("*").alias("copies"))
    )
    step_counts = {
        "raw": coalesce(F.sum("copies"), lit(0)),
        "distinct": count("*"),
        "birth_year": count_if(col("refusal") != AGE_INELIGIBLE),
        "income": count_if(~col("refusal").isin(AGE_INELIGIBLE, INCOME_INELIGIBLE)),
        "eligible": count_if(col("refusal") == ""),
    }
    step_structs = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            remaining.alias("rows_remaining"),
        )
        for step_no, (step, remaining) in enumerate(step_counts.items(), start=1)
    ]
    return deduplicated_df.agg(array(step_structs).alias("log")).select(inline("log"))


def _digest_columns(records: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Hash the columns to a 128-bit digest; the probability of any collision among a trillion records is 1e-15.

    ``xxhash64`` skips nulls, so a null flag for each column is included in the hash.
    """
    null_flags = ", ".join(f"{name} IS NULL" for name in columns)
    integer_cols = [
        name
        for name in columns
        if isinstance(records.schema[name].dataType, IntegralType)
    ]
    other_cols_sql = ", ".join(name for name in columns if name not in integer_cols)
    hash_args = (
        f"array({null_flags}), array({', '.join(integer_cols)}), {other_cols_sql}"
    )
    return {
        f"_digest_{seed}": expr(f"xxhash64({seed}, {hash_args})") for seed in (1, 2)
    }


def _parse_enrolment_date(records: DataFrame) -> Column:
    raw_date = col("dt_customer")
    is_string = isinstance(records.schema["dt_customer"].dataType, StringType)
    return parse_day_month_year(raw_date) if is_string else raw_date.cast("date")


def _normalised_columns(records: DataFrame) -> dict[str, Column]:
    return {
        "income": nan_to_null("income"),
        "dt_customer": _parse_enrolment_date(records),
        "marital_status": recode_marital_status(col("marital_status")),
    }

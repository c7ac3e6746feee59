"""Shared readers that build job inputs from a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from canvass.functions.eligibility import EligibilityRules
from canvass.functions.features import MODEL_FEATURES, SEGMENT_FEATURES
from canvass.functions.groups import AUDIT_SOURCE_COLUMNS, AUDIT_ATTRIBUTES
from canvass.models.training import TrainingSets, build_training_rows
from canvass.operators.cleaning import clean_customers, with_profile_groups
from canvass.operators.fairness import income_edges, with_audit_groups
from canvass.operators.features import (
    has_negative_count,
    model_features,
    segmentation_features,
    get_source_columns,
)
from canvass.operators.splits import HASH_FOLDS, hash_fold
from canvass.schema import PROFILE_COLUMNS
from canvass.sources.scratch import materialize
from canvass.sources.tables import read_table


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled customer records."""
    return read_table(spark, data_dir, "campaign_customers")


def read_customers(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Read the IDs and given columns of eligible customers."""
    return clean_customers(read_snapshot(spark, data_dir), columns)


def read_grouped_customers(
    spark: SparkSession, data_dir: str, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Read eligible customers with their profile columns, ``response`` and ``profile_group``."""
    raw_df = read_snapshot(spark, data_dir)
    return with_profile_groups(
        clean_customers(raw_df, [*PROFILE_COLUMNS, "response"], rules)
    )


def read_audited_customers(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read eligible customers' IDs, extra columns and audit groups, using this population's income quartiles."""
    customers = materialize(
        read_customers(spark, data_dir, [*extra_columns, *AUDIT_SOURCE_COLUMNS])
    )
    return with_audit_groups(customers, income_edges(customers)).select(
        "customer_id", *extra_columns, *AUDIT_ATTRIBUTES
    )


def read_hash_fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read eligible customers as training rows, each assigned to its deterministic hash fold."""
    return build_training_rows(read_grouped_customers(spark, data_dir), hash_fold())


def build_hash_fold_training_sets(
    spark: SparkSession,
    data_dir: str,
    held_out_folds: Sequence[int] = HASH_FOLDS,
    bins: int = 2,
) -> TrainingSets:
    """Build training sets from the hash-fold rows, fitting preprocessing with each given fold held out."""
    return TrainingSets.learn(
        read_hash_fold_rows(spark, data_dir), MODEL_FEATURES, held_out_folds, bins
    )


def read_model_features(
    spark: SparkSession,
    data_dir: str,
    feature_names: Sequence[str] = tuple(MODEL_FEATURES),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read eligible customers' IDs, extra columns and named features, pruning unused source columns."""
    customers = read_customers(
        spark, data_dir, [*extra_columns, *get_source_columns(feature_names)]
    )
    return model_features(customers, ["customer_id", *extra_columns], feature_names)


def read_segment_candidates(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the IDs, extra columns and segmentation features of all eligible customers."""
    customers = read_customers(
        spark,
        data_dir,
        [*extra_columns, *get_source_columns(SEGMENT_FEATURES, SEGMENT_FEATURES)],
    )
    return segmentation_features(customers, ["customer_id", *extra_columns])


def read_segment_features(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the segment candidates, excluding those that cannot be segmented due to a negative total or count."""
    return read_segment_candidates(spark, data_dir, extra_columns).filter(
        ~has_negative_count()
    )

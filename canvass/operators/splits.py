"""Stratified group splits that keep customers with identical profiles together.

Profile groups are stratified by response rate and hashed into a few thousand buckets (the ``lot``
column). Only per-bucket class counts are collected to the driver, where buckets are assigned to
balanced splits. The resulting plan is broadcast-joined back to the customers. No split sorts the
customers, and nested splits reuse the same buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from canvass.functions.numeric import hash_bucket
from canvass.operators.cleaning import customer_join_salt
from canvass.operators.ranking import class_count_aggs
from canvass.schema import (
    DEFAULT_SEED,
    FIT,
    OUTER_TEST,
    POLICY_VALIDATION,
    require_columns,
)
from canvass.sources.scratch import materialize
from canvass.sources.tables import create_local_df

FOLDS = 5
INNER_FOLDS = 3
VALIDATION_SPLITS = 5
HASH_FOLDS = tuple(range(1, FOLDS + 1))

# There are five strata: no responders, only responders, and three response-rate bands for mixed groups.
BUCKETS_PER_STRATUM = 1024
_SPLIT_PLAN_SCHEMA = "lot int, fold int, split_role string, inner_fold int"


def hash_fold(folds: int = FOLDS) -> Column:
    """Return a deterministic fold from 1 to ``folds`` that depends only on ``profile_group``."""
    return (pmod("profile_group", lit(folds)) + 1).cast("int")


@dataclass(frozen=True)
class StratifiedBuckets:
    """Customers with their bucket ID (``lot``), plus each bucket's ``negatives`` and ``positives`` counts."""

    customers: DataFrame
    counts: pd.DataFrame

    @classmethod
    def of(
        cls, customers: DataFrame, seed: int, min_buckets: int = FOLDS
    ) -> StratifiedBuckets:
        """Hash profile groups into buckets, rehashing if collisions leave fewer than ``min_buckets``."""
        require_columns(customers, ["customer_id", "profile_group", "response"])
        stratified = materialize(_with_stratum(customers))
        for attempt in count():
            bucket_offset = hash_bucket(
                BUCKETS_PER_STRATUM, seed, lit(attempt), "profile_group"
            )
            bucketed = stratified.withColumn(
                "lot", col("_stratum") * BUCKETS_PER_STRATUM + bucket_offset
            )
            has_collision = expr("min(profile_group) < max(profile_group) AS shared")
            counts = (
                bucketed.groupBy("lot")
                .agg(*class_count_aggs(), has_collision)
                .toArrow()
                .to_pandas()
            )
            if len(counts) >= min_buckets or not counts["shared"].any():
                return cls(
                    bucketed.drop("_stratum"),
                    counts.set_index("lot").sort_index().drop(columns="shared"),
                )

    def assign(self, plan: Sequence[tuple], schema: str) -> DataFrame:
        """Broadcast-join a split plan with a few rows per bucket to the customers."""
        plan_df = broadcast(create_local_df(self.customers.sparkSession, plan, schema))
        return self.customers.join(plan_df, "lot").drop("lot")


def assign_buckets_to_splits(
    counts: pd.DataFrame, num_splits: int, seed: int
) -> pd.Series:
    """Assign each bucket to a split from 1 to ``num_splits``, distributing both classes evenly.

    Buckets are processed in descending weight order, with a seeded shuffle among similar weights.
    Each is greedily assigned to the split with the lowest share of the classes the bucket contains.
    """
    class_shares = (counts / counts.sum().clip(lower=1)).to_numpy(dtype=float)
    rng = np.random.default_rng(seed)
    order = np.lexsort(
        (rng.random(len(class_shares)), -np.floor(np.log2(class_shares.sum(axis=1))))
    )
    labels = rng.permutation(num_splits) + 1
    loads = np.zeros((num_splits, class_shares.shape[1]))
    assignments = np.zeros(len(class_shares), dtype=int)
    for i, bucket_idx in enumerate(order):
        split_idx = i if i < num_splits else (loads @ class_shares[bucket_idx]).argmin()
        loads[split_idx] += class_shares[bucket_idx]
        assignments[bucket_idx] = labels[split_idx]
    return pd.Series(assignments, counts.index)


def assign_group_folds(
    customers: DataFrame, folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified ``fold`` column from 1 to ``folds``, keeping each profile group in one fold."""
    buckets = StratifiedBuckets.of(customers, seed, folds)
    return buckets.assign(
        list(assign_buckets_to_splits(buckets.counts, folds, seed).items()),
        "lot int, fold int",
    )


def assign_validation_split(
    customers: DataFrame, inner_folds: int = INNER_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_role`` (20% policy validation, 80% fit) and an ``inner_fold`` for the fit rows.

    ``fold`` is 0 in all rows, so the result has the same schema as a nested split with one fold.
    """
    buckets = StratifiedBuckets.of(customers, seed, VALIDATION_SPLITS)
    return buckets.assign(
        _plan_development_split(buckets.counts, 0, inner_folds, seed),
        _SPLIT_PLAN_SCHEMA,
    )


def assign_nested_split(
    customers: DataFrame,
    folds: int = FOLDS,
    inner_folds: int = INNER_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per customer and outer ``fold``, with its ``split_role`` and ``inner_fold``."""
    buckets = StratifiedBuckets.of(customers, seed, folds)
    test_folds = assign_buckets_to_splits(buckets.counts, folds, seed)
    plan = []
    for fold in range(1, folds + 1):
        plan += [
            (bucket, fold, OUTER_TEST, None)
            for bucket in test_folds.index[test_folds == fold]
        ]
        plan += _plan_development_split(
            buckets.counts[test_folds != fold], fold, inner_folds, seed + fold
        )
    return buckets.assign(plan, _SPLIT_PLAN_SCHEMA)


def require_no_group_leakage(
    split_df: DataFrame, split_columns: Sequence[str], keys: Sequence[str] = ()
) -> None:
    """Raise ValueError if rows with the same ``keys`` and profile group differ in ``split_columns``."""
    split_hash = xxhash64(*split_columns)
    leaking_groups = (
        split_df.groupBy(*keys, "profile_group")
        .agg((F.min(split_hash) < F.max(split_hash)).alias("torn"))
        .where("torn")
    )
    example = leaking_groups.agg(F.min("profile_group")).first()[0]
    if example is not None:
        raise ValueError(f"Profile group {example} lies on both sides of a split")


def _plan_development_split(
    counts: pd.DataFrame, fold: int, inner_folds: int, seed: int
) -> list[tuple]:
    is_validation = assign_buckets_to_splits(counts, VALIDATION_SPLITS, seed) == 1
    inner_assignments = assign_buckets_to_splits(
        counts[~is_validation], inner_folds, seed
    )
    return [
        *(
            (bucket, fold, POLICY_VALIDATION, None)
            for bucket in counts.index[is_validation]
        ),
        *(
            (bucket, fold, FIT, inner_fold)
            for bucket, inner_fold in inner_assignments.items()
        ),
    ]


def _with_stratum(customers: DataFrame) -> DataFrame:
    """Add ``_stratum``, joining back only the few mixed-response groups and salting the join to avoid skew."""
    salted = customers.withColumn("_salt", customer_join_salt(customers))
    group_window = Window.partitionBy("profile_group")
    mixed_groups = (
        salted.groupBy("profile_group", "_salt")
        .agg(*class_count_aggs())
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(group_window)
                for name in ("positives", "negatives")
            }
        )
        .where("all_positives > 0 AND all_negatives > 0")
        .selectExpr(
            "profile_group",
            "_salt",
            "ceil(3 * all_positives / (all_positives + all_negatives)) AS mix",
        )
    )
    return salted.join(mixed_groups, ["profile_group", "_salt"], "left").selectExpr(
        *customers.columns, "int(coalesce(mix, 4 * response)) AS _stratum"
    )

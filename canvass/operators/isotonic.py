"""Isotonic calibration: a monotonic least-squares mapping from scores to response rates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size


def fit_isotonic_mappings(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a mapping per key and return its breakpoints as sorted ``scores`` and ``probabilities`` arrays.

    Uses the pool adjacent violators algorithm (PAVA), whose result does not depend on merge order. Each
    task therefore pools its own score range, and only the resulting pools are shuffled by key. Pools
    within a range have distinct rates, so a range of n rows yields at most about n^(2/3) of them.
    """
    keys = list(keys)

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (
                _pool_adjacent_violators(group) for _, group in batch.groupby(keys)
            )

    def compute_breakpoints(key: tuple, pools: pd.DataFrame) -> pd.DataFrame:
        pools = _pool_adjacent_violators(pools.sort_values("low"))
        scores, indices = np.unique(
            pools[["low", "high"]].to_numpy(), return_index=True
        )
        return pd.DataFrame(
            [(*key, scores, (pools["positives"] / pools["n"]).to_numpy()[indices // 2])]
        )

    score_counts = df.groupBy(*keys, col("score").alias("low")).agg(
        F.max("score").alias("high"),
        count("*").alias("n"),
        F.sum("response").alias("positives"),
    )
    sorted_counts = score_counts.repartitionByRange(*keys, "low").sortWithinPartitions(
        *keys, "low"
    )
    pools = sorted_counts.mapInPandas(pool_partition, score_counts.schema)
    array_exprs = (
        f"cast(NULL AS array<double>) AS {name}" for name in ("scores", "probabilities")
    )
    return pools.groupBy(keys).applyInPandas(
        compute_breakpoints, df.selectExpr(*keys, *array_exprs).schema
    )


def apply_isotonic_mappings(
    df: DataFrame, mappings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a calibrated ``probability`` by interpolating linearly between the stored breakpoints.

    Out-of-range scores are clipped to the nearest breakpoint. Keys without a mapping get null.
    """
    max_breakpoints = mappings.agg(F.max(size("scores"))).first()[0] or 1
    # Unrolled binary search: "_at" ends as the index of the last breakpoint <= score, or 0 if there is none.
    search_df = df.join(mappings, list(keys), "left").withColumn("_at", lit(0))
    for stride in (2**power for power in reversed(range(max_breakpoints.bit_length()))):
        next_index_sql = (
            f"if(get(scores, _at + {stride}) <= score, _at + {stride}, _at)"
        )
        search_df = search_df.withColumn("_at", expr(next_index_sql))
    fraction_sql = "greatest(try_divide(score - scores[_at], get(scores, _at + 1) - scores[_at]), 0)"
    increment_sql = f"coalesce({fraction_sql} * (get(probabilities, _at + 1) - probabilities[_at]), 0)"
    return search_df.selectExpr(
        *df.columns, f"probabilities[_at] + {increment_sql} AS probability"
    )


def _pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent sorted pools until their response rates are strictly increasing."""
    counts = pools["n"].to_numpy()
    positives = pools["positives"].to_numpy()
    starts = np.arange(len(pools))
    while len(
        boundaries := np.flatnonzero(np.diff(positives / counts, prepend=-1) > 0)
    ) < len(starts):
        counts = np.add.reduceat(counts, boundaries)
        positives = np.add.reduceat(positives, boundaries)
        starts = starts[boundaries]
    high = np.maximum.reduceat(pools["high"].to_numpy(), starts)
    return pools.iloc[starts].assign(high=high, n=counts, positives=positives)

"""Exact quantiles that, unlike Spark's ``percentile``, do not collect all of a key's values in one task.

The first scan builds a histogram of narrow buckets to find the bucket containing each target rank.
Each later scan counts only the values in unresolved buckets, using finer sub-buckets. Two or three
scans are enough for any table. Only counts are shuffled, so a hot key or bucket causes no task
skew, and only the buckets containing a target rank are collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    expr,
    floor,
    when,
)

from canvass.functions.numeric import sql_double
from canvass.sources.scratch import collect_at_most
from canvass.sources.tables import create_local_df

QUARTILES = (0.25, 0.5, 0.75)
MAX_RANKS = 1_000_000
PARTS_PER_SCAN = 65_536

# Log-scale buckets about 0.2% wide; fewer than a million of them cover the full range of doubles.
_BUCKET_SQL = "int(rint(signum(value) * least(log1p(abs(value)), 710) * 512))"


@dataclass(frozen=True)
class OrderStatistics:
    """Counts of ``known`` and ``missing`` values for one key, with ``at`` mapping selected ranks to known values."""

    known: int
    missing: int
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, level: float) -> float:
        """Return the linearly interpolated quantile of the non-missing values."""
        return _interpolate(self.at.__getitem__, level * (self.known - 1))

    def filled_quantile(self, level: float, fill: float) -> float:
        """Return the quantile after imputing missing values with ``fill``."""

        def get_imputed_value(rank: int) -> float:
            return min(
                max(fill, self.at.get(rank - self.missing, -math.inf)),
                self.at.get(rank, math.inf),
            )

        return _interpolate(get_imputed_value, level * (self.known + self.missing - 1))


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[float],
    value_col: str = "value",
    weight: str | None = None,
    filled_levels: Sequence[float] = (),
) -> dict[tuple, OrderStatistics]:
    """Compute the order statistics needed for the given quantile levels, for each key that has values.

    ``weight`` names a column of frequency weights. Null and NaN are treated as missing values.
    Keys must not be null.
    """
    bucketed_df = (
        rows.selectExpr(
            *keys,
            f"nanvl(double({value_col}), NULL) AS value",
            f"bigint({weight or 1}) AS weight",
        )
        .filter("weight > 0")
        .selectExpr("*", f"{_BUCKET_SQL} AS band")
    )
    positions = [f"{sql_double(level)} * (known - 1)" for level in levels]
    for level in filled_levels:
        positions += [
            f"{sql_double(level)} * (known + missing - 1) - {offset}"
            for offset in ("0", "missing")
        ]

    def collect_rank_buckets(buckets: DataFrame, *extra_cols: str) -> list:
        matching_df = buckets.filter(
            "band IS NOT NULL AND rank >= below AND rank < below + size"
        )
        projected_df = matching_df.selectExpr(
            *keys, "band", "low", "high", "below", "size", "rank", *extra_cols
        )
        return collect_at_most(
            projected_df, MAX_RANKS, "ranks over all keys and levels"
        )

    rank_buckets = collect_rank_buckets(
        _find_rank_buckets(bucketed_df, keys, positions), "known", "missing"
    )
    stats_by_key = {
        row[: len(keys)]: OrderStatistics(row.known, row.missing)
        for row in rank_buckets
    }
    while True:
        unresolved_ranges = defaultdict(list)
        for row in rank_buckets:
            key, (bucket, low, high, count_below, size, rank, *_) = (
                row[: len(keys)],
                row[len(keys) :],
            )
            if low == high or rank == count_below:
                stats_by_key[key].at[rank] = low
            else:
                unresolved_ranges[*key, bucket, low, high, count_below, size].append(
                    rank
                )
        if not unresolved_ranges:
            return stats_by_key
        rank_buckets = collect_rank_buckets(
            _refine_rank_buckets(bucketed_df, keys, unresolved_ranges)
        )


def compute_exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[float],
    value_col: str = "value",
    weight: str | None = None,
) -> DataFrame:
    """Return a ``quantiles`` array, with one interpolated quantile per level, for each key that has values."""
    stats_by_key = compute_order_statistics(rows, keys, levels, value_col, weight)
    records = [
        (*key, [stats.quantile(level) for level in levels])
        for key, stats in stats_by_key.items()
    ]
    return create_local_df(
        rows.sparkSession, records, _keyed_schema(rows, keys, "quantiles array<double>")
    )


def interpolated_quantile(
    value: Column, cumulative_count: Column, position: Column
) -> Column:
    """Return an aggregate expression for the interpolated value at a fractional, zero-based ``position``.

    ``cumulative_count`` is the number of values less than or equal to the current row's value.
    """
    lower = F.min(when(cumulative_count > floor(position), value))
    upper = F.min(when(cumulative_count > ceil(position), value))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.min(position % 1)
    )


def _interpolate(value_at: Callable[[int], float], position: float) -> float:
    lower = value_at(math.floor(position))
    upper = value_at(math.ceil(position))
    return lower if lower == upper else lower + (upper - lower) * float(position % 1)


def _keyed_schema(rows: DataFrame, keys: Sequence[str], extra_fields: str) -> str:
    dtypes = dict(rows.dtypes)
    return ", ".join([*(f"{key} {dtypes[key]}" for key in keys), extra_fields])


def _count_buckets(
    values: DataFrame, keys: Sequence[str], bucket_col: str
) -> DataFrame:
    """Compute each bucket's ``size``, minimum and maximum, and the count of the key's values ``below`` it."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(asc_nulls_last(bucket_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        values.groupBy(*keys, bucket_col)
        .agg(
            expr("sum(weight) AS size"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .withColumn("below", F.sum("size").over(running_window) - col("size"))
    )


def _find_rank_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], positions: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    count_exprs = {
        "known": "sum(if(band IS NULL, 0, size))",
        "missing": "sum(if(band IS NULL, size, 0))",
    }
    return (
        _count_buckets(bucketed_df, keys, "band")
        .withColumns(
            {name: expr(sql).over(key_window) for name, sql in count_exprs.items()}
        )
        .selectExpr("*", f"explode(array({', '.join(positions)})) AS position")
        .selectExpr("*", "explode(array(floor(position), ceil(position))) AS rank")
    )


def _refine_rank_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], ranges: Mapping[tuple, list[int]]
) -> DataFrame:
    """Recount unresolved ranges: by distinct value if they hold few values, otherwise in equal-width sub-buckets."""
    range_fields = "band int, start double, end double, passed bigint, crowd bigint, ranks array<bigint>, span int"
    records = [
        (*value_range, sorted(set(ranks)), range_id)
        for range_id, (value_range, ranks) in enumerate(ranges.items())
    ]
    # Safe to broadcast: there are at most MAX_RANKS ranges.
    ranges_df = broadcast(
        create_local_df(
            bucketed_df.sparkSession,
            records,
            _keyed_schema(bucketed_df, keys, range_fields),
        )
    )
    sub_bucket_sql = f"if(crowd <= {PARTS_PER_SCAN}, value, floor((value - start) / (end - start) * {PARTS_PER_SCAN}))"
    in_range_df = bucketed_df.join(ranges_df, [*keys, "band"]).filter(
        "value BETWEEN start AND end"
    )
    return (
        _count_buckets(
            in_range_df.selectExpr("*", f"{sub_bucket_sql} AS part"), ["span"], "part"
        )
        .join(ranges_df, "span")
        .selectExpr(
            *keys,
            "band",
            "low",
            "high",
            "passed + below AS below",
            "size",
            "explode(ranks) AS rank",
        )
    )

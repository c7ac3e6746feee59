"""Numeric helper expressions that behave the same with and without ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nanvl, pmod, when, xxhash64


def sql_double(value: float) -> str:
    """Format a finite value as an exact SQL double literal; a bare ``0.2`` would be parsed as a decimal."""
    if not math.isfinite(value):
        raise ValueError(
            f"A fitted value is {value}; check the inputs for infinities and the reference date"
        )
    return f"({float(value)!r}D)"


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of doubles with a single Spark call instead of one per element."""
    return expr(f"array({', '.join(map(sql_double, values))})")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. NaN marks a missing input, but Spark sorts it above every number."""
    return nanvl(value, lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) < math.inf, value)


def seeded_hash(seed: int | Column, *columns: Column | str) -> Column:
    """Return a pseudorandom bigint that, unlike ``rand``, is stable across task retries and repartitioning."""
    return xxhash64(lit(seed).cast("bigint"), *columns)


def hash_bucket(num_buckets: int | Column, seed: int, *columns: Column | str) -> Column:
    """Return a deterministic, uniformly distributed bucket ID from 0 to ``num_buckets - 1``."""
    return pmod(seeded_hash(seed, *columns), lit(num_buckets)).cast("int")


def is_valid_score(col_name: str = "score") -> Column:
    """Return true for values in [0, 1] and false otherwise, including for null and NaN."""
    return col(col_name).isNotNull() & col(col_name).between(0.0, 1.0)


def is_binary(col_name: str) -> Column:
    """Return true for 0 or 1 and false otherwise, including for null."""
    return col(col_name).isNotNull() & col(col_name).isin(0, 1)

"""Deterministic, exact-size sampling that ranks rows by a seeded hash of their ID.

Each task emits only its lowest-hash rows, so sampling never needs a full sort or collect of the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from canvass.functions.numeric import seeded_hash
from canvass.schema import DEFAULT_SEED
from canvass.sources.scratch import materialize


def sample_rows(
    df: DataFrame, size: int, id_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement, or all rows if there are fewer, and add a 1-based ``draw_no``."""
    order_by = [seeded_hash(seed, id_col), col(id_col)]
    return (
        df.orderBy(order_by)
        .limit(size)
        .withColumn("draw_no", row_number().over(Window.orderBy(order_by)))
    )


def sample_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    id_col: str,
    seed: int | Column = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``size`` rows per key without replacement, and add a 1-based ``draw_no``.

    Only the rows with the lowest hashes are shuffled and ranked. This prefilter oversamples enough
    that the probability of keeping too few rows is below 1e-20.
    """
    oversample_size = size + 10 * math.sqrt(size) + 100
    key_counts = materialize(df.groupBy(*keys).agg(count("*").alias("_rows")))
    id_hash = seeded_hash(seed, id_col)
    candidates = (
        df.join(key_counts, list(keys))
        .filter((id_hash / 2.0**64 + 0.5) * col("_rows") <= oversample_size)
        .drop("_rows")
    )
    hash_window = Window.partitionBy(*keys).orderBy(id_hash, id_col)
    return candidates.withColumn("draw_no", row_number().over(hash_window)).filter(
        col("draw_no") <= size
    )

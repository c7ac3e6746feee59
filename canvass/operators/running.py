"""Running totals that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from canvass.functions.rates import sum_columns
from canvass.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive cumulative sum ``running_<col>`` and a per-key ``total_<col>`` for each value column.

    A window partitioned only by the keys would sort an entire key in one task. Instead, range partitioning
    splits the ordered rows into similarly sized partitions, regardless of skew. Each partition is summed
    as it streams out of that single shuffle, then offset by the totals of the preceding partitions.
    The partitions are materialized because Spark resamples the range boundaries on every evaluation.

    Keys and values must not be null, values must be integers, and ``order_by`` must uniquely order the
    rows within a key.
    """
    partial_sum_cols = {f"_within_{name}": name for name in value_cols}

    def add_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_sums = None, 0
        for batch in filter(len, batches):
            is_key_start = np.zeros(len(batch), bool)
            for key in keys:
                is_key_start[1:] |= pc.not_equal(
                    batch[key][1:], batch[key][:-1]
                ).to_numpy(zero_copy_only=False)
            is_key_start[0] = [batch[key][0] for key in keys] != last_key
            values = np.array([batch[name].to_numpy() for name in value_cols], np.int64)
            sums = last_sums + values.cumsum(axis=1)
            key_offsets = np.pad((sums - values)[:, is_key_start], ((0, 0), (1, 0)))
            sums -= key_offsets[:, is_key_start.cumsum()]
            last_key = [batch[key][-1] for key in keys]
            last_sums = sums[:, -1:]
            yield pa.record_batch(
                [*batch.columns, *sums], [*batch.column_names, *partial_sum_cols]
            )

    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    schema = df.withColumns(
        dict.fromkeys(partial_sum_cols, lit(None).cast("bigint"))
    ).schema
    partial_sums = materialize(
        sorted_df.mapInArrow(add_partial_sums, schema).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]

    key_window = Window.partitionBy(*keys)
    running_window = key_window.orderBy("_slice")
    offsets = (
        partial_sums.groupBy(partition_keys)
        .agg(*sum_columns(*value_cols))
        .select(
            *partition_keys,
            *(
                (F.sum(name).over(running_window) - col(name)).alias(f"running_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(key_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )

    return (
        partial_sums.join(offsets, partition_keys)
        .withColumns(
            {
                f"running_{name}": expr(f"running_{name} + _within_{name}")
                for name in value_cols
            }
        )
        .drop("_slice", *partial_sum_cols)
    )

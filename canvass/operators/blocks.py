"""Rows cached as NumPy blocks for iterative algorithms that make many passes over the same data."""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from canvass.sources.scratch import get_checkpoint_dir

MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 500_000
BLOCK_ROWS = 4_096
LARGE_BLOCK_ROWS = 65_536

_FAN_IN = 32
_UPDATES_PER_CHECKPOINT = 4


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a float matrix of shape (columns, records). Nulls become NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


def pack_doubles(names: Iterable[str]) -> Column:
    """Pack columns into one ``doubles`` array, which transfers to Python much faster than separate columns."""
    return expr(
        f"cast(array({', '.join(f'double(`{name}`)' for name in names)}) AS array<double>)"
    ).alias("doubles")


def unpack_doubles(doubles: pa.Array) -> np.ndarray:
    """Unpack a ``pack_doubles`` column into the ``to_matrix`` layout. Requires at least one record."""
    return (
        doubles.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(doubles), -1)
        .T.copy()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``batch_size`` rows to keep intermediate arrays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            yield batch.slice(start, batch_size)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int = LARGE_BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Regroup records into batches of ``batch_size`` rows, plus a remainder, to amortise per-batch overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch.slice(0, batch_size - buffered_rows))
            batch = batch.slice(len(buffer[-1]))
            buffered_rows = buffered_rows + len(buffer[-1])
            if buffered_rows == batch_size:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, buffered_rows = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def hash_row_ids(ids: np.ndarray, salt: int) -> np.ndarray:
    """Hash ids to pseudo-random uint64 values that depend only on the id and salt, so task retries are deterministic."""
    return pd.util.hash_array(ids ^ salt)


def choose_task_count(spark: SparkSession, rows: int) -> int:
    """Choose a task count that uses every core and bounds the rows per task, without creating tiny tasks."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(1, parallelism, math.ceil(rows / MAX_ROWS_PER_TASK))


class RowBlocks:
    """A DataFrame's rows, converted to blocks once and cached on the executors. Use as a context manager.

    Each pass is one Spark job that sums small arrays over all blocks, and it can serve hundreds of
    models at once. This is the library's only use of RDDs: a pass needs no query planning or row
    conversion, and blocks can carry state between passes. Lost blocks are recomputed from the
    DataFrame, which must therefore be deterministic.
    """

    def __init__(
        self,
        df: DataFrame,
        convert: Callable[[pa.RecordBatch], Iterable[Any]],
        rows: int = BLOCK_ROWS,
    ):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, rows):
                for block in convert(batch):
                    yield pa.record_batch({"block": [pickle.dumps(block)]})

        get_checkpoint_dir(df.sparkSession)
        serialized_rdd = df.mapInArrow(serialize_blocks, "block binary").rdd
        self._blocks = serialized_rdd.map(lambda row: pickle.loads(row.block)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._updates = 0

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def total(
        self,
        map_fn: Callable[[Any], Iterable[tuple[Hashable, np.ndarray]]],
        merge_fn: Callable = operator.add,
    ) -> dict[Any, np.ndarray]:
        """Tree-aggregate, by key, the arrays that ``map_fn`` yields for each block. Sums them by default."""

        def merge_into(acc: dict, pairs: Iterable[tuple[Hashable, np.ndarray]]) -> dict:
            for key, value in pairs:
                acc[key] = merge_fn(acc[key], value) if key in acc else value
            return acc

        def aggregate_partition(blocks: Iterable[Any]) -> list[dict]:
            # Workers run GC after each task; freezing the loaded modules halves the runtime of a short pass.
            if not gc.get_freeze_count():
                gc.freeze()
            return [
                merge_into({}, (pair for block in blocks for pair in map_fn(block)))
            ]

        depth = max(
            1, math.ceil(math.log(max(1, self._blocks.getNumPartitions()), _FAN_IN))
        )
        partial_sums = self._blocks.mapPartitions(aggregate_partition)
        return partial_sums.treeAggregate(
            {}, *[lambda a, b: merge_into(dict(a), b.items())] * 2, depth
        )

    def summarise(
        self,
        map_partition_fn: Callable,
        merge_fn: Callable,
        summary_fn: Callable,
        num_partitions: int,
    ) -> dict:
        """Like ``total``, for aggregates too large to collect: reduce by key and collect only their summaries.

        ``map_partition_fn`` receives all blocks of a partition; ``summary_fn`` receives a key and its aggregate.
        """
        reduced_rdd = self._blocks.mapPartitions(map_partition_fn).reduceByKey(
            merge_fn, num_partitions
        )
        return reduced_rdd.map(
            lambda entry: (entry[0], summary_fn(*entry))
        ).collectAsMap()

    def redeal(
        self,
        split_fn: Callable[[Any], Iterable[tuple[int, Any]]],
        combine_fn: Callable[[list], Any],
        num_partitions: int,
    ) -> None:
        """Repartition by the (partition id, part) pairs that ``split_fn`` yields, into one block per non-empty partition."""

        def combine_partition(pairs: Iterable[tuple[int, Any]]) -> list:
            parts = [part for _, part in pairs]
            return [combine_fn(parts)] if parts else []

        shuffled_rdd = (
            self._blocks.unpersist().flatMap(split_fn).partitionBy(num_partitions, int)
        )
        self._blocks = shuffled_rdd.mapPartitions(combine_partition).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def update(self, update_fn: Callable[[Any], Any], checkpoint: bool = True) -> None:
        """Replace every block with ``update_fn(block)``. If ``checkpoint`` is true, periodically truncate the lineage."""
        updated_rdd = self._blocks.map(update_fn).persist(StorageLevel.MEMORY_AND_DISK)
        self._updates += 1
        if checkpoint and self._updates % _UPDATES_PER_CHECKPOINT == 1:
            updated_rdd.checkpoint()
        updated_rdd.count()
        self._blocks.unpersist()
        self._blocks = updated_rdd

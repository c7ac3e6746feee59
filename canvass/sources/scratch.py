"""Store intermediate results on shared cluster storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession

from canvass.sources.folders import HadoopFolder

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="canvass-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@cache
def _get_scratch_folder(spark: SparkSession, shared: str) -> str:
    return HadoopFolder(spark, shared).create_temporary(
        f"canvass-scratch-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    return f"{_get_scratch_folder(spark, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. DataFrames used afterwards must not depend on it."""
    with HadoopFolder(
        spark, _get_scratch_folder(spark, get_checkpoint_dir(spark))
    ).temporary(uuid.uuid4().hex) as scope_dir:
        token = _SCRATCH_SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files last until the scratch scope or application ends.

    This truncates the lineage and allows column pruning in later scans. It also gives Spark accurate
    size statistics, so joins broadcast the data only when it is below the session's broadcast
    threshold and shuffle it otherwise.
    """
    spark = df.sparkSession
    path = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if (scope_dir := _SCRATCH_SCOPE.get())
        else new_scratch_path(spark)
    )
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows

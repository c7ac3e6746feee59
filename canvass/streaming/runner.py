"""Shared streaming utilities: a Parquet source, exact deduplication, and an exactly-once sink."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from canvass.schema import to_ddl
from canvass.sources.releases import JobOutput, Release

MAX_BYTES_PER_BATCH = 64 * 2**30

# Use RocksDB with changelog checkpointing, because the state holds every ID ever seen.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream of size-limited micro-batches."""
    trigger_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    # The file source only accepts a single file as a glob, so wrap the last path component in braces.
    parent, separator, basename = str(path).rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(to_ddl(column_types))
        .options(**trigger_limit)
        .parquet(f"{parent}{separator}{{{basename}}}")
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key`` in the first micro-batch that contains it, dropping later rows even if they differ.

    The state holds only the keys. No watermark is set, since it would either drop late rows or let late
    duplicates through. Each Arrow batch is deduplicated before the shuffle, so a hot key does not
    overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def publish_batches(
    stream: DataFrame,
    output: JobOutput,
    write_batch: Callable[[Release, DataFrame], object],
) -> None:
    """Process all available input, publishing each micro-batch as one release, and then return.

    Call it again to process new input. On restart, Spark replays the unfinished batch with the same
    rows and batch ID; if its release is already complete, it is not published twice.

    The state store fixes ``spark.sql.shuffle.partitions`` on the first run, so size it for the
    expected total number of IDs, not for the first batch.
    """
    spark = stream.sparkSession

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_release = output.latest()
        if latest_release and latest_release.facts["batch_id"] >= batch_id:
            # Already published, but the batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.publish(batch_id=batch_id) as release:
            write_batch(release, batch_df)

    writer = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode("update")
        .trigger(availableNow=True)
    )
    with _with_default_conf(spark, _STATE_STORE_CONF):
        query = writer.option("checkpointLocation", output.child("checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if output.latest() is None:
        publish_batch(spark.createDataFrame([], stream.schema), -1)


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

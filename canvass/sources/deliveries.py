"""Read delivered text files into a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from canvass.sources.folders import HadoopFolder
from canvass.sources.scratch import materialize


def read_delivered_lines(
    spark: SparkSession, input_dir: str, skip: DataFrame | None = None
) -> DataFrame:
    """Recursively read a directory into ``file_name``, ``line_no`` (1-based) and ``line_text`` columns.

    File names are relative to ``input_dir``, and files listed in ``skip`` are excluded. Spark reads
    the blocks of a large file in parallel, so each line number is the line's position in its block
    plus the line count of the preceding blocks.
    """
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    # Accept any scheme and host in the root path, since they can be written in several ways.
    root_pattern = (
        rf"\A[^/]*(?://[^/]*)?\Q{HadoopFolder(spark, input_dir).absolute_path()}/\E"
    )
    lines = spark.read.text(input_dir, recursiveFileLookup=True).select(
        regexp_replace(file_path, root_pattern, "").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    if skip is not None:
        lines = lines.join(skip.select("file_name"), "file_name", "anti")
    lines = materialize(lines)

    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("size"), F.max("position").alias("last"))
        .select(
            "file_name",
            "block",
            (F.sum("size").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    return lines.join(materialize(block_offsets), ["file_name", "block"]).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line_text"
    )

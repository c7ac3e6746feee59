"""Jobs that ingest delivered snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from canvass.functions.numeric import nan_to_null
from canvass.operators.fingerprints import file_fingerprints
from canvass.operators.ingest import (
    ACCEPTED,
    RECORD_COLUMNS,
    accepted_records,
    file_report,
    judge_lines,
    typed_lines,
)
from canvass.schema import SNAPSHOT_COLUMNS, require_columns
from canvass.sources.deliveries import read_delivered_lines
from canvass.sources.keyed_table import UpsertTable
from canvass.sources.releases import JobOutput, read_across_releases
from canvass.sources.tables import read_table, create_local_df


def ingest_lines(lines: DataFrame, output: JobOutput) -> DataFrame:
    """Incrementally ingest new files and return the records of all files ingested so far.

    Records, quarantined lines and the file list are published in one release, so ingestion is atomic.
    """
    parsed_lines = typed_lines(
        judge_lines(lines.join(_read_ingested_files(output), "file_name", "anti"))
    )
    target_table = (
        when(isnull("reason"), "headers")
        .when(col("reason") == ACCEPTED, "records")
        .otherwise("quarantine")
    )
    columns_by_table = {
        "records": RECORD_COLUMNS,
        "headers": ["file_name", "line_text", "header_ok"],
        "quarantine": ["file_name", "line_no", "line_text", "reason"],
    }
    with output.publish() as release:
        written_lines = release.write_routed(
            parsed_lines.withColumnRenamed("verdict", "reason"),
            target_table,
            columns_by_table,
        )
        release.write_table(
            "files", file_report(written_lines.withColumnRenamed("reason", "verdict"))
        )
    return read_across_releases(list(output.releases()), "records").drop("line_no")


def ingest_folder(folder: str, output: JobOutput) -> DataFrame:
    """Run ``ingest_lines`` on a folder of tab-separated files."""
    return ingest_lines(
        read_delivered_lines(output.spark, folder, skip=_read_ingested_files(output)),
        output,
    )


def upsert_lines(snapshot: DataFrame, lines: DataFrame, output: JobOutput) -> DataFrame:
    """Upsert the accepted lines of new files into the stored snapshot, and return its current rows.

    ``snapshot`` is used only to initialise an empty output. For each customer, the record with the
    greatest file name and then the highest line number takes precedence.
    """
    snapshot_table = UpsertTable(output, "customer_id", ["source_file", "line_no"])
    if output.latest() is None:
        require_columns(snapshot, SNAPSHOT_COLUMNS)
        initial_records = snapshot.withColumn(
            "income", nan_to_null("income")
        ).selectExpr(
            *SNAPSHOT_COLUMNS, "string(NULL) AS source_file", "bigint(NULL) AS line_no"
        )
        with output.publish() as release:
            snapshot_table.upsert(release, initial_records)

    new_lines = lines.join(_read_ingested_files(output), "file_name", "anti")
    with output.publish() as release:
        snapshot_table.upsert(
            release,
            accepted_records(judge_lines(new_lines)).withColumnRenamed(
                "file_name", "source_file"
            ),
        )
        release.write_table(
            "files", new_lines.groupBy("file_name").agg(count("*").alias("lines"))
        )
    return snapshot_table.read().drop("line_no")


def snapshot_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all delivered files as typed records, quarantining invalid files and lines."""
    return ingest_lines(
        read_table(spark, data_dir, "snapshot_lines"), JobOutput(spark, output_dir)
    )


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's accepted lines and its rejected lines by reason."""
    return file_report(judge_lines(read_table(spark, data_dir, "snapshot_lines")))


def input_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-256 checksum of each delivered file and of the whole delivery."""
    return file_fingerprints(read_table(spark, data_dir, "snapshot_lines"))


def snapshot_delivery_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all deliveries into the customer snapshot, tracking each record's source file."""
    snapshot, lines = (
        read_table(spark, data_dir, name)
        for name in ("campaign_customers", "snapshot_lines")
    )
    return upsert_lines(snapshot, lines, JobOutput(spark, output_dir))


def _read_ingested_files(output: JobOutput) -> DataFrame:
    releases = [release for release in output.releases() if "files" in release.tables]
    return (
        read_across_releases(releases, "files")
        if releases
        else create_local_df(output.spark, [], "file_name string")
    )

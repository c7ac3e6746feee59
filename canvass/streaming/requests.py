"""Score and segment customer records as they arrive.

Each job processes all available requests in a stream and returns its output table. Scoring reuses
the batch code and runs before the shuffle, so only results are shuffled rather than full records.
A request that is redelivered after a model change keeps its original result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from canvass.models.bundle import ModelBundle
from canvass.models.scoring import SCORED, score_records
from canvass.segments.segmenter import Segmenter, assign_records
from canvass.sources.appended_tables import AppendOnlyTables
from canvass.sources.keyed_table import UpsertTable
from canvass.sources.releases import JobOutput, Release
from canvass.streaming.runner import deduplicate_stream, publish_batches

_ID_COLUMNS = ["request_id", "customer_id"]


def score_requests(
    requests: DataFrame, bundle: ModelBundle, output: JobOutput
) -> DataFrame:
    """Append each request once to ``scored``, or to ``quarantine`` with its rejection reason, and return their union."""
    output_tables = AppendOnlyTables(output)

    def append_batch(release: Release, batch_df: DataFrame) -> None:
        target_table = when(col("status") == SCORED, "scored").otherwise("quarantine")
        release.write_routed(
            batch_df,
            target_table,
            dict.fromkeys(["scored", "quarantine"], batch_df.columns),
        )
        output_tables.extend(release)

    results = score_records(requests, [bundle], _ID_COLUMNS).select(
        *_ID_COLUMNS, "status", "score", "contact"
    )
    publish_batches(deduplicate_stream(results, "request_id"), output, append_batch)
    return output_tables.read("scored").unionByName(output_tables.read("quarantine"))


def segment_requests(
    requests: DataFrame, segmenter: Segmenter, output: JobOutput
) -> DataFrame:
    """Append each request once to ``assignments``, with its segment or the reason it was not assigned one."""
    output_tables = AppendOnlyTables(output)

    def append_batch(release: Release, batch_df: DataFrame) -> None:
        release.write_table("assignments", batch_df)
        output_tables.extend(release)

    results = assign_records(requests, [segmenter], _ID_COLUMNS).drop("segmenter_name")
    publish_batches(deduplicate_stream(results, "request_id"), output, append_batch)
    return output_tables.read("assignments")


def upsert_contact_list(
    requests: DataFrame, bundle: ModelBundle, output: JobOutput
) -> DataFrame:
    """Upsert each customer's latest scored request.

    Late and duplicate requests never replace a newer row, so no streaming state is needed.
    """
    contacts_table = UpsertTable(output, "customer_id", ["requested_at", "request_id"])
    results = (
        score_records(
            requests.filter("customer_id IS NOT NULL"),
            [bundle],
            [*_ID_COLUMNS, "requested_at"],
        )
        .filter(col("status") == SCORED)
        .select("customer_id", "request_id", "requested_at", "score", "contact")
    )
    publish_batches(results, output, contacts_table.upsert)
    return contacts_table.read()

"""Streaming job entry points that read from a data directory.

Each call processes the data that has arrived since the last call with the same ``output_dir`` and
returns the updated output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.models.bundle import load_bundle
from canvass.plans.inputs import read_customers
from canvass.schema import DECISION_TYPES, REQUEST_TYPES
from canvass.segments.segmenter import load_segmenter
from canvass.sources.releases import JobOutput
from canvass.sources.tables import read_table, table_path
from canvass.streaming.monitors import monitor_campaigns, monitor_parity
from canvass.streaming.requests import (
    upsert_contact_list,
    score_requests,
    segment_requests,
)
from canvass.streaming.runner import read_stream


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_name: str = "linear",
) -> DataFrame:
    """Record each request's status, score and contact decision exactly once."""
    bundle = load_bundle(read_table(spark, data_dir, "saved_bundles"), bundle_name)
    return score_requests(
        _read_request_stream(spark, data_dir), bundle, JobOutput(spark, output_dir)
    )


def stream_contact_list_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_name: str = "linear",
) -> DataFrame:
    """Upsert each customer's latest score and contact decision into the contact list."""
    bundle = load_bundle(read_table(spark, data_dir, "saved_bundles"), bundle_name)
    contacts = upsert_contact_list(
        _read_request_stream(spark, data_dir), bundle, JobOutput(spark, output_dir)
    )
    return contacts.selectExpr(
        "customer_id",
        "request_id",
        "date(requested_at) AS requested_on",
        "score",
        "contact",
    )


def stream_segment_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segmenter_name: str = "autumn_three",
) -> DataFrame:
    """Assign each request to a segment exactly once, using a saved segmenter."""
    segmenter = load_segmenter(
        read_table(spark, data_dir, "saved_segmenters"), segmenter_name
    )
    return segment_requests(
        _read_request_stream(spark, data_dir), segmenter, JobOutput(spark, output_dir)
    )


def stream_campaign_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate contact volume, responses and scores per campaign and day."""
    return monitor_campaigns(
        _read_decision_stream(spark, data_dir), JobOutput(spark, output_dir)
    )


def stream_group_parity_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the contact rates of households with and without children, per campaign and week."""
    customers = read_customers(spark, data_dir, ["kidhome", "teenhome"])
    return monitor_parity(
        _read_decision_stream(spark, data_dir), customers, JobOutput(spark, output_dir)
    )


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "scoring_requests"), REQUEST_TYPES)


def _read_decision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "contact_log"), DECISION_TYPES)

"""Test that streaming output is unaffected by micro-batch boundaries, duplicates, late data and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from canvass.plans import streams
from canvass.plans.saved_segments import segment_assignment
from canvass.sources.appended_tables import AppendOnlyTables
from canvass.sources.folders import HadoopFolder
from canvass.sources.releases import JobOutput, Release
from tests.builders import (
    make_arrow_table,
    bundles,
    make_edge_case_customers,
    make_population,
    make_request,
    segmenters,
    write_tables,
)
from tests.naive import assert_same_rows, to_sorted_pandas

JOBS = [
    (streams.stream_request_scoring, "scoring_requests"),
    (streams.stream_contact_list_upsert, "scoring_requests"),
    (streams.stream_segment_assignment, "scoring_requests"),
    (streams.stream_campaign_monitor, "contact_log"),
    (streams.stream_group_parity_monitor, "contact_log"),
]


def stop_before_the_manifest(*_):
    raise RuntimeError("stopped")


def stop_after_the_manifest(release, name, text):
    HadoopFolder.write_text(release, name, text)
    raise RuntimeError("stopped")


@pytest.mark.parametrize(("job", "table"), JOBS)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, dirty_dir, tmp_path, monkeypatch, job, table
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    shutil.copytree(
        dirty_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    source_dir = data_dir / f"{table}.parquet"
    source_dir.mkdir()
    assert job(spark, str(data_dir), output_dir).count() == 0

    rows = pq.read_table(Path(dirty_dir) / f"{table}.parquet")
    chunks = np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)
    batch_indices = [
        chunks[0],
        np.append(chunks[1], chunks[0][:40]),
        np.append(chunks[2], chunks[1][:40]),
        chunks[2][:40],
    ]
    for batch_id, failing_write in enumerate(
        [None, stop_before_the_manifest, stop_after_the_manifest, None]
    ):
        pq.write_table(
            rows.take(batch_indices[batch_id]), source_dir / f"{batch_id}.parquet"
        )
        if failing_write:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(Release, "write_text", failing_write)
                job(spark, str(data_dir), output_dir)
        result_df = job(spark, str(data_dir), output_dir)
    assert_same_rows(result_df.toArrow(), job(spark, dirty_dir).toArrow())


@pytest.mark.parametrize(
    "job", [streams.stream_request_scoring, streams.stream_segment_assignment]
)
def test_replayed_request_keeps_original_result_after_model_update(
    spark, tmp_path, job
):
    source_dir = tmp_path / "scoring_requests.parquet"
    output_dir = str(tmp_path / "out")
    models = (bundles(), segmenters())
    source_dir.mkdir()
    results = []
    for batch_size in (10, 12):
        requests = make_arrow_table(
            "scoring_requests", [make_request(n, n) for n in range(batch_size)]
        )
        pq.write_table(requests, source_dir / f"{batch_size}.parquet")
        data_dir = write_tables(
            tmp_path, saved_bundles=models[0], saved_segmenters=models[1]
        )
        results.append(to_sorted_pandas(job(spark, data_dir, output_dir), "request_id"))
        models[0][0]["intercept"] += 0.01
        models[1][0]["terms"][0]["mean"] += 0.01
    before, after = results
    assert after["request_id"].tolist() == list(range(12))
    assert after[:10].equals(before)
    assert len(after.drop(columns=["request_id", "customer_id"]).drop_duplicates()) == 2


def test_appended_batches_are_compacted_without_data_loss(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    tables = AppendOnlyTables(output, fan_in=2)
    for batch_id in range(6):
        with output.publish() as release:
            release.write_table(
                "rows", spark.range(batch_id, batch_id + 1, numPartitions=1)
            )
            if batch_id:
                tables.extend(release)
    assert [level for _, level in output.current().facts["parts"]["rows"]] == [2, 1]
    assert sorted(row.id for row in tables.read("rows").collect()) == list(range(6))


def test_streaming_segment_assignment_matches_batch(spark, tmp_path):
    customers = make_population(60) + make_edge_case_customers()
    requests = [make_request(row["customer_id"], None) | row for row in customers]
    data_dir = write_tables(
        tmp_path,
        campaign_customers=customers,
        scoring_requests=requests,
        saved_segmenters=segmenters(),
    )
    streamed_df = streams.stream_segment_assignment(spark, data_dir)
    expected_df = (
        segment_assignment(spark, data_dir)
        .where("segmenter_name = 'autumn_three'")
        .drop("segmenter_name")
    )
    assert_same_rows(
        streamed_df.where("status = 'assigned'").select(expected_df.columns).toArrow(),
        expected_df.toArrow(),
    )

    rejected = to_sorted_pandas(streamed_df.where("status != 'assigned'"))
    assert rejected[["segment", "distance"]].isna().all(axis=None)
    assert rejected["status"].value_counts().to_dict() == {
        "bad_date": 7,
        "age_ineligible": 4,
        "income_ineligible": 3,
        "negative_value": 2,
        "future_date": 1,
    }


def test_stream_preserves_session_config_and_leaves_no_active_queries(
    spark, sample_dir
):
    original_conf = spark.conf.getAll
    streams.stream_campaign_monitor(spark, sample_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active

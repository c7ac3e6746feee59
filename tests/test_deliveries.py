import hashlib

import pytest
from canvass.plans.deliveries import ingest_folder, ingest_lines, upsert_lines
from canvass.schema import SNAPSHOT_COLUMNS
from canvass.sources.releases import JobOutput, Release
from canvass.sources.tables import read_snapshot_file
from tests.builders import (
    HEADER,
    customer,
    line,
    to_numbered_lines,
    make_malformed_files,
    snapshot,
)
from tests.naive import assert_same_rows


def write_delivery_files(directory, files):
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name.replace("é", "e")).write_text(
            "".join(text + "\n" for text in lines), encoding="utf-8"
        )
    return str(directory)


def make_lines_df(spark, files):
    return spark.createDataFrame(
        to_numbered_lines(files), "file_name string, line_no bigint, line_text string"
    )


def test_ingest_folder_matches_ingest_lines_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = JobOutput(spark, str(tmp_path / "out"))
    expected = (
        ingest_lines(make_lines_df(spark, make_malformed_files()), JobOutput(spark))
        .drop("file_name")
        .toArrow()
    )
    assert_same_rows(
        ingest_folder(write_delivery_files(input_dir, make_malformed_files()), output)
        .drop("file_name")
        .toArrow(),
        expected,
    )
    reasons = {row.reason for row in output.current().table("quarantine").collect()}
    assert reasons == {
        "under_bad_header",
        "empty_lines",
        "wrong_width",
        "missing_id",
        "bad_number",
    }

    write_delivery_files(input_dir, {"next.csv": [HEADER, line(customer(77))]})
    assert [ingest_folder(str(input_dir), output).count() for _ in range(2)] == [
        len(expected) + 1
    ] * 2


def test_upsert_is_order_independent_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    base_df = snapshot(spark, [customer(1), customer(1), customer(2), customer(3)])
    first_batch = {
        "1.csv": [HEADER, line(customer(2, recency=1)), line(customer(4, recency=1))]
    }
    second_batch = {
        "2.csv": [
            HEADER,
            line(customer(4, recency=2)),
            line(customer(4, recency=None)),
        ],
        "3.csv": ["x"],
    }
    single_run_df = upsert_lines(
        base_df, make_lines_df(spark, first_batch | second_batch), JobOutput(spark)
    )
    assert sorted(
        (row.customer_id, row.recency, row.source_file)
        for row in single_run_df.collect()
    ) == [
        (1, 30, None),
        (2, 1, "1.csv"),
        (3, 30, None),
        (4, None, "2.csv"),
    ]

    output = JobOutput(spark, str(tmp_path))
    upsert_lines(base_df, make_lines_df(spark, second_batch), output)
    path_before_failure = output.current().path
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Release, "write_text", lambda *_: 1 / 0)
        upsert_lines(base_df, make_lines_df(spark, first_batch), output)
    assert output.current().path == path_before_failure
    assert_same_rows(
        upsert_lines(
            base_df, make_lines_df(spark, first_batch | second_batch), output
        ).toArrow(),
        single_run_df.toArrow(),
    )
    assert [row.file_name for row in output.current().table("files").collect()] == [
        "1.csv"
    ]


def test_read_snapshot_file_normalises_and_validates_header(spark, tmp_path):
    pascal_case_header = "\t".join(
        ["ID", *(name.title().replace("_", "") for name in SNAPSHOT_COLUMNS[1:])]
    )
    record = customer(1, income=None)
    write_delivery_files(
        tmp_path,
        {
            "good.csv": [pascal_case_header, line(record)],
            "bad.csv": [pascal_case_header.replace("Income", "Pay"), line(record)],
        },
    )
    assert (
        read_snapshot_file(spark, str(tmp_path / "good.csv")).first().asDict() == record
    )
    with pytest.raises(ValueError, match="snapshot columns"):
        read_snapshot_file(spark, str(tmp_path / "bad.csv"))

"""Tests for invalid UTF-8, which Spark does not validate. The texts here are synthetic and deliberately corrupted."""

import pytest

from canvass.llm import jobs
from tests.llm.corpus import prose

INVALID_UTF8_TEXTS = [
    prose(0).encode() + b" \xff\xfe cut \xc3",
    b"\xa9 1999 " + prose(1).encode(),
    prose(2).encode(),
]


def write_corpus(spark, data_dir, texts):
    raw_df = spark.createDataFrame(
        list(enumerate(texts)), "n long, bytes binary"
    ).coalesce(1)
    tables = {
        "documents": raw_df.selectExpr("n AS doc_id", "string(bytes) AS text"),
        "labels": raw_df.selectExpr("n AS doc_id", "1 AS quality", "0 AS toxic"),
        "pages": raw_df.selectExpr(
            "n AS page_id",
            "'http://a.org/' || string(bytes) AS url",
            "string(bytes) AS html",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def broken(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("broken"), INVALID_UTF8_TEXTS)


@pytest.fixture(scope="module")
def mended(spark, tmp_path_factory):
    texts = [text.decode(errors="replace").encode() for text in INVALID_UTF8_TEXTS]
    return write_corpus(spark, tmp_path_factory.mktemp("mended"), texts)


@pytest.mark.parametrize(
    "job",
    [
        jobs.toxicity_scores,
        jobs.language_model_scores,
        jobs.token_checksums,
        jobs.url_verdicts,
    ],
)
def test_invalid_bytes_are_treated_as_replacement_characters(
    spark, broken, mended, job
):
    actual, expected = (
        sorted(job(spark, data_dir).drop("path").collect())
        for data_dir in (broken, mended)
    )
    assert actual == expected and len(actual) == len(INVALID_UTF8_TEXTS)


def test_archives_preserve_invalid_payload_bytes(spark, broken):
    records = jobs.archived_pages(spark, broken).sort("page_id").collect()
    assert [row.payload_bytes for row in records] == [
        len(text) for text in INVALID_UTF8_TEXTS
    ]

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from canvass.llm import jobs, warc
from tests.llm.corpus import make_edge_case_documents, make_edge_case_rows


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_edge_case_pages(spark):
    # Synthetic URL that attempts CRLF header injection.
    url = when(col("page_id") > 1, "https://example.org/ü\r\nWARC-Type: forged")
    return (
        make_edge_case_documents(spark)
        .withColumnsRenamed({"doc_id": "page_id", "text": "html"})
        .withColumn("url", url)
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_chunked_round_trip_preserves_edge_case_pages(
    spark, tmp_path, min_revisit_bytes
):
    archive_dir = str(tmp_path / "my archives")
    summary_df = warc.write_archives(
        warc.chunk_pages(make_edge_case_pages(spark), 9_999),
        archive_dir,
        None,
        min_revisit_bytes,
    )
    assert sum(row.records for row in summary_df.collect()) == len(
        make_edge_case_rows()
    )

    payloads, last_chunks = {}, []
    for chunk in (
        warc.read_chunks(spark, archive_dir, 30_000)
        .sort("record_id", "chunk_no")
        .collect()
    ):
        partial_payload = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(partial_payload),
            sha1(partial_payload),
        )
        assert len(chunk.data) <= 30_000
        last_chunks += [chunk] * chunk.is_last
    expected = [
        (page_id, (text or "").encode()) for page_id, text in make_edge_case_rows()
    ]
    actual = Counter(
        (row.page_id, row.payload_bytes, row.payload_digest) for row in last_chunks
    )
    assert actual == Counter(
        (page_id, len(payload), sha1(payload)) for page_id, payload in expected
    )
    assert set(payloads.values()) == {payload for _, payload in expected}
    revisits = {
        (row.page_id, row.refers_to)
        for row in last_chunks
        if row.record_type != "response"
    }
    assert revisits == (set() if min_revisit_bytes else {(0, 1), (None, 1), (3, 3)})


def test_payload_shared_by_most_pages_is_deduplicated(spark, tmp_path, like_a_cluster):
    html_expr = "if(id % 4 > 0, 'WARC/1.1\r\n\r\nshared', string(id)) AS html"
    pages_df = spark.range(800).selectExpr(
        "id AS page_id", "'http://a/' || id AS url", html_expr
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result = (
        jobs.archived_pages(spark, str(tmp_path), str(tmp_path / "out"))
        .sort("page_id")
        .collect()
    )
    assert [row.refers_to for row in result] == [
        799 if n % 4 and n < 799 else None for n in range(800)
    ]

    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    )
    assert warc_bytes.startswith(b"WARC/1.1\r\nWARC-Type: re") and warc_bytes.endswith(
        b"\r\n\r\n"
    )
    assert (
        warc_bytes.count(b"shared"),
        warc_bytes.count(b"WARC-Refers-To: <urn:uuid:"),
    ) == (1, 599)
    with pytest.raises(FileExistsError):
        jobs.archived_pages(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("body", "error"),
    [(b"hello\r\n\r\n", None), (b"hel", "cut off"), (b"jello", "digest")],
)
def test_reads_external_archive_and_detects_corruption(spark, tmp_path, body, error):
    digest = hashlib.sha1(b"hello").hexdigest()
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-payload-digest: sha1:{digest}\r\nContent-Length: 5\r\n\r\n"
    (tmp_path / "other.warc").write_bytes(header.encode() + body)
    records_df = warc.read_records(spark, str(tmp_path), 2)
    if error:
        with pytest.raises(Exception, match=error):
            records_df.collect()
    else:
        assert [(row.payload_digest, row.n_chunks) for row in records_df.collect()] == [
            (sha1(b"hello"), 3)
        ]


def test_write_fails_on_missing_chunk(spark, tmp_path):
    with pytest.raises(Exception, match="do not add up"):
        warc.write_archives(
            warc.chunk_pages(make_edge_case_pages(spark)).filter("chunk_no != 5"),
            str(tmp_path),
        )
    assert not (tmp_path / "_SUCCESS").exists()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        warc.write_archives(
            warc.chunk_pages(make_edge_case_pages(spark).limit(0)), str(tmp_path)
        ).collect()
        == []
    )
    assert warc.read_records(spark, str(tmp_path)).collect() == []

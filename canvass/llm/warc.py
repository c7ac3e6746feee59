"""Read and write WARC 1.1 archives as a table of record chunks.

Each payload is split into rows keyed by ``record_id`` and ``chunk_no``. A row holds at most
``chunk_bytes`` of ``data``, along with the cumulative length and SHA-1 of the payload through that
chunk. Both the writer and the reader stream these rows, so memory usage depends on the chunk size
rather than the record size.

Tasks access archives through Arrow file systems: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import math
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canvass.llm.frames import BloomFilter, salted_join
from canvass.operators.blocks import split_batches
from canvass.sources.folders import HadoopFolder
from canvass.sources.scratch import materialize

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 28

CHUNK_SCHEMA = (
    "record_id string, page_id long, url string, chunk_no long, data binary, is_last boolean, "
    "bytes_so_far long, digest_so_far string"
)
ARCHIVED_CHUNK_SCHEMA = f"{CHUNK_SCHEMA}, record_type string, refers_to long, payload_bytes long, payload_digest string"

# Standard WARC profile for a revisit record whose payload is identical to that of an earlier record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_FINAL_CHUNK_COLUMNS = {"bytes_so_far": "size", "digest_so_far": "digest"}
_MAX_HEADER_BYTES = 1 << 24
_ROWS_PER_BATCH = 256


def chunk_pages(
    pages: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Split text or binary payloads into a chunk table. A null or empty payload produces one empty chunk.

    Record ids are derived from the page id, URL and payload, so they are stable across retries.
    Payload bytes are preserved; invalid UTF-8 in a URL is replaced with U+FFFD.
    """
    payload = coalesce(col(payload_col).cast("binary"), lit(b""))
    url = make_valid_utf8(url_col)
    payloads_df = pages.select(col(id_col).cast("long"), url, payload).toDF(
        "page_id", "url", "payload"
    )
    record_hash = md5(
        to_json(struct("page_id", "url", xxhash64("payload").alias("payload")))
    )
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    last_chunk_no = greatest(ceil(length("payload") / chunk_bytes) - 1, lit(0))
    exploded_df = payloads_df.withColumn("record_id", record_id).withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    )
    data = substring(
        "payload", (col("chunk_no") * chunk_bytes + 1).cast("int"), lit(chunk_bytes)
    )
    chunks_df = exploded_df.withColumns(
        {"data": data, "is_last": col("chunk_no") == last_chunk_no}
    ).drop("payload")
    return _map_partitions(chunks_df, _with_running_digests, CHUNK_SCHEMA)


def write_archives(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a chunk table to a new or empty folder, and return each archive's ``path``, ``records`` and ``bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the record with the largest
    page id is written as a response and the others as revisits of it. Null page ids sort lowest, and
    ties go to the larger record id. Duplicate input records are each written with a distinct id. A null
    URL is written as ``about:blank``, and invalid URL characters are percent-encoded. Empty input
    produces no archives. The job fails if a record's chunks do not match its digest.

    Single-chunk records with a unique payload are written by the task that read them. Only the
    remaining records are shuffled, into archives of about ``archive_bytes`` before compression.

    Each record is a gzip member. Archives are written to a temporary file and renamed on completion,
    so task retries are idempotent. ``_SUCCESS`` is written last.
    """
    spark = chunks.sparkSession
    output_folder = HadoopFolder(spark, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    output_folder.create()
    folder_uri = output_folder.uri()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    final_chunks_df = chunks.where("is_last").withColumnsRenamed(_FINAL_CHUNK_COLUMNS)
    record_keys = "record_id", "page_id", "url", "chunk_no", "size", "digest"
    metadata_df = materialize(
        final_chunks_df.groupBy(*record_keys).agg(count("*").alias("copies"))
    )
    duplicate_filter = BloomFilter(
        metadata_df.groupBy("digest")
        .agg(F.sum("copies").alias("uses"))
        .where("uses > 1"),
        "digest",
    )
    flagged_df = duplicate_filter.flag(
        chunks.select(StructType.fromDDL(CHUNK_SCHEMA).names),
        "repeated",
        "digest_so_far",
    )
    is_unique_single_chunk = expr("is_last AND chunk_no = 0 AND NOT repeated")
    shuffle_metadata_df = duplicate_filter.flag(
        metadata_df, "repeated", "digest"
    ).where("repeated OR chunk_no > 0")

    num_records, total_bytes = shuffle_metadata_df.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    num_partitions = max(
        1,
        min(num_records, spark.sparkContext.defaultParallelism),
        math.ceil(total_bytes / archive_bytes),
    )
    shuffled_df = (
        _build_record_rows(
            shuffle_metadata_df,
            flagged_df.where(~is_unique_single_chunk),
            min_revisit_bytes,
        )
        .repartition(num_partitions, "record_id", "copy")
        .sortWithinPartitions("record_id", "copy", "chunk_no")
    )
    header = struct("page_id", "url", *_FINAL_CHUNK_COLUMNS, lit(None)).cast(
        shuffled_df.schema["head"].dataType.simpleString()
    )
    unshuffled_df = (
        flagged_df.where(is_unique_single_chunk)
        .withColumns({"copy": lit(0), "head": header})
        .select(shuffled_df.columns)
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        first_row = next(rows, None)
        if first_row:
            yield _write_archive(chain([first_row], rows), folder_uri, warc_date)

    manifest_df = materialize(
        _map_partitions(
            unshuffled_df.union(shuffled_df),
            write_partition,
            "path string, records long, bytes long",
        )
    )
    output_folder.write_text("_SUCCESS", "")
    return manifest_df


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder into a chunk table. Each file is read by a single task.

    Rows also include ``record_type`` and, for revisits, the original's page id in ``refers_to``. A
    record's last row has the ``payload_bytes`` and ``payload_digest`` of the full payload; a revisit is
    one empty chunk with the size and digest of the payload it references. Payloads exclude HTTP
    headers. The job fails on a truncated record or a SHA-1 mismatch.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            fs, path = FileSystem.from_uri(row["file_path"])
            with io.BufferedReader(fs.open_input_stream(path), CHUNK_BYTES) as stream:
                while stream.peek(1):
                    yield from _read_record(stream, chunk_bytes)

    return _map_partitions(
        files_df.select("_metadata.file_path"), read_partition, ARCHIVED_CHUNK_SCHEMA
    )


def read_records(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one metadata row per record from ``read_chunks``. Every payload is still read and validated."""
    final_chunks_df = read_chunks(spark, folder, chunk_bytes).where("is_last")
    metadata_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "url",
    )
    return final_chunks_df.select(
        *metadata_cols, (col("chunk_no") + 1).alias("n_chunks")
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through a generator function in small batches."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, _ROWS_PER_BATCH)
        )
        for output_rows in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def _with_running_digests(chunks: Iterable[dict]) -> Iterator[dict]:
    for chunk in chunks:
        if chunk["chunk_no"] == 0:
            size, digest = 0, hashlib.sha1()
        size += len(chunk["data"])
        digest.update(chunk["data"])
        yield chunk | {
            "bytes_so_far": size,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }


def _build_record_rows(
    metadata_df: DataFrame, chunks: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Build a header row (``chunk_no`` -1) for each copy of each record, along with the payload chunk rows."""
    originals_df = metadata_df.groupBy("digest").agg(
        F.max(struct("page_id", "record_id", "url")).alias("original"),
        count("*").alias("records"),
    )
    copy_no = explode(sequence(lit(0), coalesce("copies", lit(1)) - 1))
    is_original = (col("record_id") == col("original.record_id")) & (col("copy") == 0)
    revisit_target = when(
        ~is_original & (col("size") >= min_revisit_bytes), col("original")
    ).alias("revisited")
    header = struct("page_id", "url", "size", "digest", revisit_target).alias("head")
    joined_df = salted_join(
        metadata_df, materialize(originals_df), "digest", "records", col("record_id")
    )
    headers_df = joined_df.withColumn("copy", copy_no).select(
        "record_id", "copy", lit(-1).alias("chunk_no"), header
    )

    # Duplicate records below the revisit threshold are written in full, so replicate their chunks for each copy.
    bodies_df = chunks.select("record_id", "chunk_no", "data")
    small_duplicates_df = metadata_df.where(
        (col("copies") > 1) & (col("size") < min_revisit_bytes)
    ).select("record_id", "copies")
    if small_duplicates_df.isEmpty():
        bodies_df = bodies_df.withColumn("copy", lit(0))
    else:
        bodies_df = (
            bodies_df.distinct()
            .join(small_duplicates_df, "record_id", "left")
            .withColumn("copy", copy_no)
            .drop("copies")
        )
    return headers_df.unionByName(bodies_df, allowMissingColumns=True)


def _write_archive(rows: Iterable[dict], folder_uri: str, warc_date: str) -> dict:
    task_context = TaskContext.get()
    file_name = f"part-{task_context.partitionId():05d}.warc.gz"
    fs, folder_path = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder_path}/.{file_name}.{task_context.taskAttemptId()}.open"
    num_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as archive:
        for (record_id, copy_no), record_rows in groupby(
            rows, itemgetter("record_id", "copy")
        ):
            unique_id = (
                uuid.uuid5(uuid.NAMESPACE_URL, f"{record_id}#{copy_no}").urn
                if copy_no
                else record_id
            )
            first_row = next(record_rows)
            remaining_data = (
                next(chunk_rows)["data"]
                for _, chunk_rows in groupby(record_rows, itemgetter("chunk_no"))
            )
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
            for data in _serialize_record(
                unique_id,
                first_row["head"],
                warc_date,
                chain([first_row["data"] or b""], remaining_data),
            ):
                archive.write(compressor.compress(data))
            archive.write(compressor.flush())
            num_records += 1
        size = archive.tell()
    fs.move(temp_path, f"{folder_path}/{file_name}")
    return {"path": f"{folder_uri}/{file_name}", "records": num_records, "bytes": size}


def _serialize_record(
    record_id: str, header: dict, warc_date: str, payload: Iterable[bytes]
) -> Iterator[bytes]:
    original = header["revisited"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": header["size"],
    }
    http_header = _serialize_header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_url(header["url"]),
        "WARC-Page-ID": header["page_id"],
        "WARC-Payload-Digest": f"sha1:{header['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if original else header["size"]),
    }
    if original:
        warc_fields |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    yield _serialize_header_block("WARC/1.1", warc_fields) + http_header
    if not original:
        digest = hashlib.sha1()
        for data in payload:
            digest.update(data)
            yield data
        if base64.b32encode(digest.digest()).decode() != header["digest"]:
            raise ValueError(f"The chunks of {record_id} do not add up to its digest")
    yield b"\r\n\r\n"


def _escape_url(url: str | None) -> str:
    return quote(url or "about:blank", _URL_SAFE_CHARS)


def _serialize_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _read_header_block(
    stream: io.BufferedReader, max_bytes: int
) -> tuple[str, dict[str, str], int]:
    """Read a header block and return its first line, its fields keyed by lowercase name, and the number of bytes read."""
    lines, bytes_read = [], 0
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        if not line.strip():
            break
        lines.append(line.decode(errors="replace"))
    pairs = (line.partition(":") for line in lines[1:])
    return (
        "".join(lines[:1]),
        {name.lower(): value.strip() for name, _, value in pairs},
        bytes_read,
    )


def _read_record(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    version, warc_fields, _ = _read_header_block(stream, _MAX_HEADER_BYTES)
    if not version:
        return
    if (
        not version.startswith("WARC/")
        or _parse_int(warc_fields.get("content-length")) is None
    ):
        raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
    size, http_fields = int(warc_fields["content-length"]), {}
    if warc_fields.get("content-type", "").startswith("application/http"):
        _, http_fields, http_header_bytes = _read_header_block(stream, size)
        size -= http_header_bytes
    record = {
        "record_id": warc_fields.get("warc-record-id", "").strip("<>"),
        "page_id": _parse_int(warc_fields.get("warc-page-id")),
        "url": warc_fields.get("warc-target-uri"),
        "record_type": warc_fields.get("warc-type"),
        "refers_to": _parse_int(warc_fields.get("warc-refers-to-page-id")),
    }
    expected_digest = _parse_sha1_digest(warc_fields.get("warc-payload-digest", ""))

    def iter_chunks() -> Iterator[dict]:
        for chunk_no, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
            read_size = min(chunk_bytes, size - offset)
            if len(data := stream.read(read_size)) != read_size:
                raise ValueError(f"Record {record['record_id']} is cut off")
            yield record | {
                "chunk_no": chunk_no,
                "data": data,
                "is_last": offset + read_size == size,
            }

    for chunk in _with_running_digests(iter_chunks()):
        if not chunk["is_last"]:
            yield chunk
        elif record["record_type"] == "revisit":
            yield chunk | {
                "payload_bytes": _parse_int(http_fields.get("content-length")),
                "payload_digest": expected_digest,
            }
        elif expected_digest in (None, chunk["digest_so_far"]):
            yield chunk | {
                "payload_bytes": size,
                "payload_digest": chunk["digest_so_far"],
            }
        else:
            raise ValueError(f"Record {record['record_id']} does not match its digest")


def _parse_sha1_digest(field: str) -> str | None:
    """Normalize a base32 or hex SHA-1 digest header to base32. Return None for other algorithms."""
    algorithm, _, value = field.upper().partition(":")
    if algorithm != "SHA1":
        return None
    return (
        base64.b32encode(bytes.fromhex(value)).decode() if len(value) == 40 else value
    )


def _parse_int(field: str | None) -> int | None:
    return int(field) if field and field.removeprefix("-").isdecimal() else None

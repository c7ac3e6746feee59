"""Exact deduplication by progressive refinement, using only DataFrame operations.

Documents are grouped by length, and those that share a length are grouped by a prefix hash. Only
documents that still collide are hashed in full with SHA-256. These candidates are flagged in place
with a Bloom filter, so finding duplicate groups does not shuffle any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from canvass.llm.frames import (
    BLOOM_FILTER_WORDS,
    BloomFilter,
    pack_row,
    salted_join,
    unpack_row,
)
from canvass.sources.scratch import materialize

PREFIX_CHARS = 256


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    sieve_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return every row with the text column dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Among identical texts, the row with the largest id is kept; null ids rank lowest. Texts are
    compared in full without normalization, and null is treated as an empty string. Duplicate rows
    all count toward the group size, and exactly one row per group is kept even when ids tie. Empty
    input yields empty output.
    """
    hashed = _with_digest(
        docs, pack_row(docs, text_col), id_col, text_col, prefix_chars, sieve_words
    )
    rows = materialize(hashed.withColumn("row_no", monotonically_increasing_id()))
    candidates = rows.filter(col("digest").isNotNull())
    sort_key = struct("id", "row_no")
    groups = materialize(
        candidates.groupBy("digest").agg(
            F.max(sort_key).alias("keeper"), count("*").alias("size")
        )
    )

    unique_rows = rows.filter(col("digest").isNull()).withColumns(
        {"keeper": sort_key, "size": lit(1).cast("long")}
    )
    annotated = unique_rows.unionByName(
        salted_join(candidates, groups, "digest", "size", col("row_no"))
    )
    is_kept = col("row_no") == col("keeper.row_no")
    return unpack_row(
        annotated,
        {"keep_id": col("keeper.id"), "group_size": col("size"), "kept": is_kept},
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    sieve_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with their original columns.

    Only candidate duplicates are shuffled, and each task emits one row per distinct text regardless of group size.
    """
    rows = _with_digest(
        docs, pack_row(docs), id_col, text_col, prefix_chars, sieve_words
    )
    unique_rows = rows.filter(~col("survives")).select("row")
    deduplicated = (
        rows.filter("survives")
        .groupBy("digest")
        .agg(max_by("row", struct("id")).alias("row"))
    )
    return unique_rows.union(deduplicated.select("row")).select("row.*")


def find_candidate_groups(fingerprints: DataFrame) -> DataFrame:
    """Return the (``length``, ``prefix``) pairs shared by multiple rows, prefiltering to repeated lengths."""
    is_repeated = col("count") > 1
    length_filter = BloomFilter(
        fingerprints.groupBy("length").count().filter(is_repeated), "length"
    )
    same_length = length_filter.flag(fingerprints, "shared", "length").filter("shared")
    return same_length.groupBy("length", "prefix").count().filter(is_repeated)


def _with_digest(
    docs: DataFrame,
    packed_row: Column,
    id_col: str,
    text_col: str,
    prefix_chars: int,
    filter_words: int,
) -> DataFrame:
    """Return ``row``, ``id``, a ``survives`` flag for candidate duplicates, and each candidate's full ``digest``."""
    text = coalesce(text_col, lit(""))
    fingerprinted = docs.select(
        packed_row,
        col(id_col).alias("id"),
        text.alias("text"),
        octet_length(text).alias("length"),
        xxhash64(substring(text, 1, prefix_chars)).alias("prefix"),
    )
    candidate_groups = find_candidate_groups(
        materialize(fingerprinted.select("length", "prefix"))
    )
    flagged = BloomFilter(
        candidate_groups, "length", "prefix", words=filter_words
    ).flag(fingerprinted, "survives", "length", "prefix")
    digest = when(col("survives"), unhex(sha2("text", 256)))
    return flagged.select("row", "id", "survives", digest.alias("digest"))

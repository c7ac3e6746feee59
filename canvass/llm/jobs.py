"""Predefined corpus jobs over a data directory containing the ``documents``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    unhex,
)

from canvass.llm import (
    exact_dedup,
    extraction,
    packing,
    quality,
    simhash,
    suffix_tree,
    toxicity,
    urls,
    warc,
)
from canvass.llm.bpe import BpeTokenizer
from canvass.llm.chunk_reuse import encode_documents
from canvass.llm.frames import BloomFilter
from canvass.llm.starter_pages import generate_seed_pages
from canvass.llm.starter_urls import generate_seed_urls
from canvass.llm.texts import configure_arrow_batch_size
from canvass.sources.scratch import materialize, new_scratch_path
from canvass.sources.tables import read_table

SEQUENCE_TOKENS = 1024
EOS_MARKER = "\n"
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and toxic passages, holding out a third of the labels."""
    docs = _read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, toxicity_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", held_out(TOXICITY_FOLDS), "score", "predicted", "evidence", "passages"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it fails the base rules, and whether it passes the quality filter."""
    docs = _read_documents(spark, data_dir)
    return quality.score_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and other boilerplate."""
    extracted = extraction.extract_main_text(
        _read_pages(spark, data_dir),
        extraction.fit_extractor(generate_seed_pages(spark)),
    )
    return extracted.drop("html")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, with duplicate payloads as revisit records, and read the records back."""
    archive_dir = output_dir or new_scratch_path(spark)
    warc.write_archives(warc.chunk_pages(_read_pages(spark, data_dir)), archive_dir)
    return warc.read_records(spark, archive_dir)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack training sequences that keep near duplicates apart, and return each piece's placement and tokens."""
    configure_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return pack_document_words(_with_component_ids(docs), col("component_id"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on four fifths of the corpus."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", held_out(LANGUAGE_MODEL_FOLDS), "text"
    )
    model = suffix_tree.fit_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.tree.tokens).cast("long").alias("train_tokens")
    scored = suffix_tree.score_texts(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count with checksums of the ids and the decoded text.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = BpeTokenizer.from_file(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return encode_documents(
        _read_documents(spark, data_dir), tokenizer, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return simhash.find_near_duplicates(_read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id retained for that group, and a checksum of its text."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(coalesce("text", lit("")), 256)
    )
    return exact_dedup.find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the longest match in ``URL_RULES``, or else by the model."""
    classified = urls.classify_urls(
        _read_pages(spark, data_dir).drop("html"),
        urls.fit_url_model(generate_seed_urls(spark)),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def held_out(num_folds: int) -> Column:
    """Return a column that flags documents in the holdout fold, one of ``num_folds``; false for a null id."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels for the toxicity model, excluding the holdout fold."""
    return read_table(spark, data_dir, "labels").filter(~held_out(TOXICITY_FOLDS))


def pack_document_words(docs: DataFrame, cluster: Column) -> DataFrame:
    """Pack each document's words and an EOS marker into sequences, and return one row per piece with its tokens."""
    sequences = packing.pack_tokens(
        docs, cluster, SEQUENCE_TOKENS, EOS_MARKER, ids_col="text", deal_by_id=True
    )
    return packing.explode_sequences(sequences, SEQUENCE_TOKENS)


def _with_component_ids(docs: DataFrame) -> DataFrame:
    """Add each document's near-duplicate ``component_id``.

    Most documents have their own id as the component id and are not shuffled. The rest are joined to
    their component on id and text digest, since ids may be duplicated or null.
    """
    digest = unhex(sha2(coalesce("text", lit("")), 256))
    components = simhash.find_near_duplicates(
        docs.select("doc_id", digest.alias("digest"), "text")
    )
    duplicates = components.filter("NOT (component_id <=> doc_id)").selectExpr(
        "doc_id AS member_id", "digest", "component_id"
    )
    duplicates = materialize(duplicates.distinct())
    flagged = BloomFilter(duplicates, "member_id").flag(docs, "suspect", "doc_id")
    join_condition = col("doc_id").eqNullSafe(col("member_id")) & (
        digest == col("digest")
    )
    joined = flagged.filter("suspect").join(duplicates, join_condition, "left")
    candidates = materialize(
        joined.select(
            *docs.columns, coalesce("component_id", "doc_id").alias("component_id")
        )
    )
    return candidates.union(
        flagged.filter("NOT suspect").select(
            *docs.columns, col("doc_id").alias("component_id")
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages").select("page_id", "url", "html")

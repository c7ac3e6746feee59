"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. All stages but the last preserve the columns of ``docs``. Usage::

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from canvass.llm import exact_dedup, jobs, quality, simhash, toxicity
from canvass.llm.texts import configure_arrow_batch_size
from canvass.session import session_builder
from canvass.sources.scratch import materialize
from canvass.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose passage-based toxicity score reaches the threshold."""
    configure_arrow_batch_size(spark)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, jobs.toxicity_labels(spark, sf_dir))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are rejected by the boosted-tree classifier."""
    configure_arrow_batch_size(spark)
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest ID in each cluster."""
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=3)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack training sequences, one row per piece with its tokens. After deduplication, each document is its own cluster."""
    configure_arrow_batch_size(spark)
    return jobs.pack_document_words(docs, docs["doc_id"])


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the packed pieces."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

"""Test corpus helpers. All words, insults, junk text and deliberately corrupted strings here are synthetic."""

import random
import re
import string

import duckdb

WORDS = [
    consonant + vowel + suffix
    for consonant in "bdfgklmnprst"
    for vowel in "aeiou"
    for suffix in ("la", "mi", "no", "rü")
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS",
    "Äpfel äpfel\xa0und\x1cBirnen\u2003中文 😀 a\x00b",
    "same line\nsame line\n \n \nsame line \nsame line\r\n#*$%&|<>",
    "x" * 70_000,
    " ".join(random.Random(0).choices(WORDS, k=230_000)),
]
# Passthrough columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "Score",
    "kept",
    "digest",
    "bits",
    "size",
    "_salt",
    "_word",
    "row_no",
    "a.b",
    "host",
    "result",
]


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join(
        word + rng.choice(["", "", "", "", ",", ".", ".\n"])
        for word in rng.choices(WORDS, k=words)
    )


def split_words(text, lower_case=False):
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        if lower_case
        else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def documents(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def make_edge_case_rows(extra_texts=()):
    """Return (ID, text) rows with nulls in both fields, a duplicate row and a duplicate ID; extra texts get IDs from 100."""
    duplicate_and_null_id_rows = [
        (3, "One"),
        (4, "another text, same id"),
        (None, "no id"),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_and_null_id_rows,
        *enumerate(extra_texts, start=100),
    ]


def make_edge_case_documents(spark, extra_texts=()):
    df = spark.createDataFrame(
        make_edge_case_rows(extra_texts), "doc_id long, text string"
    ).coalesce(2)
    return df.selectExpr(
        "*", *(f"'carried' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def run_duckdb_query(data_dir, table, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return connection.sql(query).to_arrow_table()

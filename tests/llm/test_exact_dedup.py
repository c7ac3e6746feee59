from collections import Counter

import pytest

from canvass.llm import exact_dedup, jobs, sql
from canvass.llm.frames import BLOOM_FILTER_WORDS, BloomFilter
from tests.llm.corpus import (
    documents,
    run_duckdb_query,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.naive import assert_same_rows


def test_job_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir, capsys):
    result = jobs.exact_copies(spark, sample_dir)
    assert_same_rows(
        result.toArrow(),
        run_duckdb_query(sample_dir, "documents", sql.EXACT_DUPLICATES_SQL),
    )
    result.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "sieve_words", [BLOOM_FILTER_WORDS, 1], ids=["roomy sieve", "full sieve"]
)
def test_groups_only_identical_texts_and_keeps_one_row_per_group(
    spark, like_a_cluster, sieve_words
):
    near_duplicates = ["x" * 69_999 + "y", "one", "One ", "é", "é", "ab"]
    texts = near_duplicates + ["hot"] * 350 + [f"{n:03}" for n in range(40)] * 2
    rows = make_edge_case_rows(texts)
    docs = make_edge_case_documents(spark, texts)
    ids_by_text = {
        text or "": [n for n, other in rows if (other or "") == (text or "")]
        for _, text in rows
    }
    keep_id_by_text = {
        text: max(ids, key=lambda n: (n is not None, n))
        for text, ids in ids_by_text.items()
    }

    result = exact_dedup.find_exact_duplicates(docs, sieve_words=sieve_words).collect()
    expected = Counter(
        (n, keep_id_by_text[text or ""], len(ids_by_text[text or ""]), "carried")
        for n, text in rows
    )
    assert (
        Counter((row.doc_id, row.keep_id, row.group_size, row.digest) for row in result)
        == expected
    )
    assert Counter(row.doc_id for row in result if row.kept) == Counter(
        keep_id_by_text.values()
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs, sieve_words=sieve_words)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.text or "", row.doc_id) for row in deduplicated_df.collect()
    ) == Counter(keep_id_by_text.items())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = BloomFilter(spark.range(0, 20_000, 10), "id", words=1000).flag(
        spark.range(20_000), "found", "id"
    )
    matched_ids = {row.id for row in flagged_df.filter("found").collect()}
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2100


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).collect() == []

"""Tests for URL classification. All URLs are synthetic."""

import pytest

from canvass.llm import jobs, sql, urls
from canvass.llm.starter_urls import generate_seed_urls
from tests.llm.corpus import (
    run_duckdb_query,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.naive import assert_same_rows


@pytest.fixture(scope="module")
def model(spark):
    return urls.fit_url_model(generate_seed_urls(spark))


def collect_url_verdicts(spark, model, input_urls, rules=()):
    return urls.classify_urls(
        spark.createDataFrame([(url,) for url in input_urls], "url string"),
        model,
        rules,
    ).collect()


def test_longest_matching_rule_takes_precedence(spark, model):
    expected = {
        "HTTP://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://casino.org/fr/x\ny": ("casino.org", "/fr/x\ny", "org/fr/", "allow"),
        "http://ÄB.planet/": ("Äb.planet", "/", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert {
        row.url: row[1:5]
        for row in collect_url_verdicts(spark, model, expected, jobs.URL_RULES)
    } == expected


def test_block_rule_takes_precedence_on_equal_length(spark, model):
    rules = [urls.UrlRule("allow", "a.org"), urls.UrlRule("block", "org", "/ab")]
    assert (
        collect_url_verdicts(spark, model, ["http://a.org/abc"], rules)[0].rule
        == "org/ab"
    )


def test_model_classifies_unseen_urls(spark, model):
    result = urls.classify_urls(
        generate_seed_urls(spark, 1000, seed=7), model
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in result) > 950
    input_urls = ["https://lucky-casino-slots.biz/", "http://a.org/viagra-pills"]
    input_urls.append("https://city-library.ca/opening-hours")
    assert [row.verdict for row in collect_url_verdicts(spark, model, input_urls)] == [
        "block",
        "block",
        "allow",
    ]


def test_job_rules_match_reference_sql(spark, sample_dir):
    result_df = jobs.url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_same_rows(
        result_df.toArrow(),
        run_duckdb_query(sample_dir, "pages", sql.MATCHING_URL_RULES_SQL),
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    pages_df = make_edge_case_documents(spark).selectExpr(
        "*", "'x://' || text AS url", "int(doc_id % 3) AS blocked"
    )
    result = urls.classify_urls(
        pages_df, urls.fit_url_model(pages_df, steps=2)
    ).collect()
    assert len(result) == len(make_edge_case_rows())
    assert all(
        0 <= row.block_score <= 1
        and len(row.host) == len((row.text or "").split("#")[0])
        for row in result
    )
    empty_model = urls.fit_url_model(pages_df.limit(0))
    assert (
        collect_url_verdicts(spark, empty_model, ["http://casino.com/"])[0].verdict
        == "allow"
    )
    assert urls.classify_urls(pages_df.limit(0), empty_model).collect() == []

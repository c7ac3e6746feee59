from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.llm import quality
from canvass.llm.boosting import BoostingParams, fit_trees
from tests.llm.corpus import documents, make_edge_case_documents, prose, split_words

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def text_of(number):
    """Generate a synthetic document; two out of every five are low quality."""
    text = prose(number, 60 + number % 200)
    return {0: text.upper().replace(" ", "!! "), 1: text.replace(" ", " | ")}.get(
        number % 5, text
    )


@pytest.fixture(scope="module")
def model(spark):
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 > 1)) for n in range(200)] * 2, "doc_id long, quality int"
    )
    return quality.fit_quality_model(
        documents(spark, map(text_of, range(200))), labels_df
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("ab é#  \n\n\r\xa0", max_size=40), min_size=1, max_size=5))
def test_text_stats_match_reference(texts):
    stats = quality.compute_text_stats(pa.array(texts))
    assert np.column_stack([stats[name] for name in BASE_METRICS]).tolist() == list(
        map(by_hand, texts)
    )


def test_drops_only_low_quality_unseen_documents(spark, model):
    docs_df = documents(spark, map(text_of, range(1000, 1100)))
    retained_ids = [
        row.doc_id for row in quality.drop_low_quality(docs_df, model).collect()
    ]
    assert sorted(retained_ids) == [n for n in range(100) if n % 5 > 1]


def test_base_rule_boundary_values(spark, model):
    def make_distinct_words(count, prefix):
        return [f"{prefix}{n}" for n in range(count)]

    repetitive_docs = (
        make_distinct_words(25, "r")
        + make_distinct_words(n_unique, "o")
        + make_distinct_words(25, "r")
        for n_unique in (50, 49)
    )
    texts = map(
        " ".join,
        [make_distinct_words(49, "w"), make_distinct_words(50, "w"), *repetitive_docs],
    )
    result = (
        quality.score_quality(documents(spark, texts), model).sort("doc_id").collect()
    )
    assert [row.base_failed for row in result] == [True, False, False, True]


def test_edge_case_rows_are_preserved_and_scored_in_full(spark, model):
    docs_df = make_edge_case_documents(spark)
    result = quality.score_quality(docs_df, model).collect()
    assert [(row.doc_id, row.text, row.row) for row in result] == [
        tuple(row[:3]) for row in docs_df.collect()
    ]
    for row in result:
        assert [row[name] for name in BASE_METRICS] == by_hand(row.text)
        assert row.kept == (not row.base_failed and row.quality_score >= 0.5)


def test_falls_back_to_base_rules_without_labels(spark):
    empty_model = quality.fit_quality_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert quality.score_quality(documents(spark, []), empty_model).collect() == []
    result = (
        quality.score_quality(documents(spark, [text_of(0), None]), empty_model)
        .sort("doc_id")
        .collect()
    )
    assert [(row.quality_score, row.kept) for row in result] == [
        (0.5, True),
        (0.5, False),
    ]


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    x_oscillating, x_decreasing, x_unconstrained = features.T
    labels = rng.logistic(size=3000) < 3 * (
        np.sin(9 * x_oscillating)
        + x_oscillating
        - x_decreasing
        + np.cos(7 * x_unconstrained)
    )

    def log_odds_diffs(model, feature_idx):
        grid = features[:40].repeat(50, axis=0)
        grid[:, feature_idx] = np.tile(np.linspace(-0.1, 1.1, 50), 40)
        return np.diff(model.log_odds(grid).reshape(40, 50))

    unconstrained, constrained = (
        fit_trees(features, labels, BoostingParams(trees=20), constraints)
        for constraints in (None, [1, -1, 0])
    )
    assert (
        log_odds_diffs(unconstrained, 0).min() < -0.1
        and ((unconstrained.log_odds(features) > 0) == labels).mean() > 0.85
    )
    assert (
        log_odds_diffs(constrained, 0).min() >= -1e-12
        and log_odds_diffs(constrained, 1).max() <= 1e-12
    )
    assert (
        log_odds_diffs(constrained, 2).min() < 0 < log_odds_diffs(constrained, 2).max()
    )

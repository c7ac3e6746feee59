import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.llm import jobs, toxicity
from canvass.sources.tables import read_table
from tests.builders import write_tables
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)

# Synthetic placeholders for toxic terms.
TOXIC_WORDS = ["grumbolt", "snarfwit", "zöggler"]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for position in rng.sample(range(0, 80, 2), 3):
        words[position] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


TEXTS = [make_toxic_text(n) if n % 5 == 0 else prose(n) for n in range(450)]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus that includes 150 near-duplicates of a toxic text with a rare benign word."""
    texts = TEXTS + [f"{make_toxic_text(999)} teapot {n}" for n in range(150)]
    labels = [(n, int(n % 5 == 0 or n >= 450)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 1),
    ]
    return toxicity.fit_toxicity_model(
        documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_recursive_reference(scores):
    def reference_segments(low, high):
        spans = [
            (sum(scores[a:b]), a - b, a, b)
            for a in range(low, high)
            for b in range(a + 1, high + 1)
        ]
        total, _, a, b = max(spans, default=(0, 0, 0, 0))
        return (
            [
                *reference_segments(low, a),
                (a, b - 1, total),
                *reference_segments(b, high),
            ]
            if total > 0
            else []
        )

    assert toxicity.find_maximal_segments(scores) == reference_segments(0, len(scores))


def test_lexicon_contains_only_toxic_words_despite_near_duplicates(model):
    assert model.lexicon.terms.to_pylist() == TOXIC_WORDS


def test_minhash_removes_near_duplicates_but_keeps_partial_overlaps(spark):
    overlapping_texts = [f"{prose(n)} {prose(1000, 40)}" for n in range(60)]
    long_text = prose(2000, 400)
    texts = [*overlapping_texts, long_text, long_text, f"{long_text} more", None, " "]
    sample_df = documents(spark, texts).selectExpr("doc_id AS id", "text", "1 AS label")
    assert sorted(
        row.id for row in toxicity._deduplicate_by_minhash(sample_df).collect()
    ) == [*range(61), 63]


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grumbolt, you ZÖGGLER", "snarfwit bala «grumbolt»"]
    text = f"{prose(1, 3000)} {passages[0]}! {prose(2, 50_000)} {passages[1]}"
    toxic_row, clean_row = (
        toxicity.score_toxicity(documents(spark, [text, prose(3, 50_000)]), model)
        .sort("doc_id")
        .collect()
    )
    assert [text[span.start : span.end] for span in toxic_row.passages] == passages
    assert (toxic_row.predicted, clean_row.predicted, clean_row.passages) == (1, 0, [])


def test_job_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    is_held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(450)]
    labels = [
        {"doc_id": n, "toxic": int((n % 5 == 0) != is_held_out[n])} for n in range(450)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[{"doc_id": n, "text": t} for n, t in enumerate(TEXTS)],
        labels=labels,
    )
    result = jobs.toxicity_scores(spark, data_dir).sort("doc_id").collect()
    assert [(row.held_out, row.predicted) for row in result] == [
        (is_held_out[n], n % 5 == 0) for n in range(450)
    ]
    assert all(row.predicted == (row.score >= 0.7) for row in result)


def test_edge_case_rows_are_non_toxic_and_unchanged(spark, model):
    docs_df = make_edge_case_documents(spark)
    result = toxicity.score_toxicity(docs_df, model).collect()
    assert len(result) == len(make_edge_case_rows())
    assert all(
        0 <= row.score < 0.5 and row.passages == [] and row["a.b"] == "carried"
        for row in result
    )
    assert toxicity.drop_toxic(docs_df, model).collect() == docs_df.collect()
    assert toxicity.drop_toxic(
        docs_df.filter("text IS NULL"), model, threshold=result[0].score
    ).isEmpty()


def test_empty_model_flags_no_documents(spark, sample_dir):
    empty_model = toxicity.fit_toxicity_model(
        documents(spark, []), read_table(spark, sample_dir, "labels")
    )
    assert toxicity.score_toxicity(documents(spark, []), empty_model).collect() == []
    assert (
        toxicity.drop_toxic(
            documents(spark, [make_toxic_text(1), None]), empty_model
        ).count()
        == 2
    )

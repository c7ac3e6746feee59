import pytest

import corpus_pipeline
from canvass.sources.scratch import materialize
from canvass.sources.tables import read_table
from tests.builders import write_tables
from tests.llm.corpus import CONFLICTING_COLUMNS, prose, split_words
from tests.llm.test_toxicity import make_toxic_text


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write a synthetic corpus. Only the first 300 documents are labeled; every fifth is toxic and the next is low quality."""
    texts = [
        {0: make_toxic_text(n), 1: prose(n).replace(" ", "$$$ ")}.get(n % 5, prose(n))
        for n in range(300)
    ]
    long_text = prose(500, 3000)
    texts += [
        make_toxic_text(300),
        prose(301).replace(" ", "### "),
        None,
        prose(2),
        long_text,
        f"{long_text} more",
    ]
    rows = [
        {"doc_id": n, "text": text, "source": f"s{n % 7}" if n % 9 else None}
        for n, text in enumerate(texts)
    ]
    rows += [rows[3], {"doc_id": None, "text": prose(4), "source": "s0"}]
    labels = [
        {"doc_id": n, "toxic": int(n % 5 == 0), "quality": int(n % 5 != 1)}
        for n in range(300)
    ]
    documents = [row | dict.fromkeys(CONFLICTING_COLUMNS, "carried") for row in rows]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


def test_each_stage_removes_only_expected_documents(spark, data):
    docs = read_table(spark, data, "documents")
    removed_ids_by_stage = [
        [*range(0, 301, 5)],
        [*range(1, 302, 5), 302],
        [None, 2, 3],
        [305],
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        filtered_df = materialize(stage(spark, docs, data))
        assert filtered_df.dtypes == docs.dtypes
        assert [
            row.doc_id for row in docs.exceptAll(filtered_df).sort("doc_id").collect()
        ] == expected
        docs = filtered_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data)
    assert {row.doc_id for row in packed_df.collect()} == {
        row.doc_id for row in docs.collect()
    }
    expected_words = [
        word
        for row in docs.sort("doc_id").collect()
        for word in [*split_words(row.text), "\n"]
    ]
    assert [
        word
        for row in packed_df.sort("doc_id", "piece_no").collect()
        for word in row.ids
    ] == expected_words


def test_empty_corpus_returns_no_rows(spark, data, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

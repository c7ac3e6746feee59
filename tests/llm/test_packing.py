from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit

from canvass.llm import jobs, packing
from canvass.llm.texts import word_count
from tests.builders import write_tables
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.naive import to_sorted_pandas

KEY_STRATEGY = st.none() | st.integers(0, 5)
# A zero-token piece has the same offset as the next piece, so n_tokens breaks the tie.
PLACEMENT_COLUMNS = "bin_id", "bin_offset", "n_tokens", "doc_id"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 10), KEY_STRATEGY, KEY_STRATEGY),
        min_size=1,
        max_size=30,
    )
)
def test_best_fit_assigns_each_piece_to_tightest_compatible_bin(pieces):
    bins, expected = [], []
    for piece in pieces:
        candidates = [
            (-sum(other[0] for other in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate(bins)
            if sum(other[0] for other in bin_pieces) + piece[0] <= 10
            and not any(
                piece[key] is not None and piece[key] == other[key]
                for other in bin_pieces
                for key in (1, 2)
            )
        ]
        negated_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(piece)
        expected.append((bin_id, -negated_offset))
    assert list(zip(*packing.best_fit(*zip(*pieces), 10)[:2])) == expected


def test_bins_are_well_filled_and_conflict_free_with_skewed_source_and_cluster(spark):
    columns = (
        "if(id % 3 = 0, 0, id % 41) AS source",
        "if(id < 2000, 0, id) AS copy",
        "pmod(hash(id), 130) AS n",
    )
    docs = spark.range(6000).selectExpr("id AS doc_id", *columns)
    result, repartitioned_result = (
        to_sorted_pandas(
            packing.pack_documents(df, df["n"], df["copy"], 100, shard_pieces=2000),
            *PLACEMENT_COLUMNS,
        )
        for df in (docs, docs.repartition(3))
    )
    assert result.equals(repartitioned_result)
    assert (
        result.groupby("doc_id")["n_tokens"].sum().tolist()
        == to_sorted_pandas(docs, "doc_id")["n"].tolist()
    )
    assert not any(
        result.duplicated(["bin_id", key]).any() for key in ("source", "cluster")
    )
    by_bin = result.groupby("bin_id")["n_tokens"]
    assert (by_bin.cumsum() == result["bin_offset"] + result["n_tokens"]).all()
    assert (by_bin.transform("sum") == result["bin_tokens"]).all()
    assert by_bin.sum().max() == 100 and by_bin.sum().mean() > 90


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark).selectExpr("*", "string(NULL) AS source")
    result = packing.pack_documents(
        docs, word_count("text"), col("source"), 1000
    ).collect()
    assert sum(row.n_tokens for row in result) == sum(
        len(split_words(text)) for _, text in set(make_edge_case_rows())
    )
    assert sorted(row.token_start for row in result if row.doc_id == 8) == list(
        range(0, 230_000, 1000)
    )
    assert (len(result), len({row.bin_id for row in result})) == (
        229 + len(set(make_edge_case_rows())),
        231,
    )
    assert (
        packing.pack_documents(docs.limit(0), lit(None), col("source"), 10).collect()
        == []
    )
    with pytest.raises(ValueError, match="capacity"):
        packing.pack_documents(docs, lit(1), col("source"), 0)


def test_job_assigns_near_duplicates_to_different_bins(spark, tmp_path):
    texts = [prose(1), prose(1).replace("a", "A"), prose(2)]
    data_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": n, "text": t, "source": str(n)} for n, t in enumerate(texts)
        ],
    )
    result = jobs.packed_sequences(spark, data_dir).sort("doc_id").collect()
    assert [(row.n_tokens, row.bin_id) for row in result] == [(81, 0), (81, 1), (81, 0)]


def test_job_preserves_all_words_and_matches_packing_plan(spark, tmp_path):
    texts = [prose(1, 2500), prose(2), "Äpfel\xa0und\x1cBirnen\x0b中文", None]
    data_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": n, "text": t, "source": str(n)} for n, t in enumerate(texts)
        ],
    )
    result = jobs.packed_sequences(spark, data_dir).collect()
    result.sort(key=lambda row: (row.doc_id, row.piece_no))
    assert [word for row in result for word in row.ids] == [
        word for text in texts for word in [*split_words(text), "\n"]
    ]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan_df = packing.pack_documents(
        docs, word_count("text") + 1, col("doc_id"), jobs.SEQUENCE_TOKENS
    )
    assert [row[:-1] for row in result] == sorted(plan_df.collect())


def test_sequences_round_trip_all_documents_and_are_conflict_free(spark):
    tokens_expr = "slice(sequence(int(id) * 1000, int(id) * 1000 + 260), 1, pmod(hash(id), 260)) AS ids"
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "id % 7 AS source", "id DIV 3 AS copy", tokens_expr
    )
    sequences = packing.pack_tokens(
        docs, docs["copy"], 100, end_id=-1, shard_pieces=400
    ).collect()
    assert len({row.bin_id for row in sequences}) == len(sequences)

    pieces = []
    for row in sequences:
        doc_ids, _, offsets, sizes = zip(*row.pieces)
        assert [*offsets, len(row.ids)] == [0, *accumulate(sizes)] and len(
            row.ids
        ) <= 100
        assert (
            len({n % 7 for n in doc_ids})
            == len({n // 3 for n in doc_ids})
            == len(doc_ids)
        )
        pieces += [
            (doc_id, start, row.ids[offset : offset + size])
            for doc_id, start, offset, size in row.pieces
        ]
    restored = defaultdict(list)
    for doc_id, _, token_ids in sorted(pieces):
        restored[doc_id] += token_ids
    assert restored == {row.doc_id: [*row.ids, -1] for row in docs.collect()}
    assert sum(len(row.ids) for row in sequences) > 95 * len(sequences)


def test_handles_edge_case_token_arrays_and_empty_input(spark):
    rows = [
        ("a", None, [1, None, 2]),
        ("a", None, [1, None, 2]),
        (None, None, [3]),
        ("b", None, None),
        ("c", "s", []),
    ]
    docs = spark.createDataFrame(rows, "doc_id string, source string, ids array<long>")
    docs = docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "tokens", "shard"], lit("carried"))
    )
    [sequence] = packing.pack_tokens(docs, col("source"), 10).collect()
    assert sequence.ids == [1, 2, 1, 2, 3]
    assert [piece.doc_id for piece in sequence.pieces] == ["a", "a", None, "b", "c"]
    assert packing.pack_tokens(docs.limit(0), col("doc_id"), 10).collect() == []


@pytest.mark.parametrize("end_id, deal_by_id", [("\n", True), (None, False)])
def test_packing_texts_matches_packing_word_arrays(spark, end_id, deal_by_id):
    texts = [
        None,
        "a b c d",
        "",
        " \t",
        "  ä\xa0b\x0bc\n",
        "a b c d e f g h ",
        prose(1),
        "x",
    ]
    docs = spark.createDataFrame(
        enumerate(texts), "doc_id long, text string"
    ).selectExpr(
        "*", "doc_id % 3 AS source", r"regexp_extract_all(text, r'\S+', 0) AS ids"
    )
    from_texts, from_arrays = (
        sorted(
            packing.pack_tokens(
                docs, docs["doc_id"], 4, end_id, column, deal_by_id=deal_by_id
            ).collect()
        )
        for column in ("text", "ids")
    )
    assert from_texts == from_arrays


def test_rows_with_duplicate_ids_keep_their_own_clusters(spark, tmp_path):
    rows = [
        (1, prose(1)),
        (2, prose(2)),
        (3, prose(1)),
        (3, prose(1)),
        (3, prose(3)),
        (None, prose(2)),
        (None, "x"),
    ]
    documents = [
        {"doc_id": doc_id, "text": text, "source": str(n)}
        for n, (doc_id, text) in enumerate(rows)
    ]
    result = jobs.packed_sequences(
        spark, write_tables(tmp_path, documents=documents)
    ).collect()
    assert [row.cluster for row in sorted(result, key=lambda row: row.source)] == [
        1,
        2,
        1,
        1,
        3,
        2,
        None,
    ]


def test_text_packing_avoids_separate_word_count_udf_and_handles_multiple_batches(
    spark,
):
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "id AS source", "repeat(concat(id, ' '), 9999) AS text"
    )
    sequences = packing.pack_tokens(
        docs, docs["doc_id"], 10_000, "\n", "text", deal_by_id=True
    )
    assert (
        "count_words" not in sequences._jdf.queryExecution().executedPlan().toString()
    )
    result = sequences.select("bin_id", F.size("ids"), array_distinct("ids")).collect()
    assert sorted(result) == [(n, 10_000, [str(n), "\n"]) for n in range(40)]


def test_job_limits_arrow_batch_size(spark, tmp_path):
    session = spark.newSession()
    jobs.packed_sequences(
        session,
        write_tables(tmp_path, documents=[{"doc_id": 1, "text": "a", "source": "s"}]),
    )
    texts = session.range(0, 2000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(row.n for row in batch_sizes.collect()) < 5_000_000

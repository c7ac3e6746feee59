import hashlib
import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from canvass.llm import jobs
from canvass.llm.bpe import BpeTokenizer
from canvass.llm.chunk_reuse import ChunkingConfig, cut, decode, encode_documents
from canvass.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
EDGE_CASE_FRAGMENTS = [
    *"'s \n\ta1!=é😀　",
    "ll",
    "'re",
    "the",
    "中文",
    "<|endoftext|>",
    "<|",
]
FRAGMENT_RUNS = st.lists(
    st.tuples(
        st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70])
    ),
    max_size=60,
)


@pytest.fixture(scope="module")
def codec():
    return BpeTokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(FRAGMENT_RUNS, st.integers(2, 60))
def test_chunked_encoding_matches_full_text_encoding_for_any_boundaries(
    codec, whole, runs, chunk_size
):
    text = "".join(fragment * count for fragment, count in runs)
    [chunks] = cut(
        pa.array([text]),
        ChunkingConfig(1, chunk_size, 2 * chunk_size),
        tuple(codec.special),
    ).to_pylist()
    assert "".join(chunks) == text
    assert codec.join(map(codec.encode, chunks)) == whole(text)


def test_encode_and_decode_match_tokenizers_library_for_every_token(codec):
    tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    ids = [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    texts = tokenizer.decode_batch(ids, skip_special_tokens=False)
    assert list(map(codec.decode, ids)) == texts
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert list(map(codec.encode, texts)) == [encoding.ids for encoding in encodings]


def test_reuses_shared_passage_encoding_without_changing_token_ids(
    spark, codec, whole, like_a_cluster
):
    texts = [
        f"{prose(n, n)} {prose(999, 3000) if n % 4 else ''} {prose(-n, 9)}"
        for n in range(200)
    ]
    encoded_chars = spark.sparkContext.accumulator(0)

    class CountingTokenizer(BpeTokenizer):
        def encode(self, text):
            encoded_chars.add(len(text))
            return BpeTokenizer.encode(self, text)

    result = encode_documents(
        documents(spark, texts), CountingTokenizer(codec.ranks, codec.special)
    ).collect()
    assert dict(result) == {n: whole(text) for n, text in enumerate(texts)}
    assert 0 < encoded_chars.value < 0.3 * sum(map(len, texts))


def test_handles_edge_case_rows_and_empty_input(spark, codec, whole):
    encoded_df = encode_documents(make_edge_case_documents(spark), codec)
    result = encoded_df.withColumn("text", decode("ids", codec)).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        (n, text or "") for n, text in make_edge_case_rows()
    )
    assert all(row.ids == whole(row.text) and row.digest == "carried" for row in result)
    assert encode_documents(documents(spark, []), codec).collect() == []


def test_job_returns_checksums_of_token_ids_and_text(spark, sample_dir, whole):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_table(spark, sample_dir, "documents").collect()
    encoded = [(row.doc_id, whole(row.text), row.text) for row in docs]
    expected = {
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    }
    assert set(jobs.token_checksums(spark, sample_dir).collect()) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer.from_file(TOKENIZER_PATH.with_name("word_bpe_49k.json"))

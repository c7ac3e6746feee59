import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from canvass.llm import jobs, word_sequences
from canvass.llm.suffix_tree import (
    END,
    START,
    SuffixTreeConfig,
    fit_language_model,
    score_texts,
)
from canvass.llm.texts import offsets_to_segment_ids
from canvass.llm.word_sequences import TokenBatch, requests, lookup_and_sum_by_text
from canvass.sources.tables import read_table
from tests.llm.corpus import (
    WORDS,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    split_words,
)

PHRASES = ["a X y one", "b x Y two", "c y three", *WORDS[:25]]


def sentence(seed):
    rng = random.Random(seed)
    return " ".join(
        ["so"] * (seed % 2)
        + rng.choices(PHRASES, k=rng.randrange(30))
        + [f"rare{seed % 150}"]
    )


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree language model."""

    def __init__(self, texts, config=SuffixTreeConfig()):
        self.settings = config
        self.counts = Counter()
        self.verdicts = {}
        for symbols in map(self.symbols, texts):
            for length in range(1, config.max_depth + 2):
                self.counts.update(zip(*(symbols[offset:] for offset in range(length))))
        self.words = {
            ngram[0]: n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        }
        self.tokens = sum(self.words.values())

    def symbols(self, text):
        return (START, *split_words(text, lower_case=True), END)

    def probability(self, context, word):
        if not context:
            return (self.words.get(word, 0) + 0.5) / (
                self.tokens + 0.5 * (len(self.words) + 1)
            )
        if context not in self.verdicts:
            self.verdicts[context] = self.test(context)
        successor_probs, backoff_weight = self.verdicts[context]
        return successor_probs.get(word) or backoff_weight * self.probability(
            context[1:], word
        )

    def test(self, context):
        successor_counts = {
            word: n
            for word in self.words
            if (n := self.counts[*context, word]) >= self.settings.min_count
        }
        total = self.counts[context]
        prior = {word: self.probability(context[1:], word) for word in successor_counts}
        successor_probs = {
            word: (n + 10 * prior[word]) / (total + 10)
            for word, n in successor_counts.items()
        }
        backoff_weight = (1 - sum(successor_probs.values())) / (1 - sum(prior.values()))
        gain = sum(
            n * math.log(successor_probs[word] / prior[word])
            for word, n in successor_counts.items()
        )
        gain += (total - sum(successor_counts.values())) * math.log(backoff_weight)
        return (
            (successor_probs, backoff_weight)
            if gain > 0.5 * math.log(self.tokens) * (len(successor_counts) + 1)
            else ({}, 1)
        )

    def score(self, text, depth=3):
        symbols = self.symbols(text)
        positions = range(1, len(symbols))
        return sum(
            math.log10(self.probability(symbols[max(0, n - depth) : n], symbols[n]))
            for n in positions
        )

    def base(self, text):
        tokens = self.symbols(text)[1:]
        return (
            len(tokens),
            sum(token in self.words for token in tokens),
            self.score(text, depth=0),
        )


TRAINING_TEXTS = [*map(sentence, range(400)), None, ""]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_TEXTS))


def test_scores_match_reference_and_outperform_unigram_baseline(spark, model):
    texts = [*map(sentence, range(1000, 1040)), "never seen x y one"]
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    result = score_texts(documents(spark, texts), model).sort("doc_id").collect()
    for row, text in zip(result, texts, strict=True):
        assert row[1:] == pytest.approx((*reference.base(text), reference.score(text)))
    assert (
        all(len(level.successors) for level in model.tree.levels)
        and len(model.tree.levels) == 3
    )
    assert sum(row.score for row in result) > 0.85 * sum(
        row.base_score for row in result
    )


@pytest.mark.parametrize(
    "settings",
    [
        SuffixTreeConfig(hot_sequences=40),
        SuffixTreeConfig(hot_sequences=0, sieve_words=1),
    ],
)
def test_scores_are_independent_of_broadcast_size(spark, settings):
    texts = [*map(sentence, range(380, 420)), "never seen x y one", "", None]
    train_texts = [*TRAINING_TEXTS, *["ä\xa0ö 中文 😀 a\x00b"] * 6]
    reference = ReferenceSuffixTree(train_texts)
    fitted_model = fit_language_model(documents(spark, train_texts), settings)
    result = (
        score_texts(documents(spark, [*texts, train_texts[-1]]), fitted_model)
        .sort("doc_id")
        .collect()
    )
    for row, text in zip(result, [*texts, train_texts[-1]], strict=True):
        assert row[1:] == pytest.approx((*reference.base(text), reference.score(text)))


def test_learns_bigram_seen_five_times_in_six_million_tokens(spark):
    filler_df = spark.range(600).selectExpr(
        "id AS doc_id", "repeat('so ', 10000) AS text"
    )
    fitted_model = fit_language_model(
        filler_df.union(documents(spark, ["rare pair"] * 5)),
        SuffixTreeConfig(max_depth=1),
    )
    [row] = score_texts(documents(spark, ["rare pair"]), fitted_model).collect()
    word_prob, end_prob = (
        fitted_model.tree.root_probability(count) for count in (5, 605)
    )
    expected = (
        (5 + 10 * word_prob)
        / 615
        * (5 + 10 * word_prob)
        / 15
        * (5 + 10 * end_prob)
        / 15
    )
    assert row.score == pytest.approx(math.log10(expected))


@pytest.mark.parametrize("context", ["", "so", "a x y", "b x y", "unknown y", "rare1"])
def test_next_word_probabilities_sum_to_one(model, context):
    tree = model.tree
    vocabulary = model.tree.alphabet.to_pylist()
    total = 0
    for word, count in {
        **ReferenceSuffixTree(TRAINING_TEXTS).words,
        "unknown": 0,
    }.items():
        tokens = [START, *context.split(), word]
        token_ids = np.array(
            [vocabulary.index(token) if token in vocabulary else -1 for token in tokens]
        )
        total += (
            10
            ** tree.refine(
                token_ids,
                np.full(len(token_ids), math.log10(tree.root_probability(count))),
            )[-1]
        )
    assert total == pytest.approx(1)


def test_job_trains_on_80_percent_split(spark, sample_dir):
    texts_by_id = {
        row.doc_id: row.text
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    held_out_ids = {
        doc_id for doc_id in texts_by_id if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceSuffixTree(
        (text for doc_id, text in texts_by_id.items() if doc_id not in held_out_ids),
        SuffixTreeConfig(max_depth=0),
    )
    result = jobs.language_model_scores(spark, sample_dir).collect()
    assert len(result) == len(texts_by_id)
    for row in result:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference.base(texts_by_id[row.doc_id])
        )


def test_fits_and_scores_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    reference = ReferenceSuffixTree(
        (text for _, text in make_edge_case_rows()), SuffixTreeConfig(max_depth=0)
    )
    result = score_texts(
        docs_df.selectExpr("*", "text AS copy"), fit_language_model(docs_df)
    ).collect()
    assert len(result) == len(make_edge_case_rows())
    for row in result:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference.base(row.copy)
        )
        assert -math.inf < row.score < 0 and row.row_no == "carried"


def test_empty_model_treats_all_tokens_as_unknown(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), empty_model).collect() == []
    assert score_texts(documents(spark, ["two words"]), empty_model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]


def test_shared_ngram_lookups_are_deduplicated_and_summed_per_text(spark):
    tokens = TokenBatch.of(pa.array(["rare pair rare pair", "other words"] * 300))
    positions = np.flatnonzero(tokens.within_one_text(2))
    lookup_requests = requests(
        tokens.spell(positions, 2),
        tokens.hashes(2)[1][positions],
        offsets_to_segment_ids(tokens.bounds)[positions],
        600,
        3,
    )
    assert len(lookup_requests.flatten().field("uses").flatten()) == 7

    requests_df = spark.createDataFrame(
        pa.table({"row_no": np.arange(600) + 2**33, "requests": lookup_requests})
    )
    lookup_rows = [
        ("rare pair", 1.0),
        ("rare pair", 0.5),
        (" other", 7.0),
        ("words \n", None),
        ("absent pair", 9.0),
    ]
    sums_df = lookup_and_sum_by_text(
        requests_df,
        spark.createDataFrame(lookup_rows, "sequence string, gain double"),
        ["gain"],
        3,
    )
    assert sorted(sums_df.collect()) == list(enumerate([3.0, 7.0] * 300, start=2**33))


def test_only_long_words_are_hashed_individually(monkeypatch):
    hashed_words = []
    monkeypatch.setattr(
        word_sequences.xxhash,
        "xxh3_64_intdigest",
        lambda word: hashed_words.append(word.strip()) or 7,
    )
    tokens = TokenBatch.of(
        pa.array([" ".join(map(str, range(5000))), "x" * 15, "x" * 16, "X" * 16])
    )
    assert len(set(tokens.hashes(1)[0])) == 5004
    assert hashed_words == [b"x" * 16]


# Synthetic words that differ only in a single byte or in length.
NEAR_IDENTICAL_WORDS = [
    "w" * n + char + "w" * m
    for n in (0, 6, 7, 8, 14, 15)
    for m in (0, 1, 7, 9)
    for char in "a\x00ä@[."
]


@pytest.mark.parametrize("length", [1, 2, 4])
def test_ngrams_with_hash_collisions_are_counted_separately(length):
    texts = [
        " \t".join(NEAR_IDENTICAL_WORDS * 2),
        "",
        "\x0b",
        " A\r\nz a Z ",
        "\x08 \x0e \x1c",
    ]
    tokens = TokenBatch.of(pa.array(texts))
    counts = Counter()
    valid_positions = np.flatnonzero(tokens.within_one_text(length))
    positions, frequencies = tokens.tally(
        valid_positions, length, 0 * tokens.hashes(length)[-1]
    )
    for ngram, n in zip(
        tokens.spell(positions, length).to_pylist(), frequencies, strict=True
    ):
        counts[ngram] += n
    sequences = [(START, *split_words(text, lower_case=True), END) for text in texts]
    assert counts == Counter(
        " ".join(seq[n : n + length])
        for seq in sequences
        for n in range(len(seq) - length + 1)
    )


def test_word_index_resolves_hash_collisions(monkeypatch):
    [_, short_word_hash, _] = TokenBatch.of(pa.array([NEAR_IDENTICAL_WORDS[0]])).hashes(
        1
    )[0]
    monkeypatch.setattr(
        word_sequences.xxhash, "xxh3_64_intdigest", lambda word: short_word_hash
    )
    vocabulary = [START, END, *reversed(NEAR_IDENTICAL_WORDS[::2])]
    token_ids = word_sequences.WordIndex(pa.array(vocabulary)).places(
        TokenBatch.of(pa.array([" ".join(NEAR_IDENTICAL_WORDS)]))
    )
    assert token_ids.tolist() == [
        vocabulary.index(word) if word in vocabulary else -1
        for word in [START, *NEAR_IDENTICAL_WORDS, END]
    ]


def test_ngrams_with_same_prefix_and_suffix_are_counted_separately(spark):
    docs_df = documents(
        spark, ["beginning one ending-words"] * 5 + ["beginning two ending-words"] * 4
    )
    match_all_filter = word_sequences.NgramBloomFilter(np.array([-1]))
    result = word_sequences.count_frequent_ngrams(
        docs_df, 4, 5, match_all_filter, 1
    ).collect()
    assert sorted(result) == [
        (" beginning one ending-words", 5),
        ("beginning one ending-words \n", 5),
    ]

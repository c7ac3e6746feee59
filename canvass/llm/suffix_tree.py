"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996) for scoring texts.

The root is a unigram model. Below it, a context is retained if the divergence between its next-word
distribution and that of its suffix exceeds a penalty on its parameter count. Every level is counted,
pruned and materialized in Spark, and grows with the corpus.

A retained context multiplies its suffix's probabilities by an escape (backoff) factor, and those of
its listed successors by an additional lift. A text's log-probability is therefore its unigram
log-probability plus the logs of these factors over all its n-grams. As an optimization, the most
frequent (hot) n-grams are shipped to the tasks. All other (cold) n-grams are looked up in the
partitions of the materialized tree that hold them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canvass.llm.frames import BLOOM_FILTER_WORDS, pack_row, unpack_row
from canvass.llm.texts import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    build_record_batch,
    iter_text_slices,
)
from canvass.llm.word_sequences import (
    END,
    LOOKUP_REQUESTS_TYPE,
    SLICES_PER_BATCH,
    START,
    NgramBloomFilter,
    TokenBatch,
    WordIndex,
    count_frequent_ngrams,
    requests,
    lookup_and_sum_by_text,
    iter_token_batches,
)
from canvass.sources.scratch import materialize

PSEUDO_COUNT = 0.5

_TOKENS_PER_BUCKET = 500_000
_MIN_BUCKETS = 256
_BATCHES_PER_WORD_COUNT = 8
_PARTIAL_SCORES_SCHEMA = f"n_tokens long, n_known long, base_score double, gain double, requests {LOOKUP_REQUESTS_TYPE}"


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Parameters for fitting the suffix tree."""

    max_depth: int = 3
    """Maximum context length, in words."""
    min_count: int = 5
    """Minimum number of occurrences for an n-gram to be considered, regardless of corpus size."""
    smoothing: float = 10.0
    """Number of pseudo-observations from the suffix's distribution added to a context's counts."""
    penalty: float = 0.5
    """Per-parameter penalty in the divergence test, as a multiple of the log of the corpus size."""
    hot_sequences: int = 250_000
    """Maximum number of hot n-grams of each order shipped to the tasks. Affects performance, not scores."""
    sieve_words: int = BLOOM_FILTER_WORDS
    """Size of the Bloom filters used to skip unnecessary counting and joins. Affects performance only."""


@dataclass(frozen=True)
class NgramLevel:
    """The hot n-grams of one order. Their positions are the context IDs of the next level."""

    log_escape: np.ndarray
    """Per context, the log10 escape factor applied to its suffix's probabilities."""
    successors: pd.Index
    """Composite (context, token) keys, encoded as ``context_id * len(alphabet) + token_id``."""
    log_lift: np.ndarray
    """Per successor, the additional log10 factor applied if its context is retained."""


@dataclass(frozen=True)
class SuffixTree:
    """The hot part of the tree, shipped to the tasks: the most frequent words, their counts and the n-gram levels."""

    alphabet: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int
    levels: tuple[NgramLevel, ...] = ()

    def root_probability(self, counts: np.ndarray | Column) -> np.ndarray | Column:
        """Return additively smoothed unigram probabilities, reserving mass for one unknown word."""
        return (counts + PSEUDO_COUNT) / (
            self.tokens + PSEUDO_COUNT * (self.distinct + 1)
        )

    @cached_property
    def _index(self) -> WordIndex:
        return WordIndex(self.alphabet)

    def symbols(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's index in the alphabet: 0 for a start token, 1 for an end token, -1 for a cold word."""
        return self._index.places(tokens)

    def walk(self, token_ids: np.ndarray) -> list[np.ndarray]:
        """Return, for each order from 1 up, the ID of the n-gram starting at each position, or -1 if it is not hot."""
        ngram_ids = [token_ids]
        for depth, level in enumerate(self.levels, start=1):
            context_ids = ngram_ids[-1][:-1]
            next_ids = token_ids[depth:]
            # An n-gram's suffix is at least as frequent, so the n-gram can only be hot if its suffix is.
            positions = np.flatnonzero((context_ids >= 0) & (ngram_ids[-1][1:] >= 0))
            ngram_ids.append(np.full(len(next_ids), -1))
            ngram_ids[-1][positions] = level.successors.get_indexer(
                self.keys(context_ids[positions], next_ids[positions])
            )
        return ngram_ids

    def gains(self, ngram_ids: list[np.ndarray]) -> np.ndarray:
        """Return the amount that the n-grams matched by ``walk`` add to each token's log10 probability."""
        result = np.zeros(len(ngram_ids[0]))
        for depth, level in enumerate(self.levels, start=1):
            for log_factors, ids in (
                (level.log_escape, ngram_ids[depth - 1][:-1]),
                (level.log_lift, ngram_ids[depth]),
            ):
                positions = np.flatnonzero(ids >= 0)
                result[positions + depth] += log_factors[ids[positions]]
        return result

    def refine(self, token_ids: np.ndarray, root_log_probs: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability under the hot tree, given its log10 probability at the root."""
        return root_log_probs + self.gains(self.walk(token_ids))

    def keys(self, context_ids: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Encode each (context ID, token ID) pair as a single integer key."""
        return context_ids * len(self.alphabet) + token_ids


@dataclass(frozen=True)
class LanguageModel:
    """The full model: the hot tree shipped to the tasks, and a lookup table of the cold n-grams."""

    tree: SuffixTree
    rest: DataFrame
    """Lookup table of what each occurrence of a ``sequence`` adds to ``n_known``, ``base_score`` or ``gain``."""
    filters: tuple[NgramBloomFilter, ...]
    """One Bloom filter per level, over the n-grams in ``rest``."""


def fit_language_model(
    docs: DataFrame,
    config: SuffixTreeConfig = SuffixTreeConfig(),
    text_col: str = "text",
) -> LanguageModel:
    """Count n-grams over the full texts, one pass per level, and keep the contexts that pass the divergence test.

    Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with one end token.
    Nulls are treated as empty strings, and duplicate rows are counted each time. A model fitted on
    empty input has no vocabulary and gives every text a log-probability of 0.
    """
    texts_df = docs.select(col(text_col).alias("text"))
    vocab_df = materialize(
        _sum_counts(texts_df.mapInArrow(_count_words, "word string, n long"), "word")
    )
    root, hot_threshold = _build_root(vocab_df, config)
    n = col("n")
    unigrams = when(col("word") == END, array(lit(START), lit(END))).otherwise(
        array("word")
    )
    ngrams_df = vocab_df.where(n >= config.min_count).select(
        explode(unigrams).alias("sequence"),
        "n",
        root.root_probability(n).alias("probability"),
    )
    log_ratio_to_unknown = log10((n + PSEUDO_COUNT) / PSEUDO_COUNT).alias("base_score")
    lookup_dfs = [
        vocab_df.select(
            col("word").alias("sequence"), lit(1).alias("n_known"), log_ratio_to_unknown
        )
    ]

    levels, hot_ngrams = [], root.alphabet
    num_buckets = _bucket_count(root)
    for depth in range(1, config.max_depth + 1):
        bloom_filter = NgramBloomFilter.of(ngrams_df, depth, config.sieve_words)
        counts_df = _with_backoff_probability(
            count_frequent_ngrams(
                texts_df, depth + 1, config.min_count, bloom_filter, num_buckets
            ),
            ngrams_df,
        )
        if not (histogram := _count_histogram(counts_df)):
            break
        contexts_df, ngrams_df = _prune_by_divergence(
            counts_df, ngrams_df, depth, root.tokens, config
        )

        is_hot_context = (col("total") >= hot_threshold) | (col("context") == START)
        # The threshold never decreases with depth, so the context of a hot n-gram is also hot.
        hot_threshold = max(hot_threshold, _hot_count_threshold(histogram, config))
        level, hot_ngrams = _build_hot_level(
            root,
            hot_ngrams,
            contexts_df.where(is_hot_context),
            ngrams_df.where(n >= hot_threshold),
        )
        levels.append(level)
        cold_escapes_df = contexts_df.where(~is_hot_context).selectExpr(
            "context AS sequence", "log10(escape) AS gain"
        )
        lookup_dfs[-1] = _union(lookup_dfs[-1], cold_escapes_df)
        cold_lifts_df = ngrams_df.where((n < hot_threshold) & (col("log_lift") != 0))
        lookup_dfs.append(cold_lifts_df.selectExpr("sequence", "log_lift AS gain"))

    filters = (
        NgramBloomFilter.of(df, order, config.sieve_words)
        for order, df in enumerate(lookup_dfs[1:], start=2)
    )
    empty_df = docs.sparkSession.createDataFrame(
        [], "sequence string, n_known int, base_score double, gain double"
    )
    return LanguageModel(
        replace(root, levels=tuple(levels)),
        reduce(_union, lookup_dfs, empty_df.limit(0)),
        tuple(filters),
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Score each row, replacing the text column with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the full text under the tree, and ``base_score`` is its log10
    probability under the unigram root alone. A null or empty text is scored as a single end token.
    Duplicate rows are preserved, and empty input yields empty output.

    Only cold words and n-grams are looked up in the materialized tree, once per few megabytes of
    text in which they occur, so hot keys cause no skew.
    """
    tree = model.tree
    filters = model.filters
    num_buckets = _bucket_count(model.tree)
    spark_schema = StructType.fromDDL(_PARTIAL_SCORES_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def score_with_tree(texts: pa.Array) -> pa.Array:
        scores = (
            _compute_partial_scores(tree, filters, num_buckets, slices)
            for slices in batched(iter_text_slices(texts), SLICES_PER_BATCH)
        )
        return pa.concat_arrays(
            [
                build_record_batch(columns, arrow_schema).to_struct_array()
                for columns in scores
            ]
        )

    partial_scores = arrow_udf(score_with_tree, spark_schema)(text_col).alias("partial")
    scored_df = materialize(
        docs.select(
            pack_row(docs, text_col),
            partial_scores,
            monotonically_increasing_id().alias("row_no"),
        )
    )
    sum_cols = "n_known", "base_score", "gain"
    cold_scores_df = lookup_and_sum_by_text(
        scored_df.select("row_no", "partial.requests"),
        model.rest,
        sum_cols,
        num_buckets,
    )
    n_known, base_score, gain = (
        col("partial")[name] + coalesce(name, lit(0)) for name in sum_cols
    )
    output_cols = {
        "n_tokens": col("partial.n_tokens"),
        "n_known": n_known.cast("long"),
        "base_score": base_score,
        "score": base_score + gain,
    }
    return unpack_row(scored_df.join(cold_scores_df, "row_no", "left"), output_cols)


def _sum_counts(counts_df: DataFrame, key_col: str) -> DataFrame:
    return counts_df.groupBy(key_col).agg(F.sum("n").alias("n"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(tokens: TokenBatch) -> tuple[pa.Array, np.ndarray]:
        non_start_positions = np.flatnonzero(tokens.within_one_text(2)) + 1
        positions, occurrences = tokens.tally(
            non_start_positions, 1, tokens.word_hashes
        )
        return tokens.spell(positions, 1), occurrences

    for partial_counts in batched(
        map(count_batch, iter_token_batches(batches)), _BATCHES_PER_WORD_COUNT
    ):
        words, counts = zip(*partial_counts)
        encoded = pa.concat_arrays(words).dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts)).astype(
            np.int64
        )
        yield pa.record_batch(
            {"word": encoded.dictionary.cast(pa.string()), "n": totals}
        )


def _union(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.unionByName(second, allowMissingColumns=True)


def _bucket_count(tree: SuffixTree) -> int:
    return max(_MIN_BUCKETS, math.ceil(tree.tokens / _TOKENS_PER_BUCKET))


def _compute_partial_scores(
    tree: SuffixTree,
    filters: tuple[NgramBloomFilter, ...],
    num_buckets: int,
    slices: Sequence[tuple[slice, pa.Array]],
) -> dict:
    """Score consecutive text slices with the hot tree, and build lookup requests for their cold n-grams."""
    scores = []
    cold_ngrams = []
    cold_hashes = []
    cold_text_ids = []
    row_offsets = sizes_to_offsets([len(texts) for _, texts in slices])
    for row_offset, (_, texts) in zip(row_offsets, slices):
        tokens = TokenBatch.of(texts)
        token_ids = tree.symbols(tokens)
        ngram_ids = tree.walk(token_ids)
        counts = tree.counts.take(token_ids) * (token_ids > 0)
        root_log_probs = np.log10(tree.root_probability(counts)) * (token_ids != 0)
        sums = (
            np.add.reduceat(values, tokens.bounds[:-1])
            for values in (counts > 0, root_log_probs, tree.gains(ngram_ids))
        )
        scores.append((np.diff(tokens.bounds) - 1, *sums))
        text_ids = row_offset + offsets_to_segment_ids(tokens.bounds)
        ngram_hashes = tokens.hashes(len(ngram_ids))
        for depth, positions in enumerate(
            _find_cold_ngram_starts(tokens, ngram_ids, ngram_hashes, filters)
        ):
            cold_ngrams.append(tokens.spell(positions, depth + 1))
            cold_hashes.append(ngram_hashes[depth][positions])
            cold_text_ids.append(text_ids[positions])
    lookups = requests(
        pa.concat_arrays(cold_ngrams),
        np.concatenate(cold_hashes),
        np.concatenate(cold_text_ids),
        row_offsets[-1],
        num_buckets,
    )
    return dict(
        zip(
            ("n_tokens", "n_known", "base_score", "gain"),
            map(np.concatenate, zip(*scores)),
        ),
        requests=lookups,
    )


def _find_cold_ngram_starts(
    tokens: TokenBatch,
    ngram_ids: list[np.ndarray],
    hashes: list[np.ndarray],
    filters: tuple[NgramBloomFilter, ...],
) -> Iterator[np.ndarray]:
    """Yield, for each order from 1 up, the start positions of cold n-grams that may be in the lookup table."""
    yield np.flatnonzero(ngram_ids[0] < 0)
    for depth, bloom_filter in enumerate(filters, start=1):
        is_cold = (ngram_ids[depth] < 0) & tokens.within_one_text(depth + 1)
        yield np.flatnonzero(is_cold & bloom_filter.may_hold(hashes[depth]))


def _count_histogram(counts_df: DataFrame) -> list[tuple[int, int]]:
    """Collect (count, number of rows) pairs in descending order of count.

    The result is small: ``t`` tokens produce fewer than ``sqrt(2 * t)`` distinct counts.
    """
    return sorted(map(tuple, counts_df.groupBy("n").count().collect()), reverse=True)


def _hot_count_threshold(
    histogram: list[tuple[int, int]], config: SuffixTreeConfig
) -> int:
    """Return the minimum count at which an n-gram is hot and is shipped to the tasks."""
    remaining_capacity = config.hot_sequences
    for count, num_rows in histogram:
        remaining_capacity -= num_rows
        if remaining_capacity < 0:
            return max(count + 1, config.min_count)
    return config.min_count


def _build_root(
    vocab_df: DataFrame, config: SuffixTreeConfig
) -> tuple[SuffixTree, int]:
    """Return a root-only tree of the hot words, and the minimum count at which a word is hot."""
    histogram = _count_histogram(vocab_df)
    num_tokens = sum(count * num_rows for count, num_rows in histogram)
    vocab_size = sum(num_rows for _, num_rows in histogram)
    hot_threshold = _hot_count_threshold(histogram, config)
    end_count = sum(row.n for row in vocab_df.where(col("word") == END).collect())
    hot_words = (
        vocab_df.where((col("n") >= hot_threshold) & (col("word") != END))
        .toArrow()
        .sort_by("word")
    )
    alphabet = pa.array([START, END, *hot_words["word"].to_pylist()], pa.large_string())
    return (
        SuffixTree(
            alphabet,
            np.concatenate([[end_count, end_count], hot_words["n"].to_numpy()]),
            num_tokens,
            vocab_size,
        ),
        hot_threshold,
    )


def _with_backoff_probability(
    counts_df: DataFrame, lower_order_df: DataFrame
) -> DataFrame:
    """Materialize the counts with the backoff probability: that of each n-gram's last word with its first dropped."""
    suffix = expr("substring(sequence, instr(sequence, ' ') + 1)")
    suffixes_df = lower_order_df.selectExpr(
        "sequence AS suffix", "probability AS inherited"
    )
    return materialize(
        counts_df.withColumn("suffix", suffix)
        .join(suffixes_df, "suffix")
        .drop("suffix")
    )


def _prune_by_divergence(
    counts_df: DataFrame,
    lower_order_df: DataFrame,
    depth: int,
    num_tokens: int,
    config: SuffixTreeConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the retained contexts with their escape factors, and all n-grams with their probabilities and lifts.

    A context lists only its frequent successors. Unlisted words share the remaining probability mass
    in proportion to their probabilities given the context's suffix, so every distribution sums to one.
    """
    n, backoff_prob, total, listed, escape = map(
        col, ("n", "inherited", "total", "listed", "escape")
    )
    counts_df = counts_df.withColumn("context", substring_index("sequence", " ", depth))
    context_stats_df = counts_df.groupBy("context").agg(
        F.count("*").alias("successors"),
        F.sum(n).alias("listed"),
        F.sum(backoff_prob).alias("listed_inherited"),
        F.sum(n * log(n / backoff_prob + config.smoothing)).alias("log_ratios"),
    )
    smoothed_total = total + config.smoothing
    unlisted = total - listed
    unlisted_backoff_mass = greatest(1 - col("listed_inherited"), lit(math.ulp(1.0)))
    divergence = (
        col("log_ratios") - listed * log(smoothed_total) + unlisted * log(escape)
    )
    contexts_df = materialize(
        context_stats_df.join(
            lower_order_df.selectExpr("sequence AS context", "n AS total"), "context"
        )
        .withColumn(
            "escape",
            (unlisted / unlisted_backoff_mass + config.smoothing) / smoothed_total,
        )
        .where(
            divergence > config.penalty * math.log(num_tokens) * (col("successors") + 1)
        )
        .select("context", "total", "escape")
    )
    smoothed_prob = (n + config.smoothing * backoff_prob) / smoothed_total
    probability = coalesce(smoothed_prob, backoff_prob).alias("probability")
    log_lift = coalesce(log10(smoothed_prob / (escape * backoff_prob)), lit(0.0)).alias(
        "log_lift"
    )
    ngrams_df = counts_df.join(contexts_df, "context", "left").select(
        "sequence", "n", probability, log_lift
    )
    return contexts_df, materialize(ngrams_df)


def _build_hot_level(
    root: SuffixTree,
    lower_order_ngrams: pa.Array,
    contexts_df: DataFrame,
    ngrams_df: DataFrame,
) -> tuple[NgramLevel, pa.Array]:
    """Collect the hot contexts and n-grams into a level, and return it with the n-gram strings in ID order."""

    def lookup_ids(values: pa.Array, value_set: pa.Array) -> np.ndarray:
        return (
            pc.index_in(values.cast(value_set.type), value_set)
            .to_numpy()
            .astype(np.int64)
        )

    contexts_table = contexts_df.select("context", "escape").toArrow()
    log_escape = np.zeros(len(lower_order_ngrams))
    log_escape[lookup_ids(contexts_table["context"], lower_order_ngrams)] = np.log10(
        contexts_table["escape"].to_numpy()
    )
    ngrams_table = ngrams_df.select("sequence", "log_lift").toArrow()
    ngrams = ngrams_table["sequence"].combine_chunks()
    context_word_pairs = pc.split_pattern(ngrams, " ", max_splits=1, reverse=True)
    keys = root.keys(
        lookup_ids(pc.list_element(context_word_pairs, 0), lower_order_ngrams),
        lookup_ids(pc.list_element(context_word_pairs, 1), root.alphabet),
    )
    return (
        NgramLevel(log_escape, pd.Index(keys), ngrams_table["log_lift"].to_numpy()),
        ngrams,
    )

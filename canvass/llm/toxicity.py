"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each discriminative word or stem gets a log-odds score, estimated from labelled documents under a
Dirichlet prior (Monroe, Colaresi and Quinn, 2008); all other words share a slightly negative
background score. A single pass finds every maximal segment of a text (Ruzzo and Tompa, 1999). A
clean text of ``n`` words is expected to contain about ``K * n * exp(-s)`` segments scoring at least
``s`` by chance (Karlin and Altschul, 1990), which makes short and long texts comparable. A fitted
Gumbel CDF maps the combined segment evidence to one score per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from canvass.llm.frames import sample_labelled_texts, salted_join, with_struct_fields
from canvass.llm.texts import (
    Words,
    to_bytes_list,
    shingle_hashes,
    iter_text_slices,
    split_words,
    text_function,
    to_utf8_buffer,
)
from canvass.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNICODE_PUNCTUATION = "«»‹›‘’‚“”„¡¿–—…·。、，！？"
_PASSAGES_TYPE = (
    "array<struct<start: long, end: long, log_odds: double, e_value: double>>"
)
_MINHASH_SHINGLE_SIZE = 5
_NEAR_DUPLICATE_THRESHOLD = 0.8
_MINHASH_MULTIPLIERS = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_EVIDENCE_STEP, _EVIDENCE_RANGE = 0.25, 100.0


@dataclass(frozen=True)
class ToxicityConfig:
    """Settings for fitting the lexicon."""

    max_labelled: int = 100_000
    """Maximum number of labelled documents in the deterministic training sample."""
    prior: float = 1.0
    """Dirichlet pseudo-counts per term, split between the classes in proportion to their sizes."""
    stem_lengths: tuple[int, ...] = (7, 5, 3)
    """Prefix lengths used to group words that are not discriminative on their own."""
    min_log_odds: float = math.log(10)
    false_term_rate: float = 1e-4
    """Significance level for term selection. A term must pass this test and reach ``min_log_odds``."""
    min_share: float = 1e-6
    """Minimum share of toxic words a term must account for, which caps the lexicon at 1 / min_share terms."""


@dataclass(frozen=True)
class Lexicon:
    """Discriminative terms with their counts in toxic and clean documents. Stems end in ``*``."""

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_words: int
    clean_words: int
    settings: ToxicityConfig

    def rates(self, held_out_label: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's posterior mean toxic and clean rates, excluding one occurrence from class ``held_out_label``."""
        pseudo_rate = self.settings.prior / (self.toxic_words + self.clean_words)
        normalizer = 1 + pseudo_rate * (len(self.terms) + 1)
        toxic_rates = (
            np.maximum(self.toxic - (held_out_label == 1), 0) / self.toxic_words
        )
        clean_rates = (
            np.maximum(self.clean - (held_out_label == 0), 0) / self.clean_words
        )
        return (toxic_rates + pseudo_rate) / normalizer, (
            clean_rates + pseudo_rate
        ) / normalizer

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's term index, falling back to its longest matching stem, or -1 if there is no match."""
        stems = (
            pc.utf8_replace_slice(words, length, 1 << 31, "*")
            for length in self.settings.stem_lengths
        )
        indices = [
            pc.index_in(form, self.terms.cast(words.type)) for form in (words, *stems)
        ]
        return pc.coalesce(*indices, -1).to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the Gumbel CDF parameters that map a text's evidence to a toxicity probability."""

    lexicon: Lexicon
    location: float
    scale: float

    def assess(self, text: Column | str, max_e_value: float = 0.05) -> Column:
        """Return a struct of ``score``, ``evidence`` and the ``passages`` with an E-value of at most ``max_e_value``."""

        def assess_toxicity(texts: pa.Array) -> dict:
            tokens = _tokenize(texts)
            evidence, segments = _scan(tokens, self.lexicon)
            passages = _extract_passages(texts, tokens, segments, max_e_value)
            return {
                "score": _gumbel_cdf(evidence, self.location, self.scale),
                "evidence": evidence,
                "passages": passages,
            }

        return text_function(
            assess_toxicity, f"score double, evidence double, passages {_PASSAGES_TYPE}"
        )(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityConfig = ToxicityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Exact and near-duplicates are removed, and each word counts once per document; otherwise neutral
    words in a heavily duplicated text would look toxic. If either class is missing, the model
    predicts no text as toxic.
    """
    labelled_df = sample_labelled_texts(
        docs, labels, label_col, settings.max_labelled, id_col, text_col
    )
    sample_df = _deduplicate_by_minhash(labelled_df).select("text", "label")
    lexicon = _fit_lexicon(sample_df, settings)
    return ToxicityModel(lexicon, *_calibrate(sample_df, lexicon))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), ``evidence``, ``passages`` (spans in code points) and ``predicted`` to every row.

    Texts are never truncated. A null or empty text has no passages and scores below 0.5. A score equal
    to the threshold counts as toxic. Duplicate rows get identical results. No shuffle is required.
    """
    scored_df = with_struct_fields(docs, model.assess(text_col))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, leaving the rest unchanged."""
    return docs.filter(model.assess(text_col)["score"] < threshold)


def find_maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (first index, last index, score), in linear time."""
    segments: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for index, score in enumerate(scores):
        first, start_total, total = index, total, total + score
        if score <= 0:
            continue
        # Each segment links to the nearest earlier one with a lower starting total, which avoids rescanning.
        prev_idx = len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx][2] >= start_total:
                prev_idx = segments[prev_idx][4]
            if prev_idx < 0 or segments[prev_idx][3] >= total:
                break
            merge_idx = prev_idx
            first, _, start_total, _, prev_idx = segments[merge_idx]
            del segments[merge_idx:]
        segments.append((first, index, start_total, total, prev_idx))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in segments
    ]


def _tokenize(texts: pa.Array) -> Words:
    tokens = split_words(texts, _SEPARATORS, lower_case=True)
    normalized = pc.utf8_trim(
        pc.utf8_lower(tokens.vocabulary), _UNICODE_PUNCTUATION
    ).dictionary_encode()
    return replace(
        tokens,
        vocabulary=normalized.dictionary,
        codes=normalized.indices.to_numpy()[tokens.codes],
    )


def _scan(
    tokens: Words, lexicon: Lexicon, held_out_label: int | None = None
) -> tuple[np.ndarray, list[tuple]]:
    """Return each text's evidence, and all segments as (text index, first token, last token, log-odds, E-value).

    A segment's normalized score is the negative log of its E-value. The evidence is the sum statistic
    over segments: the highest normalized score plus all other positive ones.
    """
    toxic_rates, clean_rates = lexicon.rates(held_out_label)
    weights = np.log(toxic_rates / clean_rates)
    background_score = math.log((1 - toxic_rates.sum()) / (1 - clean_rates.sum()))
    length_penalty = np.log1p(toxic_rates.sum() * tokens.counts)

    term_ids = lexicon.look_up(tokens.vocabulary)[tokens.codes]
    hits = np.flatnonzero(term_ids >= 0)
    text_ids = np.searchsorted(tokens.bounds, hits, side="right") - 1
    # Consecutive repeats of a word add no evidence.
    is_repeat = (hits > tokens.bounds[text_ids]) & (
        tokens.codes[hits] == tokens.codes[hits - 1]
    )
    # Collapse the run of non-lexicon words before each hit into a single scan step.
    step_scores = np.stack(
        [
            background_score * (np.diff(hits, prepend=-1) - 1),
            weights[term_ids[hits]] * ~is_repeat,
        ],
        axis=1,
    )

    evidence, segments = -length_penalty, []
    for text_id, first_hit, hit_count in zip(
        *np.unique(text_ids, return_index=True, return_counts=True)
    ):
        text_segments = find_maximal_segments(
            step_scores[first_hit : first_hit + hit_count].ravel()[1:].tolist()
        )
        normalized_scores = sorted(
            score - length_penalty[text_id] for _, _, score in text_segments
        )
        if normalized_scores:
            evidence[text_id] = normalized_scores[-1] + sum(
                max(x, 0.0) for x in normalized_scores[:-1]
            )
        for start, end, score in text_segments:
            span = hits[first_hit + start // 2], hits[first_hit + end // 2]
            segments.append(
                (text_id, *span, score, math.exp(length_penalty[text_id] - score))
            )
    return evidence, segments


def _extract_passages(
    texts: pa.Array, tokens: Words, segments: list[tuple], max_e_value: float
) -> list[list[tuple]]:
    data, offsets = to_utf8_buffer(texts)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    passages = [[] for _ in range(len(texts))]
    for text_id, first, last, log_odds, e_value in segments:
        if e_value <= max_e_value:
            byte_offsets = np.array(
                [offsets[text_id], tokens.starts[first], tokens.ends[last]]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist()
            passages[text_id].append(
                (start - text_start, end - text_start, log_odds, e_value)
            )
    return passages


def _gumbel_cdf(
    evidence: np.ndarray, location: np.ndarray | float, scale: np.ndarray | float
) -> np.ndarray:
    return np.exp(-np.exp(np.minimum((location - evidence) / scale, 50.0)))


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Drop documents that are near-duplicates of the first document in any of their three MinHash buckets.

    Buckets are keyed by label and MinHash value, so one shared passage can cause a collision. A candidate
    is dropped only if its shingle Jaccard similarity to the first document reaches ``_NEAR_DUPLICATE_THRESHOLD``.
    """

    def compute_minhashes(texts: pa.Array) -> dict:
        multipliers = np.array(_MINHASH_MULTIPLIERS, np.uint64)[:, None]
        permuted = (
            (multipliers * shingle_hashes(text, _MINHASH_SHINGLE_SIZE)).view(np.int64)
            for text in to_bytes_list(texts)
        )
        return {
            "keys": [
                hashes.min(axis=1, initial=np.iinfo(np.int64).max)
                for hashes in permuted
            ]
        }

    def find_near_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first_texts = (
                _iter_text_bytes(batch[name]) for name in ("text", "first_text")
            )
            is_duplicate = [
                _jaccard_similarity(text, first) >= _NEAR_DUPLICATE_THRESHOLD
                for text, first in zip(texts, first_texts)
            ]
            yield batch.select(["row_no"]).filter(pa.array(is_duplicate, pa.bool_()))

    sample_df = materialize(
        sample_df.withColumn("row_no", monotonically_increasing_id())
    )
    minhashes = text_function(compute_minhashes, "keys array<long>")("text")["keys"]
    members_df = materialize(
        sample_df.select(
            "row_no",
            "id",
            xxhash64("text").alias("tie"),
            "label",
            posexplode(minhashes),
        )
    )
    bucket_keys = ["label", "pos", "col"]
    first_row_no = min_by("row_no", struct("id", "tie", "row_no")).alias("first")
    buckets_df = (
        members_df.groupBy(bucket_keys)
        .agg(first_row_no, F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    matched_df = members_df.join(broadcast(buckets_df), bucket_keys).filter(
        col("row_no") != col("first")
    )
    pairs_df = materialize(matched_df.select("row_no", "first").distinct())

    text_lookup_df = sample_df.select(
        col("row_no").alias("first"), col("text").alias("first_text")
    )
    first_docs_df = materialize(
        text_lookup_df.join(broadcast(pairs_df.groupBy("first").count()), "first")
    )
    candidates_df = salted_join(
        sample_df.join(broadcast(pairs_df), "row_no"),
        first_docs_df,
        "first",
        "count",
        col("row_no"),
    )
    duplicates_df = candidates_df.select("row_no", "text", "first_text").mapInArrow(
        find_near_duplicates, "row_no long"
    )
    return sample_df.join(
        broadcast(materialize(duplicates_df)), "row_no", "left_anti"
    ).drop("row_no")


def _iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (
        text
        for _, text_slice in iter_text_slices(texts)
        for text in to_bytes_list(text_slice)
    )


def _jaccard_similarity(left: bytes, right: bytes) -> float:
    """Return the Jaccard similarity of two texts' shingle sets, or 1.0 if neither text has any words."""
    if left == right:
        return 1.0
    left_shingles, right_shingles = (
        set(shingle_hashes(text, _MINHASH_SHINGLE_SIZE).tolist())
        for text in (left, right)
    )
    overlap = len(left_shingles & right_shingles)
    return (
        overlap / (len(left_shingles) + len(right_shingles) - overlap)
        if left_shingles or right_shingles
        else 1.0
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies, plus a null-term row with each class's total word count."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            tokens, labels = _tokenize(texts), batch["label"][row_slice].to_numpy()
            vocab_size = len(tokens.vocabulary)
            text_ids, codes = np.divmod(
                np.unique_counts(tokens.owners * vocab_size + tokens.codes).values,
                max(vocab_size, 1),
            )
            counts = {
                name: np.append(
                    np.bincount(codes[labels[text_ids] == label], minlength=vocab_size),
                    tokens.counts @ (labels == label),
                )
                for name, label in (("toxic", 1), ("clean", 0))
            }
            terms = pa.concat_arrays(
                [tokens.vocabulary.cast(pa.string()), pa.nulls(1, pa.string())]
            )
            yield pa.record_batch({"term": terms, **counts})


def _fit_lexicon(sample_df: DataFrame, settings: ToxicityConfig) -> Lexicon:
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    partial_counts_df = sample_df.mapInArrow(
        _count_words, "term string, toxic long, clean long"
    )
    counts_df = materialize(partial_counts_df.groupBy("term").agg(*sum_exprs))
    totals = counts_df.filter(col("term").isNull()).select(
        "toxic", "clean"
    ).first() or (0, 0)
    toxic_words, clean_words = (max(total, 1) for total in totals)
    is_discriminative = (
        _is_discriminative(toxic_words, clean_words, settings)
        if min(totals)
        else lit(False)
    )

    candidates_df = counts_df.filter(col("term").isNotNull())
    selected_dfs = [candidates_df.filter(is_discriminative)]
    for length in settings.stem_lengths:
        candidates_df = (
            candidates_df.filter(~is_discriminative)
            .groupBy(substring("term", 1, length).alias("term"))
            .agg(*sum_exprs)
        )
        selected_dfs.append(
            candidates_df.filter(is_discriminative).withColumn(
                "term", concat("term", lit("*"))
            )
        )
    term_table = reduce(DataFrame.unionByName, selected_dfs).toArrow().sort_by("term")
    toxic_counts = term_table["toxic"].to_numpy()
    clean_counts = term_table["clean"].to_numpy()
    return Lexicon(
        term_table["term"].combine_chunks(),
        toxic_counts,
        clean_counts,
        toxic_words,
        clean_words,
        settings,
    )


def _is_discriminative(
    toxic_words: int, clean_words: int, settings: ToxicityConfig
) -> Column:
    toxic, clean = col("toxic"), col("clean")
    toxic_share = toxic_words / (toxic_words + clean_words)
    log_odds = log(
        (toxic / toxic_share + settings.prior)
        / (clean / (1 - toxic_share) + settings.prior)
    )

    def deviance(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, count * log(count / ((toxic + clean) * expected_share))
        ).otherwise(0.0)

    return (
        (toxic >= settings.min_share * toxic_words)
        & (log_odds >= settings.min_log_odds)
        & (
            deviance(toxic, toxic_share) + deviance(clean, 1 - toxic_share)
            >= -math.log(settings.false_term_rate)
        )
    )


def _calibrate(sample_df: DataFrame, lexicon: Lexicon) -> tuple[float, float]:
    """Grid-search the maximum-likelihood Gumbel location and scale, using leave-one-out term counts."""

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for _, texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    evidence = _scan(_tokenize(texts), lexicon, label)[0].clip(
                        -_EVIDENCE_RANGE, _EVIDENCE_RANGE
                    )
                    binned = np.rint(evidence / _EVIDENCE_STEP) * _EVIDENCE_STEP
                    yield pa.record_batch(
                        {"label": np.full(len(texts), label), "evidence": binned}
                    )

    histogram = (
        sample_df.mapInArrow(compute_evidence, "label long, evidence double")
        .groupBy("label", "evidence")
        .count()
        .toArrow()
    )
    labels, evidence, counts = (column.to_numpy() for column in histogram.columns)
    # Platt's smoothed targets keep the parameters finite when the classes are perfectly separable.
    targets = np.where(
        labels == 1, 1 - 1 / (counts @ labels + 2), 1 / (counts @ (1 - labels) + 2)
    )
    floors = np.geomspace(1e-3, 0.1, 5)[:, None]

    def log_likelihood(params: tuple[float, float]) -> float:
        # Some toxic documents contain no lexicon term. A probability floor keeps them from flattening the curve.
        predicted = floors + (1 - floors[0] - floors) * _gumbel_cdf(evidence, *params)
        return (
            (targets * np.log(predicted) + (1 - targets) * np.log1p(-predicted))
            @ counts
        ).max()

    scales = np.geomspace(1, 16, 9).tolist()
    return max(
        ((_EVIDENCE_STEP * step, scale) for step in range(161) for scale in scales),
        key=log_likelihood,
    )

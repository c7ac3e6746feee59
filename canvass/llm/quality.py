"""Document quality filtering: fixed base rules, then boosted trees with monotone constraints over text statistics."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.boosting import BoostingParams, TreeEnsemble, fit_trees, sigmoid
from canvass.llm.frames import sample_labelled_texts, with_struct_fields
from canvass.llm.texts import Words, to_bytes_list, split_words, text_function

# Each feature is a (numerator, denominator) pair of counts; the first is the raw word count.
QUALITY_FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_rate": ("n_exclamations", "n_words"),
    "punctuation_rate": ("n_punctuation", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}
# Increasing any of these features never raises the quality score.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "capital_share": -1,
    "exclamation_rate": -1,
    "top_word_share": -1,
    "repeat_word_share": -1,
    "duplicate_line_share": -1,
}
# With few labels, several features may separate the classes; feature subsampling stops any one from dominating.
DEFAULT_BOOSTING_PARAMS = BoostingParams(feature_share=0.5)

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
    "n_punctuation": b".,;:?",
}
_REPEAT_NGRAM_SIZE = 3
_SHORT_WORD_LENGTH = 3
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules (word count and repetition) and for the score of documents that pass them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting_params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> TreeEnsemble:
    """Fit boosted trees on the features of a deterministic sample of at most ``max_labelled`` labelled documents.

    Label 1 means high quality. ``monotone_constraints`` maps names in ``QUALITY_FEATURES`` to 1 or -1.
    Without labels every document scores 0.5, so only the base rules take effect.
    """
    if unknown := sorted(set(monotone_constraints) - set(QUALITY_FEATURES)):
        raise ValueError(f"Unknown quality features: {unknown}")

    def extract_features(texts: pa.Array) -> dict:
        return dict(
            zip(QUALITY_FEATURES, build_feature_matrix(compute_text_stats(texts)).T)
        )

    features_udf = text_function(
        extract_features, ", ".join(f"{name} double" for name in QUALITY_FEATURES)
    )
    labelled = sample_labelled_texts(
        docs, labels, label_col, max_labelled, id_col, text_col
    )
    features = labelled.select("id", "label", features_udf("text").alias("features"))
    deduplicated = features.groupBy("id", "label").agg(
        F.max("features").alias("features")
    )
    sample = deduplicated.select("id", "label", "features.*").toArrow().sort_by("id")
    feature_matrix = np.stack(
        [sample[name].to_numpy() for name in QUALITY_FEATURES], axis=1
    )
    return fit_trees(
        feature_matrix,
        sample["label"].to_numpy(),
        boosting_params,
        [monotone_constraints.get(name, 0) for name in QUALITY_FEATURES],
    )


def score_quality(
    docs: DataFrame,
    model: TreeEnsemble,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add the base statistics, ``base_failed``, ``kept`` and ``quality_score`` to every row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by trigrams that occur more than once.

    Texts are never truncated. A null or empty text has no words and fails the base rules. A score
    equal to the minimum passes, and duplicate rows get identical results. No shuffle is required.
    """
    return with_struct_fields(docs, _quality_result_column(model, rules, text_col))


def drop_low_quality(
    docs: DataFrame,
    model: TreeEnsemble,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, without adding columns."""
    return docs.filter(_quality_result_column(model, rules, text_col)["kept"])


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the exact per-text counts that the features are derived from."""
    words = split_words(texts)
    text_ids = words.owners

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], values.cumsum()])[words.bounds])

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    # N-gram ids are scoped to their text. They start as unigrams and are extended one word at a time.
    unigram_ids, unigram_keys = _dictionary_encode(
        text_ids * len(words.vocabulary) + words.codes
    )
    unigram_text_ids = unigram_keys // max(len(words.vocabulary), 1)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, unigram_text_ids, np.bincount(unigram_ids))
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(word_lengths),
        "n_short_words": sum_per_text(word_lengths <= _SHORT_WORD_LENGTH),
        "n_distinct_words": np.bincount(unigram_text_ids, minlength=len(texts)),
        "n_top_word": top_word_counts,
        "n_repeat_words": sum_per_text(
            _repeated_ngram_mask(words, text_ids, unigram_ids)
        ),
        **_count_lines_and_characters(texts),
    }


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build one row of ``QUALITY_FEATURES`` per text; a ratio with a zero denominator is 0."""
    columns = [
        counts[numerator] / (np.maximum(counts[denominator], 1) if denominator else 1)
        for numerator, denominator in QUALITY_FEATURES.values()
    ]
    return np.stack(columns, axis=1)


def _quality_result_column(
    model: TreeEnsemble, rules: QualityRules, text_col: str
) -> Column:
    def evaluate_quality(texts: pa.Array) -> dict:
        counts = compute_text_stats(texts)
        score = sigmoid(model.log_odds(build_feature_matrix(counts)))
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < rules.min_words) | is_repetitive
        return counts | {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= rules.min_score),
            "quality_score": score,
        }

    return text_function(evaluate_quality, _RESULT_SCHEMA)(text_col)


def _dictionary_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def _repeated_ngram_mask(
    words: Words, text_ids: np.ndarray, unigram_ids: np.ndarray
) -> np.ndarray:
    """Flag the words covered by an n-gram that repeats within its text. Only repeated prefixes are extended."""
    starts = np.arange(len(unigram_ids))
    ngram_ids = unigram_ids
    text_ends = words.bounds[1:][text_ids]
    for step in range(1, _REPEAT_NGRAM_SIZE):
        can_extend = (np.bincount(ngram_ids)[ngram_ids] > 1) & (
            starts + step < text_ends[starts]
        )
        starts = starts[can_extend]
        ngram_ids, _ = _dictionary_encode(
            ngram_ids[can_extend] * len(words.vocabulary) + words.codes[starts + step]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(unigram_ids), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return mask


def _count_lines_and_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    line_counts = np.zeros((2, len(texts)), np.int64)
    histograms = np.zeros((len(texts), 256), np.int64)
    for row, text in enumerate(to_bytes_list(texts)):
        nonblank_lines = [line for line in text.split(b"\n") if line.strip()]
        line_counts[:, row] = len(nonblank_lines), len(nonblank_lines) - len(
            set(nonblank_lines)
        )
        histograms[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    char_counts = {
        name: histograms[:, list(chars)].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }
    return {"n_lines": line_counts[0], "n_dup_lines": line_counts[1], **char_counts}

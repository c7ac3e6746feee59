"""URL filters: allow and block rules, then logistic regression on hashed character n-grams of host and path."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from canvass.llm.boosting import sigmoid
from canvass.llm.frames import pack_row, unpack_row
from canvass.llm.texts import sizes_to_offsets, offsets_to_segment_ids, iter_text_slices
from canvass.sources.scratch import collect_at_most

ALLOW, BLOCK = "allow", "block"

_NGRAM_LENGTHS = range(3, 6)
_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HOST, _PATH = 1, 2


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The lowercased host followed by the path, such as ``example.org/news/``."""
        return self.host.lower() + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, so its size is independent of the data."""

    weights: np.ndarray
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""

        def score_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            log_odds = np.full(len(hosts), self.intercept)
            for field, field_texts in ((_HOST, hosts), (_PATH, paths)):
                for row_slice, texts in iter_text_slices(field_texts):
                    rows, buckets, values = _hash_ngrams(texts.to_pylist(), field)
                    log_odds[row_slice] += np.bincount(
                        rows, self.weights[buckets] * values, len(texts)
                    )
            return pa.array(sigmoid(log_odds))

        return arrow_udf(score_urls, "double")(host, path)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def fit_url_model(
    labelled_df: DataFrame,
    max_labelled: int = 20_000,
    l2: float = 1e-5,
    steps: int = 300,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Fit L2-regularized logistic regression on a deterministic sample of at most ``max_labelled`` distinct rows.

    Label 1 means block; rows with a label other than 0 or 1 are ignored. With no training rows, every
    URL scores 0.5 and is allowed at the default threshold.
    """
    select_exprs = url_host(url_col), url_path(url_col), col(label_col).cast("int")
    distinct_df = (
        labelled_df.select(*select_exprs)
        .toDF("host", "path", "label")
        .filter(col("label").isin(0, 1))
        .distinct()
    )
    sample_df = distinct_df.orderBy(xxhash64("host", "path"), "label").limit(
        max_labelled
    )
    sample = collect_at_most(sample_df, max_labelled, "labelled URLs")
    weights = np.zeros(1 << _HASH_BITS, np.float32)
    if not sample:
        return UrlModel(weights, 0.0)

    hosts, paths, labels = zip(*sample)
    intercept_feature = (
        np.arange(len(sample)),
        np.full(len(sample), len(weights)),
        np.ones(len(sample)),
    )
    coo_parts = zip(
        _hash_ngrams(hosts, _HOST), _hash_ngrams(paths, _PATH), intercept_feature
    )
    rows, buckets, values = map(np.concatenate, coo_parts)
    active_buckets, columns = np.unique(buckets, return_inverse=True)
    coefficients = _fit_logistic_regression(
        rows, columns, values, np.array(labels), l2, steps
    )
    weights[active_buckets[:-1]] = coefficients[:-1]
    return UrlModel(weights, float(coefficients[-1]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict`` and the model's ``block_score`` to every row.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL is
    blocked when its score exceeds the threshold. A null URL, or one without ``://``, is scored with an
    empty host and path. URLs are never truncated. Duplicate rows get identical results. No shuffle is
    required; the rules are inlined into the query plan, which is suitable for up to a few hundred rules.
    """
    parsed_df = pages.select(
        pack_row(pages),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
    )
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    null_rule = lit(None).cast("struct<name: string, verdict: string>")
    scored_df = parsed_df.withColumns(
        {
            "rule": coalesce(*rule_matches, null_rule),
            "score": model.block_probability(host, path),
        }
    )
    verdict = coalesce(
        "rule.verdict", when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    )
    result_cols = {
        "rule": col("rule.name"),
        "verdict": verdict,
        "block_score": col("score"),
    }
    return unpack_row(scored_df, {"host": host, "path": path, **result_cols})


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def _hash_ngrams(
    texts: Sequence[str], field: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features as a COO matrix (rows, buckets, values), scaled by 1 / sqrt(n-gram count) per text.

    ASCII punctuation is normalized to a space, which also pads both ends, so that a word produces the
    same n-grams in any position. All digits are normalized to ``0``.
    """
    translation_table = str.maketrans(
        string.punctuation + string.digits, " " * len(string.punctuation) + "0" * 10
    )
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer(
        "".join(padded).translate(translation_table).encode("utf-32-le"), np.uint32
    )
    text_ids = offsets_to_segment_ids(sizes_to_offsets([len(text) for text in padded]))
    hashes = np.full(len(code_points), field << 32, np.uint64)
    rows, buckets = [], []
    for length in range(1, _NGRAM_LENGTHS.stop):
        last_chars = code_points[length - 1 :]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            within_text = text_ids[: len(last_chars)] == text_ids[length - 1 :]
            rows.append(text_ids[: len(last_chars)][within_text])
            buckets.append((hashes[within_text] >> (64 - _HASH_BITS)).astype(np.int64))
    rows = np.concatenate(rows)
    return rows, np.concatenate(buckets), 1 / np.sqrt(np.bincount(rows)[rows])


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    l2: float,
    steps: int,
) -> np.ndarray:
    """Minimize the L2-regularized mean logistic loss with Nesterov accelerated gradient descent.

    Each weight's step size is the inverse of a bound on its curvature, so rare n-grams converge as fast as common ones.
    """
    row_sums = np.bincount(rows, values)
    curvature = np.bincount(columns, values * row_sums[rows]) / (4 * len(labels)) + l2
    weights = lookahead = np.zeros(len(curvature))
    for step in range(steps):
        errors = sigmoid(np.bincount(rows, values * lookahead[columns])) - labels
        gradient = (
            np.bincount(columns, values * errors[rows]) / len(labels) + l2 * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights

"""Executor-side text utilities: size-bounded slicing of Arrow batches and tokenization into NumPy arrays."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ASCII_WHITESPACE = string.whitespace.encode()
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 * SLICE_BYTES

_LOWERCASE_TABLE = bytes(range(256)).lower()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the user has configured a size.

    Spark's default of 10,000 rows suits narrow rows. With text columns, the buffers left in the JVM
    and in every Python worker add up to hundreds of megabytes of off-heap memory per executor.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the final end offset."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_utf8_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from the bytes of ``data`` between consecutive offsets."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of contiguous segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row range, texts) slices of about ``SLICE_BYTES`` each, without splitting any text.

    Nulls become empty strings. Spark strings may contain arbitrary bytes; invalid UTF-8 is replaced with U+FFFD.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    start_rows = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, stop in zip(start_rows, [*start_rows[1:], len(texts)]):
        yield slice(start, stop), _sanitize_utf8(texts[start:stop].fill_null(""))


def text_function(
    func: Callable[[pa.Array], Mapping], schema_ddl: str
) -> Callable[[Column | str], Column]:
    """Wrap a function that maps texts to named arrays as an Arrow UDF returning a ``schema_ddl`` struct.

    Only the text column is sent to Python, and working memory scales with the slice size, not the batch size.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            build_record_batch(func(chunk), arrow_schema).to_struct_array()
            for _, chunk in iter_text_slices(texts)
        ]
        return pa.concat_arrays(results)

    apply.__name__ = getattr(func, "__name__", "text_function")
    return arrow_udf(apply, spark_schema)


def build_record_batch(columns: Mapping, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named lists, NumPy arrays or Arrow arrays, in the schema's column order and types."""
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """Each word's index in the vocabulary."""
    bounds: np.ndarray
    """Word offsets: text ``i`` spans words ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive)."""
    starts: np.ndarray
    ends: np.ndarray
    """Start and end byte offsets of each word, relative to the start of the first text."""

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)


def split_words(
    texts: pa.Array, separators: bytes = ASCII_WHITESPACE, lower_case: bool = False
) -> Words:
    """Tokenize texts on ASCII separators. ``lower_case`` affects A-Z only."""
    data, offsets = to_utf8_buffer(texts)
    starts, ends = find_word_spans(data, offsets, separators)
    word_bytes = data.translate(_LOWERCASE_TABLE if lower_case else None, separators)
    encoded = from_utf8_buffer(
        word_bytes, sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary, codes, np.searchsorted(starts, offsets), starts, ends
    )


def word_count(text_col: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> dict:
        data, offsets = to_utf8_buffer(texts)
        starts, _ = find_word_spans(data, offsets, ASCII_WHITESPACE)
        return {"n": np.diff(np.searchsorted(starts, offsets))}

    return text_function(count_words, "n long")(text_col)["n"]


def shingle_hashes(text: bytes, shingle_size: int, seed: int = 42) -> np.ndarray:
    """Return the XXH64 hash of every shingle of ``shingle_size`` words, lowercased (A-Z only) and space-joined.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64
    )


def find_word_spans(
    data: bytes, offsets: np.ndarray, separators: bytes = ASCII_WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the output of ``to_utf8_buffer``."""
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in to_bytes_list(texts)], texts.type
        )
    return texts

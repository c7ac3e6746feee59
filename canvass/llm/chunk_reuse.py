"""BPE encoding of a corpus that encodes text shared between documents only once.

Texts are split by content-defined chunking: a rolling hash picks boundaries from the nearby bytes
only, so a shared passage yields the same chunks regardless of its position. Chunks that occur at
least twice in the corpus are encoded once and joined back; all others are encoded inline.
``BpeTokenizer.join`` then fixes up the chunk boundaries, so the token ids exactly match those of
the unchunked text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from canvass.llm.bpe import BpeTokenizer
from canvass.llm.frames import (
    BLOOM_FILTER_WORDS,
    BloomFilter,
    pack_row,
    salted_join,
    unpack_row,
)
from canvass.llm.texts import (
    from_utf8_buffer,
    iter_text_slices,
    text_function,
    to_utf8_buffer,
)
from canvass.operators.blocks import split_batches
from canvass.sources.scratch import materialize

_HASH_WINDOW_BYTES = 16
_HASH_MULTIPLIER = 0x9E3779B1
_DOCUMENTS_PER_BATCH = 256


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. They affect how much work is reused, but never the token ids."""

    smallest: int = 64
    typical: int = 1024
    largest: int = 8192
    sieve_words: int = BLOOM_FILTER_WORDS


def encode_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    chunking: ChunkingConfig = ChunkingConfig(),
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Replace the text column with token ``ids``; ``round_trip`` also adds the ``decoded`` text.

    Texts are never truncated. A null or empty text yields an empty array. Duplicate rows are
    preserved, and empty input yields empty output.

    Only documents with a shared chunk are shuffled. To handle skew, very common chunks are
    pre-aggregated within each task and their token ids are distributed with a salted join.
    """
    special_tokens = tuple(tokenizer.special)

    def chunk_texts(texts: pa.Array) -> dict:
        return {"chunks": cut(texts, chunking, special_tokens)}

    chunks = text_function(chunk_texts, "chunks array<string>")("text")["chunks"].alias(
        "chunks"
    )
    rows = docs.select(
        pack_row(docs, text_col), coalesce(text_col, lit("")).alias("text")
    )
    exploded = rows.select(
        xxhash64("text").alias("text_key"), explode(chunks).alias("chunk")
    )
    occurrences = materialize(
        exploded.select("text_key", xxhash64("chunk").alias("chunk_key"))
    )
    chunk_filter = BloomFilter(
        occurrences.groupBy("chunk_key").count().filter("count > 1"),
        "chunk_key",
        words=chunking.sieve_words,
    )
    doc_filter = BloomFilter(
        chunk_filter.flag(occurrences, "shared", "chunk_key").filter("shared"),
        "text_key",
        words=chunking.sieve_words,
    )

    flagged = doc_filter.flag(rows, "shares", xxhash64("text"))
    unique_docs = flagged.filter("NOT shares").select("row", "text")
    overlapping_docs = flagged.filter("shares").select(
        "row", chunks, monotonically_increasing_id().alias("row_no")
    )
    partially_encoded = _join_shared_encodings(
        materialize(overlapping_docs), chunk_filter, tokenizer
    )

    def chunk_and_encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span, texts in iter_text_slices(batch["text"]):
                encodings = (
                    map(tokenizer.encode, doc_chunks)
                    for doc_chunks in cut(texts, chunking, special_tokens).to_pylist()
                )
                yield _build_encoded_batch(
                    batch["row"][span], encodings, tokenizer, round_trip
                )

    def encode_remaining_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _DOCUMENTS_PER_BATCH):
            yield _build_encoded_batch(
                batch["row"],
                _encode_chunks(batch["parts"], tokenizer),
                tokenizer,
                round_trip,
            )

    result_types = {"ids": "array<int>"} | ({"decoded": "string"} if round_trip else {})
    schema = rows.select(
        "row",
        *(
            lit(None).cast(data_type).alias(name)
            for name, data_type in result_types.items()
        ),
    ).schema
    encoded = unique_docs.mapInArrow(chunk_and_encode, schema).union(
        partially_encoded.mapInArrow(encode_remaining_chunks, schema)
    )
    return unpack_row(encoded, {name: col(name) for name in result_types})


def decode(ids: Column | str, tokenizer: BpeTokenizer) -> Column:
    """Decode a column of token id arrays to text. Null decodes to an empty string."""

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        texts = (
            (
                tokenizer.decode(id_list.values.to_numpy().tolist())
                if id_list.is_valid
                else ""
            )
            for id_list in id_lists
        )
        return pa.array(texts, pa.string())

    return arrow_udf(decode_ids, "string")(ids)


def cut(
    texts: pa.Array,
    chunking: ChunkingConfig = ChunkingConfig(),
    special_tokens: tuple[str, ...] = (),
) -> pa.Array:
    """Split each text into non-empty chunks, never splitting a character or any of ``special_tokens``."""
    data, offsets = to_utf8_buffer(texts)
    byte_values = np.frombuffer(data, np.uint8)
    can_split = np.append(byte_values & 0xC0 != 0x80, True)
    for token in special_tokens:
        for match in re.finditer(re.escape(token.encode()), data):
            can_split[match.start() + 1 : match.end()] = False
    candidates = (
        np.flatnonzero(
            (_rolling_hash(byte_values) < (2**32 - 1) // chunking.typical)
            & can_split[1:]
        )
        + 1
    )
    candidates = candidates[
        offsets[np.searchsorted(offsets, candidates)] - candidates >= chunking.smallest
    ]

    boundaries = [0]
    text_ends = set(offsets.tolist())
    for position in np.union1d(candidates, offsets).tolist()[1:]:
        while (
            forced_split := boundaries[-1] + chunking.largest
        ) < position and can_split[forced_split:position].any():
            boundaries.append(
                forced_split + int(can_split[forced_split:position].argmax())
            )
        if position in text_ends or position - boundaries[-1] >= chunking.smallest:
            boundaries.append(position)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets),
        from_utf8_buffer(data, np.array(boundaries)),
    )


def _rolling_hash(byte_values: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of the window ending at each byte by repeatedly doubling the window width."""
    hashes = (byte_values.astype(np.uint32) + 1) * np.uint32(_HASH_MULTIPLIER)
    width = 1
    while width < _HASH_WINDOW_BYTES:
        hashes[width:] += hashes[:-width] * np.uint32(
            pow(_HASH_MULTIPLIER, width, 2**32)
        )
        width *= 2
    return hashes


def _join_shared_encodings(
    chunked_docs: DataFrame, chunk_filter: BloomFilter, tokenizer: BpeTokenizer
) -> DataFrame:
    """Return each ``row`` with its ordered ``parts``: token ids for shared chunks and raw text for the rest."""

    def encode_shared_chunks(chunks: pa.Array) -> dict:
        return {
            "ids": _to_token_id_array(
                [tokenizer.encode(chunk) for chunk in chunks.to_pylist()]
            )
        }

    exploded = chunked_docs.select(
        "row_no", posexplode_outer("chunks").alias("chunk_no", "chunk")
    )
    occurrences = chunk_filter.flag(
        exploded.fillna({"chunk": ""}), "shared", xxhash64("chunk")
    )
    shared_chunks = occurrences.filter("shared").withColumn(
        "digest", unhex(sha2("chunk", 256))
    )
    distinct_chunks = shared_chunks.groupBy("digest").agg(
        any_value("chunk").alias("chunk"), count("*").alias("uses")
    )
    ids = text_function(encode_shared_chunks, "ids array<int>")("chunk")["ids"].alias(
        "ids"
    )
    encoded_chunks = materialize(distinct_chunks.select("digest", "uses", ids))

    encoded_occurrences = salted_join(
        shared_chunks.select("row_no", "chunk_no", "digest"),
        encoded_chunks,
        "digest",
        "uses",
        col("row_no"),
    )
    parts = (
        encoded_occurrences.unionByName(
            occurrences.filter("NOT shared"), allowMissingColumns=True
        )
        .groupBy("row_no")
        .agg(
            sort_array(collect_list(struct("chunk_no", "chunk", "ids"))).alias("parts")
        )
    )
    return parts.join(chunked_docs.select("row_no", "row"), "row_no").select(
        "row", "parts"
    )


def _encode_chunks(
    parts: pa.Array, tokenizer: BpeTokenizer
) -> Iterator[list[list[int]]]:
    """Yield the token ids of each document's chunks, encoding any chunk that is still raw text."""
    flat_parts = parts.flatten()
    precomputed = flat_parts.field("ids")
    ids = precomputed.values.to_numpy()
    offsets = precomputed.offsets.to_numpy()
    chunk_encodings = (
        (
            ids[offsets[i] : offsets[i + 1]].tolist()
            if chunk is None
            else tokenizer.encode(chunk)
        )
        for i, chunk in enumerate(flat_parts.field("chunk").to_pylist())
    )
    for num_chunks in parts.value_lengths().to_pylist():
        yield list(islice(chunk_encodings, num_chunks))


def _build_encoded_batch(
    rows: pa.Array,
    encodings: Iterable[Iterable[list[int]]],
    tokenizer: BpeTokenizer,
    round_trip: bool,
) -> pa.RecordBatch:
    id_lists = [tokenizer.join(chunk_encodings) for chunk_encodings in encodings]
    decoded = (
        {"decoded": pa.array(map(tokenizer.decode, id_lists), pa.string())}
        if round_trip
        else {}
    )
    return pa.record_batch({"row": rows, "ids": _to_token_id_array(id_lists)} | decoded)


def _to_token_id_array(id_lists: list[list[int]]) -> pa.Array:
    return pa.array(id_lists, pa.list_(pa.int32()))

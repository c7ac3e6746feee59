"""Exact n-gram counts and lookups at scale.

An n-gram is represented as its tokens joined by single spaces. Hashes are only used to partition
n-grams and to filter out those definitely absent from a table; equality depends on the strings alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, inline

from canvass.llm.texts import (
    to_bytes_list,
    sizes_to_offsets,
    from_utf8_buffer,
    iter_text_slices,
    to_utf8_buffer,
)
from canvass.operators.blocks import pack_doubles, rebatch

# Sentinel tokens added before and after every text; neither can collide with a real word.
START, END = "", "\n"

# Number of text slices whose n-grams are encoded into the same blocks.
SLICES_PER_BATCH = 4
LOOKUP_REQUESTS_TYPE = "array<struct<bucket: long, parcel: binary, size: long, uses: array<int>, owners: binary>>"

_TAB = pa.scalar("\t", pa.large_string())
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ENTRIES_PER_BATCH = 1 << 18
_MAX_DECOMPRESSED_BYTES = 4 << 20

# Words up to this many bytes, including the trailing space, are read as two integers.
_SHORT_WORD_BYTES = 16
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_TWO_BIT_MASKS = np.array(
    [1 << i | 1 << j for i in range(64) for j in range(64)], np.uint64
).view(np.int64)


@dataclass(frozen=True)
class TokenBatch:
    """Several token sequences, such as tokenized texts, stored contiguously."""

    words: pa.Array
    """All tokens, each with a trailing space."""
    bounds: np.ndarray
    word_hashes: np.ndarray
    tails: np.ndarray
    """Tokens in this batch are equal if and only if both their hashes and tails match. Negative for long words."""

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        """Tokenize each text, lowercasing ASCII letters and adding the start and end sentinels."""
        contents = to_bytes_list(texts)
        # Periods act as placeholders for the sentinels until whitespace has been normalized.
        data = np.frombuffer(
            bytearray().join(b". %b . " % content for content in contents), np.uint8
        )
        text_offsets = sizes_to_offsets([len(content) + 5 for content in contents])
        data += (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
        data[data - ord("\t") < 5] = ord(" ")
        keep_mask = data != ord(" ")
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[text_offsets[:-1]], data[text_offsets[1:] - 2] = False, ord(END)
        data = data[keep_mask]
        return cls._spaced(data, _offsets_after_separator(data, END))

    @classmethod
    def spelled(cls, ngrams: pa.Array) -> TokenBatch:
        """Split each n-gram string into its tokens."""
        data, offsets = to_utf8_buffer(ngrams)
        delimited = np.insert(np.frombuffer(data, np.uint8), offsets[1:], ord(" "))
        return cls._spaced(delimited, offsets + np.arange(len(offsets)))

    @classmethod
    def _spaced(cls, data: np.ndarray, text_offsets: np.ndarray) -> TokenBatch:
        offsets = _offsets_after_separator(data, " ")
        windows = _uint64_windows(data)
        words = from_utf8_buffer(data, offsets)
        sizes = np.diff(offsets)
        heads = _read_uint64(windows, offsets[:-1], sizes)
        tails = np.zeros(len(sizes), np.uint64)
        tail_idx = np.flatnonzero(sizes > 8)
        # The high byte of a tail would be the trailing space, so it stores the word's size instead.
        word_sizes = sizes[tail_idx].view(np.uint64)
        tails[tail_idx] = (
            _read_uint64(windows, offsets[tail_idx + 1] - 8, 7) | word_sizes << 56
        )
        heads[tail_idx] += _mix_hash(tails[tail_idx])
        long_idx = tail_idx[word_sizes > _SHORT_WORD_BYTES]
        encoded = words.take(long_idx).dictionary_encode()
        codes = encoded.indices.to_numpy()
        heads[long_idx] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(encoded.dictionary)), np.uint64
        )[codes]
        tails.view(np.int64)[long_idx] = ~codes
        return cls(
            words,
            offsets.searchsorted(text_offsets),
            _mix_hash(heads),
            tails.view(np.int64),
        )

    def hashes(self, max_length: int) -> list[np.ndarray]:
        """Return the hash of the n-gram starting at each position, for each length from 1 to ``max_length``."""
        ngram_hashes = [self.word_hashes]
        for shift in range(1, max_length):
            ngram_hashes.append(
                _extend_hash(ngram_hashes[-1][:-1], ngram_hashes[0][shift:])
            )
        return ngram_hashes

    def within_one_text(self, length: int) -> np.ndarray:
        """Return a mask of the start positions whose n-gram does not cross a text boundary."""
        mask = np.ones(len(self.words), bool)
        mask[(self.bounds[1:, None] - np.arange(1, length)).clip(min=0)] = False
        return mask[: max(0, len(mask) - length + 1)]

    def spell(self, positions: np.ndarray, length: int) -> pa.Array:
        """Return the n-gram strings starting at the given positions."""
        return pc.ascii_rtrim(from_utf8_buffer(*self.listed(positions, length)), "\t")

    def listed(
        self, positions: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of the tab-terminated n-grams starting at the given positions, and their offsets."""
        data, offsets = to_utf8_buffer(
            self.words.take(
                np.column_stack([positions + shift for shift in range(length)]).ravel()
            )
        )
        buffer = np.frombuffer(data, np.uint8).copy()
        buffer[offsets[length::length] - 1] = ord("\t")
        return buffer, offsets[::length]

    def tally(
        self, positions: np.ndarray, length: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a representative position and a count per n-gram, sorted by the high 32 bits of ``hashes``.

        Only equal n-grams are counted together. On a hash collision, an n-gram may appear more than once.
        """
        position_bits = len(self.words).bit_length()
        keys = hashes.take(
            positions
        ) >> position_bits << position_bits | positions.view(np.uint64)
        keys.sort()
        positions = keys.view(np.int64) & 2**position_bits - 1
        keys >>= position_bits
        same_hash = np.flatnonzero(keys[1:] == keys[:-1])
        left = positions.take(same_hash)
        right = positions[1:].take(same_hash)
        differs = np.zeros(len(same_hash), bool)
        for shift in range(length):
            for token_keys in (self.word_hashes[shift:], self.tails[shift:]):
                differs |= token_keys.take(left) != token_keys.take(right)
        is_first = np.ones(len(positions), bool)
        is_first[1:][same_hash] = differs
        group_starts = np.flatnonzero(is_first)
        return positions.take(group_starts), np.diff(
            group_starts, append=len(positions)
        )


class WordIndex:
    """Hash index over a vocabulary of distinct words. Only long words and hash collisions are compared as strings."""

    def __init__(self, words: pa.Array):
        vocab = TokenBatch.spelled(words)
        hashes, first_indices = np.unique(vocab.word_hashes, return_index=True)
        self._hashes = pd.Index(hashes)
        self._firsts = np.append(first_indices, -1)
        self._tails = vocab.tails
        fallback_idx = np.flatnonzero(
            (vocab.tails < 0) | pd.Index(vocab.word_hashes).duplicated(keep=False)
        )
        self._awkward_words = vocab.words.take(fallback_idx)
        self._awkward_places = np.append(fallback_idx, -1)

    def places(self, tokens: TokenBatch) -> np.ndarray:
        """Return each token's index in the vocabulary, or -1 if it is absent."""
        indices = self._firsts.take(self._hashes.get_indexer(tokens.word_hashes))
        ambiguous = np.flatnonzero(
            (indices >= 0)
            & ((tokens.tails < 0) | (self._tails.take(indices) != tokens.tails))
        )
        matches = pc.index_in(
            tokens.words.take(ambiguous), self._awkward_words
        ).fill_null(-1)
        indices[ambiguous] = self._awkward_places[matches.to_numpy()]
        return indices


@dataclass(frozen=True)
class NgramBloomFilter:
    """A Bloom filter for use inside tasks. It has no false negatives; overfilling only adds false positives."""

    bits: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, length: int, words: int) -> NgramBloomFilter:
        """Build a filter of ``words`` 64-bit words from the equal-length n-grams in the ``sequence`` column."""

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local_bits = np.zeros(words, np.int64)
            for batch in batches:
                np.bitwise_or.at(
                    local_bits, *_address(_hash_ngrams(batch["sequence"]), words)
                )
            yield pa.record_batch(
                {
                    "place": np.flatnonzero(local_bits),
                    "bits": local_bits[local_bits != 0],
                }
            )

        partial_df = table.select("sequence").mapInArrow(
            set_bits, "place long, bits long"
        )
        merged = partial_df.groupBy("place").agg(bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(words, np.int64)
        bits[merged["place"].to_numpy()] = merged["bits"].to_numpy()
        return cls(bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means the n-gram is definitely absent."""
        indices, masks = _address(hashes, len(self.bits))
        return self.bits.take(indices) & masks == masks


def iter_token_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBatch]:
    """Tokenize the ``text`` column, a few megabytes at a time."""
    for slices in batched(
        (texts for batch in batches for _, texts in iter_text_slices(batch["text"])),
        SLICES_PER_BATCH,
    ):
        yield TokenBatch.of(pa.concat_arrays(slices))


def count_frequent_ngrams(
    texts: DataFrame,
    length: int,
    min_count: int,
    subgram_filter: NgramBloomFilter,
    num_buckets: int,
) -> DataFrame:
    """Return each ``sequence`` of ``length`` tokens that occurs at least ``min_count`` times, with its count ``n``.

    ``subgram_filter`` holds the frequent (n-1)-grams, which must include the prefix and suffix of any
    frequent n-gram. Most candidates still occur only once, so they are hash-partitioned into
    ``num_buckets`` buckets and shuffled as compressed blocks, which is far cheaper than one row each.
    """

    def partition_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens in iter_token_batches(batches):
            subgram_hashes, ngram_hashes = tokens.hashes(length)[-2:]
            in_filter = subgram_filter.may_hold(subgram_hashes)
            if len(
                positions := np.flatnonzero(
                    in_filter[:-1] & in_filter[1:] & tokens.within_one_text(length)
                )
            ):
                positions, counts = tokens.tally(positions, length, ngram_hashes)
                bucket_ids = (ngram_hashes.take(positions) >> 32) * np.uint64(
                    num_buckets
                ) >> 32
                yield _encode_count_blocks(
                    *tokens.listed(positions, length), counts, bucket_ids.view(np.int64)
                )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        data = _decompress(blocks["parcel"], blocks["size"].to_numpy())
        partial_counts = _decompress(
            blocks["uses"], 4 * blocks["entries"].to_numpy()
        ).view("<i4")
        offsets = _offsets_after_separator(data, "\t")
        candidates = _find_frequent_candidates(min_count, data, offsets, partial_counts)
        encoded = from_utf8_buffer(data, offsets).take(candidates).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), partial_counts.take(candidates)
        ).astype(np.int64)
        frequent_idx = np.flatnonzero(counts >= min_count)
        ngrams = pc.ascii_rtrim(encoded.dictionary.take(frequent_idx), "\t")
        return pa.table(
            {"sequence": ngrams.cast(pa.string()), "n": counts[frequent_idx]}
        )

    blocks_df = texts.mapInArrow(
        partition_candidates,
        "bucket long, parcel binary, size long, uses binary, entries long",
    )
    return blocks_df.groupBy("bucket").applyInArrow(
        merge_counts, "sequence string, n long"
    )


def requests(
    ngrams: pa.Array,
    hashes: np.ndarray,
    text_indices: np.ndarray,
    num_texts: int,
    num_buckets: int,
) -> pa.Array:
    """Build a ``LOOKUP_REQUESTS_TYPE`` column for a batch of texts, with all requests stored in the first row.

    ``ngrams``, ``hashes`` and ``text_indices`` each have one entry per n-gram occurrence.
    """
    if not len(ngrams):
        return pa.nulls(num_texts)
    blocks = _encode_blocks(
        ngrams, hashes % np.uint64(num_buckets), text_indices
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.minimum(np.arange(num_texts + 1), 1) * len(blocks), blocks
    )


def lookup_and_sum_by_text(
    requests_df: DataFrame, table: DataFrame, amounts: Sequence[str], num_buckets: int
) -> DataFrame:
    """Sum the table's ``amounts`` by ``row_no`` over every occurrence of its ``sequence`` in the text; nulls count as 0.

    ``requests_df`` has a ``requests`` column and a ``row_no`` that is consecutive within each batch of texts. An n-gram
    is shuffled once per batch, compressed. A task holds one bucket of the table in memory and streams its requests.
    """

    def partition_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _ENTRIES_PER_BATCH):
            ngrams = batch["sequence"].cast(pa.large_string())
            values = np.nan_to_num(
                batch["amounts"].flatten().to_numpy(zero_copy_only=False)
            ).reshape(len(batch), -1)
            yield _encode_blocks(
                ngrams, _hash_ngrams(ngrams) % np.uint64(num_buckets), amounts=values
            )

    def join_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            run
            for batch in batches
            for run in _split_by_key(batch, batch["turn"].to_numpy())
        )
        table_key = None
        for sort_key, group in groupby(runs, lambda run: run["turn"][0].as_py()):
            if sort_key % 2 == 0:
                entries = pa.Table.from_batches(group)
                table_ngrams, table_key = (
                    _decode_blocks(entries).dictionary_encode(),
                    sort_key,
                )
                columns = np.hstack(
                    [
                        np.frombuffer(x).reshape(len(amounts), -1)
                        for x in to_bytes_list(entries["amounts"])
                    ]
                )
                values = {
                    name: np.bincount(table_ngrams.indices, column)
                    for name, column in zip(amounts, columns)
                }
            elif table_key == sort_key - 1:
                for run in group:
                    for blocks in _split_by_key(
                        run, run["size"].to_numpy().cumsum() // _MAX_DECOMPRESSED_BYTES
                    ):
                        yield _resolve_lookups(blocks, table_ngrams.dictionary, values)

    # "turn" is the sort key: a bucket's table entries get an even value and its requests the next odd one.
    packed_df = table.select("sequence", pack_doubles(amounts).alias("amounts"))
    entries_df = packed_df.mapInArrow(
        partition_table,
        "bucket long, parcel binary, size long, uses array<int>, amounts binary",
    )
    return (
        entries_df.unionByName(
            requests_df.select("row_no", inline("requests")), allowMissingColumns=True
        )
        .repartition("bucket")
        .withColumn("turn", 2 * col("bucket") + col("owners").isNotNull().cast("int"))
        .sortWithinPartitions("turn")
        .mapInArrow(
            join_buckets,
            ", ".join(["row_no long", *(f"{name} double" for name in amounts)]),
        )
        .groupBy("row_no")
        .agg(*(F.sum(name).alias(name) for name in amounts))
    )


def _encode_count_blocks(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Compress n-grams and their counts into one block per bucket. ``bucket_ids`` must be sorted ascending."""
    bounds = np.append(np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids))
    contents = np.split(data, offsets[bounds[1:-1]]), np.split(
        counts.astype("<i4"), bounds[1:-1]
    )
    ngram_blocks, count_blocks = (
        [pa.compress(part, "zstd", asbytes=True) for part in parts]
        for parts in contents
    )
    columns = [
        bucket_ids[bounds[:-1]],
        ngram_blocks,
        np.diff(offsets[bounds]),
        count_blocks,
        np.diff(bounds),
    ]
    return pa.record_batch(
        columns, names=["bucket", "parcel", "size", "uses", "entries"]
    )


def _decompress(blocks: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    contents = (
        pa.decompress(data, size, "zstd", True)
        for data, size in zip(to_bytes_list(blocks), sizes.tolist())
    )
    return np.frombuffer(b"".join(contents), np.uint8)


def _find_frequent_candidates(
    min_count: int, data: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the indices of entries that reach ``min_count`` when grouped by a hash of their first and last 8 bytes."""
    windows = _uint64_windows(data)
    sizes = np.diff(offsets).clip(max=8)
    hashes = _extend_hash(
        _mix_hash(_read_uint64(windows, offsets[:-1], sizes)),
        _mix_hash(_read_uint64(windows, offsets[1:] - sizes, sizes)),
    )
    slots = (hashes >> 64 - len(counts).bit_length()).view(np.int64)
    return np.flatnonzero((np.bincount(slots, counts) >= min_count).take(slots))


def _split_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with the same key. Keys must be non-negative."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1)).tolist()
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _resolve_lookups(
    blocks: pa.RecordBatch, table_ngrams: pa.Array, values: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Look up the n-grams in the request blocks and sum the matching values per text."""
    counts = blocks["uses"].flatten().to_numpy()
    sizes = np.add.reduceat(
        counts, sizes_to_offsets(blocks["uses"].value_lengths().to_numpy())[:-1]
    )
    byte_planes = (
        pa.decompress(data, 4 * size, "zstd")
        for data, size in zip(to_bytes_list(blocks["owners"]), sizes.tolist())
    )
    text_indices = (
        np.hstack(
            [np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in byte_planes]
        )
        .T.ravel()
        .view("<i4")
    )
    table_idx = (
        pc.index_in(_decode_blocks(blocks), table_ngrams.cast(pa.large_string()))
        .fill_null(-1)
        .to_numpy()
        .repeat(counts)
    )
    matched = np.flatnonzero(table_idx >= 0)
    row_numbers = pa.array(
        (blocks["row_no"].to_numpy().repeat(sizes) + text_indices)[matched]
    ).dictionary_encode()
    codes, table_idx = row_numbers.indices.to_numpy(), table_idx[matched]
    sums = {
        name: np.bincount(codes, column[table_idx]).astype(float)
        for name, column in values.items()
    }
    return pa.record_batch({"row_no": row_numbers.dictionary, **sums})


def _decode_blocks(blocks: pa.Table | pa.RecordBatch) -> pa.Array:
    """Decompress the blocks and return their n-grams in order."""
    contents = zip(to_bytes_list(blocks["parcel"]), blocks["size"].to_numpy().tolist())
    decompressed = pa.array(
        [pa.decompress(data, size, "zstd", True) for data, size in contents],
        pa.large_string(),
    )
    return pc.split_pattern(decompressed, "\t").flatten()


def _encode_blocks(
    ngrams: pa.Array,
    bucket_ids: np.ndarray,
    text_indices: np.ndarray | None = None,
    amounts: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Encode each bucket's distinct n-grams as compressed tab-separated text, with their occurrence counts.

    If given, the ``text_indices`` of the occurrences and each n-gram's summed ``amounts`` are included.
    """
    encoded = ngrams.dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.bincount(codes).astype(np.int32)
    bucket_by_code = np.empty(len(counts), np.int64)
    bucket_by_code[codes] = bucket_ids
    # Sort by count within each bucket, since runs of equal counts compress well in the shuffle.
    order = np.argsort(bucket_by_code << 32 | counts, kind="stable")
    unique_buckets, sizes = np.unique_counts(bucket_by_code)
    bounds = sizes_to_offsets(sizes)
    contents = to_bytes_list(
        pc.binary_join(
            pa.ListArray.from_arrays(bounds, encoded.dictionary.take(order)), _TAB
        )
    )
    blocks = {
        "bucket": unique_buckets,
        "parcel": [pa.compress(content, "zstd", asbytes=True) for content in contents],
        "size": [len(content) for content in contents],
        "uses": pa.ListArray.from_arrays(bounds, counts[order]),
    }
    if amounts is not None:
        sums = np.array([np.bincount(codes, column)[order] for column in amounts.T])
        blocks["amounts"] = [
            part.tobytes() for part in np.split(sums, bounds[1:-1], axis=1)
        ]
    if text_indices is not None:
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.arange(len(order))
        # Split into byte planes so that the zero high bytes of small integers compress away.
        byte_planes = (
            np.sort(ranks[codes] << 32 | text_indices)
            .astype("<i4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        parts = np.split(byte_planes, sizes_to_offsets(counts[order])[bounds[1:-1]])
        blocks["owners"] = [
            pa.compress(part.T.tobytes(), "zstd", asbytes=True) for part in parts
        ]
    return pa.record_batch(blocks)


def _hash_ngrams(ngrams: pa.Array) -> np.ndarray:
    """Hash n-gram strings of any length, consistently with ``TokenBatch.hashes``."""
    tokens = TokenBatch.spelled(ngrams)
    word_hashes = tokens.word_hashes
    starts = tokens.bounds[:-1]
    lengths = np.diff(tokens.bounds)
    hashes = word_hashes[starts]
    for shift in range(1, lengths.max(initial=0)):
        active = np.flatnonzero(lengths > shift)
        hashes[active] = _extend_hash(
            hashes[active], word_hashes[starts[active] + shift]
        )
    return hashes


def _offsets_after_separator(data: np.ndarray, separator: str) -> np.ndarray:
    """Return offset 0 and the offset after each separator."""
    is_start = np.ones(len(data) + 1, bool)
    np.equal(data, ord(separator), out=is_start[1:])
    return np.flatnonzero(is_start)


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a sliding window of the eight bytes at each offset, as little-endian integers."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)


def _read_uint64(
    windows: np.ndarray, offsets: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read ``sizes`` bytes (at most eight) at each offset as an integer."""
    values = windows[offsets]
    values &= _PREFIX_BYTE_MASKS.take(sizes, mode="clip")
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix the bits bijectively, so that distinct inputs never collide."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= _HASH_MULTIPLIER
    return mixed


def _extend_hash(prefix_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (prefix_hashes >> 29 ^ prefix_hashes) * _HASH_MULTIPLIER + words


def _address(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    signed = hashes.view(np.int64)
    masks = _TWO_BIT_MASKS.take(signed >> 20 & 4095) | _TWO_BIT_MASKS.take(
        signed >> 8 & 4095
    )
    return ((hashes >> 32) * np.uint64(words) >> 32).view(np.int64), masks

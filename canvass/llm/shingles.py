"""Vectorized shingle hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from canvass.llm.texts import to_bytes_list, sizes_to_offsets

# XXH64 hashes inputs shorter than one stripe in a short sequence of mixing steps, using these primes.
_XXH64_STRIPE_BYTES = 32
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_SHINGLES_AT_ONCE = 1 << 17


def hash_shingles_batch(
    texts: pa.Array, shingle_words: int, seed: int = 42
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``texts.shingle_hashes`` of all texts, and the offsets delimiting each text's hashes."""
    data, word_offsets, word_bounds = _normalize_texts(texts)
    word_counts = np.diff(word_bounds)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(widths > 0, word_counts - widths + 1, 0)
    shingle_bounds = sizes_to_offsets(shingle_counts)
    first_words = np.arange(shingle_bounds[-1]) + (word_bounds - shingle_bounds)[
        :-1
    ].repeat(shingle_counts)
    widths = widths.repeat(shingle_counts)
    hashes = np.empty(len(first_words), np.uint64)
    for chunk_start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_AT_ONCE)
        starts = word_offsets.take(first_words[chunk])
        ends = word_offsets.take(first_words[chunk] + widths[chunk]) - 1
        hashes[chunk] = _hash_spans(data, starts, ends, seed)
    return hashes, shingle_bounds


def _normalize_texts(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a buffer of lowercased, space-terminated words, their byte offsets, and each text's word bounds."""
    encoded_texts = to_bytes_list(texts)
    data = np.frombuffer(bytearray(b" ").join([*encoded_texts, b""]), np.uint8)
    data += (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    data[data - ord("\t") < 5] = ord(" ")
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    text_offsets = sizes_to_offsets([len(text) + 1 for text in encoded_texts])
    text_offsets -= np.flatnonzero(~keep_mask).searchsorted(text_offsets)
    data = data[keep_mask]
    word_offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    return (
        data.tobytes() + bytes(_XXH64_STRIPE_BYTES),
        word_offsets,
        word_offsets.searchsorted(text_offsets),
    )


def _hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the XXH64 hash of each byte span.

    Short spans of equal size take the same steps, so they are vectorized. Long spans are hashed individually.
    """
    sizes = np.minimum(ends - starts, _XXH64_STRIPE_BYTES).astype(np.uint8)
    hashes = np.empty(len(starts), np.uint64)
    *short_groups, long_indices = np.split(
        sizes.argsort(kind="stable"),
        np.bincount(sizes, minlength=_XXH64_STRIPE_BYTES).cumsum()[
            :_XXH64_STRIPE_BYTES
        ],
    )
    windows = np.ndarray(
        len(data) - _XXH64_STRIPE_BYTES, f"V{_XXH64_STRIPE_BYTES}", data, strides=1
    )
    for size, indices in enumerate(short_groups):
        if len(indices):
            hashes[indices] = _short_xxh64(
                windows[starts.take(indices)]
                .view(np.uint8)
                .reshape(-1, _XXH64_STRIPE_BYTES),
                size,
                seed,
            )
    long_spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:end], seed) for start, end in long_spans),
        np.uint64,
    )
    return hashes


def _short_xxh64(rows: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Compute the XXH64 hash of the first ``size`` bytes of each row."""
    state = np.full(len(rows), (seed + _P5 + size) % 2**64, np.uint64)
    for lane in rows.view("<u8").T[: size // 8]:
        state = _rotate_left(state ^ _rotate_left(lane * _P2, 31) * _P1, 27) * _P1 + _P4
    for lane in rows.view("<u4").T[size // 8 * 2 : size // 4]:
        state = _rotate_left(state ^ lane * np.uint64(_P1), 23) * _P2 + _P3
    for lane in rows.T[size // 4 * 4 : size]:
        state = _rotate_left(state ^ lane * np.uint64(_P5), 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits

"""Byte-level BPE tokenizer: encoding, decoding and exact concatenation of separately encoded chunks."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken

# Merges apply only within these pre-tokens: contractions, letters, digits, other symbols and whitespace.
PRETOKENIZE_PATTERN = (
    r"(?:'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Splitting a text only affects pre-token boundaries within three bytes of the split point.
_MARGIN = 4


@dataclass(frozen=True)
class BpeTokenizer:
    """Tokenizer loaded from a ``tokenizer.json``. It is serialized with the job, so executors do not need the file."""

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> BpeTokenizer:
        """Load a plain byte-level BPE tokenizer whose IDs follow merge order; raise ``ValueError`` otherwise."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        # Printable bytes map to themselves; the rest are stored as code points starting at 256.
        unprintable_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable_bytes, start=256))
        ordinary_tokens = (
            (token, rank)
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        )
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): rank
                for token, rank in ordinary_tokens
            },
            special_tokens,
        )

    def encode(self, text: str) -> list[int]:
        """Encode text to token IDs, mapping any special tokens in the text to their own IDs."""
        if any(token in text for token in self.special):
            return self._merger.encode(text, allowed_special="all")
        return self._merger.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        """Decode token IDs to text, including special tokens. Invalid UTF-8 is replaced with U+FFFD."""
        return self._merger.decode(ids)

    def join(self, encodings: Iterable[list[int]]) -> list[int]:
        """Return the token IDs for the concatenation of encoded chunks. No chunk may end inside a special token."""
        joined: list[int] = []
        for ids in encodings:
            self._append(joined, ids)
        return joined

    def _append(self, left: list[int], right: list[int]) -> None:
        """Append ``right`` to ``left``, re-encoding a boundary window that expands until its outer tokens match.

        A sequence is a valid BPE encoding if and only if every adjacent token pair is. So once the window
        matches one side on a token far enough from any split point, all tokens beyond it are also correct.
        """
        lookback = lookahead = 2 * _MARGIN
        while True:
            start = max(len(left) - lookback, 0)
            end = min(lookahead, len(right))
            while start and left[start] in self._continuing:
                start -= 1
            while end < len(right) and right[end] in self._continuing:
                end += 1
            window = self.encode(self.decode(left[start:] + right[:end]))
            left_matches = (
                start == 0 or window[:_MARGIN] == left[start : start + _MARGIN]
            )
            right_matches = (
                end == len(right) or window[-_MARGIN:] == right[end - _MARGIN : end]
            )
            if left_matches and right_matches:
                left[start:] = window + right[end:]
                return
            lookback = lookback if left_matches else 2 * lookback
            lookahead = lookahead if right_matches else 2 * lookahead

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "codec",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _continuing(self) -> frozenset[int]:
        """IDs of the tokens that start with a UTF-8 continuation byte."""
        return frozenset(
            rank for token, rank in self.ranks.items() if token[0] & 0xC0 == 0x80
        )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [spec["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merge_ids == sorted(merge_ids)

import pyarrow as pa
import pytest

from canvass.llm import shingles
from canvass.llm.texts import shingle_hashes
from tests.llm.corpus import prose


@pytest.mark.parametrize("length", [1, 3, 5])
@pytest.mark.parametrize(
    "texts",
    [
        [""],
        [
            " \t",
            "One",
            "",
            "\n@A  Z[\x0b",
            "ä\xa0Ö 中文\x1c\x00 😀 \x08\x0e",
            prose(1, 700),
            "",
        ],
        [prose(2).replace(" ", "")[:size] for size in range(70)],
    ],
)
def test_batch_hashes_match_per_text_hashes(texts, length, monkeypatch):
    monkeypatch.setattr(shingles, "_SHINGLES_AT_ONCE", 300)
    hashes, offsets = shingles.hash_shingles_batch(pa.array(texts), length)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            hashes[start:end].tolist() == shingle_hashes(text.encode(), length).tolist()
        )

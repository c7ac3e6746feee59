"""A single-pass, linear-time HTML tokenizer that accepts any string.

The standard library's parser takes quadratic time on unterminated tags, emits them as text, and
raises on overlong character references, so a single crawled page could stall or fail a job.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

START, END, DATA = "start", "end", "data"

# Once started, each alternative always matches, at worst to the end of the page, so no input is rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+) )*+) >?  # tag
      | !-- (?: -?> | .*? (?:--!?>|\Z) )  # comment
      | [!?/] [^>]*+ >?  # declaration or instruction
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_SELF_CLOSING_SUFFIXES = ('"/', "'/", " /", "\n/", "\t/")
_OVERLONG_CHARREF_PATTERN = re.compile("&#([0-9]{9,})")
# Inside raw text elements, only the element's own end tag is treated as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in ("script", "style", "textarea", "title")
}


def tokenize_html(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(START, tag, attribute text)``, ``(END, tag, "")`` and ``(DATA, decoded text, "")`` in document order.

    Tag names are lowercased. Comments and declarations are skipped, even when they are unterminated.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        if match.start() > pos:
            yield DATA, _unescape_html(page[pos : match.start()]), ""
        pos = match.end()
        slash, name, attr_text = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if slash:
            yield END, tag, ""
            continue
        yield START, tag, attr_text
        if attr_text == "/" or attr_text.endswith(_SELF_CLOSING_SUFFIXES):
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            start = pos
            pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
            yield DATA, _unescape_html(page[start:pos]), ""
    if pos < len(page):
        yield DATA, _unescape_html(page[pos:]), ""


def parse_attributes(text: str) -> list[tuple[str, str]]:
    """Parse a start tag's attribute text into (lowercase name, value) pairs; a missing value is an empty string."""
    return [
        (name.lower(), double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            text
        )
    ]


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Truncating is safe: eight significant digits already exceed the Unicode range and decode to U+FFFD.
    return html.unescape(
        _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: "&#0" + match[1].lstrip("0")[:8], text
        )
    )

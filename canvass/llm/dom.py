"""Parse the visible content of an HTML page into an array-backed DOM tree, tolerating unclosed tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from canvass.llm import markup

TEXT_NODE_TAG = "#text"
ANNOTATION_ATTRIBUTE = "data-main"

# Tag names and keywords in class, id and role attributes that hint at an element's purpose.
HINT_KEYWORDS = {
    "article": "article main",
    "content": "content post entry story prose text body",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar skip",
    "header": "header masthead topbar logo brand branding",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending share social",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup overlay newsletter subscribe disclaimer",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner",
    "form": "form button label search login signup",
    "comment": "comment comments commentlist reply replies respond responses discussion disqus reactions",
}

_HINT_BIT_BY_KEYWORD = {
    keyword: 1 << index
    for index, keywords in enumerate(HINT_KEYWORDS.values())
    for keyword in keywords.split()
}
_HINT_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})
_ATTRIBUTE_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML element categories: void (no content), never rendered as text, and inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
# These tags only affect text styling and are often misnested.
_FORMATTING_TAGS = frozenset("b big code em i s small strike strong tt u".split())
# The end tags of these elements do not close a block opened inside them.
_NON_BLOCK_CLOSING_TAGS = _INLINE_TAGS - {"a", "button"}
# Maps a start tag to the open elements it implicitly closes and the ancestors that limit the search scope.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}


@dataclass
class DomTree:
    """Nodes in document order, so parents precede their children. Node 0 is the root, and text runs are leaves."""

    title: str = ""
    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["html"])
    cues: list[int] = field(default_factory=lambda: [0])
    """Per-node bitmask with one bit for each group in ``HINT_KEYWORDS``."""
    runs: dict[int, TextRun] = field(default_factory=dict)

    def text_of(self, nodes: Iterable[int]) -> str:
        """Return the text of the given text nodes, one line per block, with whitespace collapsed."""
        blocks = groupby((self.runs[node] for node in nodes), attrgetter("block"))
        lines = (
            " ".join("".join(piece for run in runs for piece in run.pieces).split())
            for _, runs in blocks
        )
        return "\n".join(lines)


@dataclass
class TextRun:
    """A contiguous span of text, which may include inline formatting and links."""

    block: int
    is_main: bool
    """True if the nearest ancestor with a ``data-main`` attribute sets it to a value other than 0."""
    pieces: list[str]
    chars: int = 0
    link_chars: int = 0
    stops: int = 0


def parse_page(html: str) -> DomTree:
    """Parse any string as HTML, dropping scripts, styles, hidden elements and comments and decoding entities."""
    builder = _DomBuilder()
    for token_type, value, attribute_text in markup.tokenize_html(html):
        if token_type == markup.START:
            builder.start(
                value, markup.parse_attributes(attribute_text) if attribute_text else []
            )
        elif token_type == markup.END:
            builder.end(value)
        else:
            builder.add_text(value)
    return builder.page


class _OpenElement(NamedTuple):
    """An entry in the stack of open elements, with the state inherited by the text inside it."""

    tag: str
    node: int
    block_place: int
    """Stack index of the innermost open block element."""
    is_shown: bool
    is_link: bool
    is_main: bool


class _DomBuilder:
    def __init__(self):
        self.page = DomTree()
        self._open = [_OpenElement("", 0, 0, True, False, False)]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._block = 0
        self._run: TextRun | None = None
        self._gap = ""

    def start(self, tag: str, attrs: list[tuple[str, str]]) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag in _FORMATTING_TAGS
            and not attrs
        ):
            if tag in ("br", "hr") and self._open[-1].is_shown:
                self._end_block()
            return
        is_block = tag not in _INLINE_TAGS and tag not in _NON_RENDERED_TAGS
        self._end_implied(tag, is_block)
        _, node, block_index, is_visible, is_link, is_main = self._open[-1]
        hints = _HINT_BIT_BY_KEYWORD.get(tag, 0)
        for name, value in attrs:
            if name in _HINT_ATTRIBUTES:
                for token in _ATTRIBUTE_TOKEN_PATTERN.findall(value):
                    hints |= _HINT_BIT_BY_KEYWORD.get(token.lower(), 0)
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value)
            ):
                is_visible = False
            elif name == ANNOTATION_ATTRIBUTE:
                is_main = value != "0"
            elif name == "href":
                is_link = True
        is_visible = is_visible and tag not in _NON_RENDERED_TAGS
        if is_visible and is_block:
            self._end_block()
        if is_visible and (is_block or hints):
            node, self._run = self._add(node, tag, hints), None
        stack_index = len(self._open)
        self._places[tag].append(stack_index)
        self._open.append(
            _OpenElement(
                tag,
                node,
                stack_index if is_block else block_index,
                is_visible,
                is_link,
                is_main,
            )
        )

    def end(self, tag: str) -> None:
        """Handle an end tag like a browser: an unmatched ``</p>`` or ``</br>`` breaks the line; misplaced tags are ignored."""
        if not self._places[tag]:
            if tag in ("p", "br") and self._open[-1].is_shown:
                self._end_block()
            return
        stack_index = self._places[tag][-1]
        table_indices = self._places["table"]
        crosses_block = (
            tag in _NON_BLOCK_CLOSING_TAGS and stack_index < self._open[-1].block_place
        )
        crosses_table = (
            table_indices
            and stack_index < table_indices[-1]
            and tag not in _NON_RENDERED_TAGS
        )
        if not (crosses_block or crosses_table):
            self._close_from(stack_index)

    def add_text(self, data: str) -> None:
        tag, node, _, is_visible, is_link, is_main = self._open[-1]
        if not is_visible:
            if tag == "title" and not self.page.title:
                self.page.title = " ".join(data.split())
            return
        num_chars = len(data.strip())
        if self._run is None and num_chars:
            self._run = self.page.runs[self._add(node, TEXT_NODE_TAG, 0)] = TextRun(
                self._block, is_main, [self._gap]
            )
        self._gap = " " if data[-1:].isspace() else ""
        if run := self._run:
            run.pieces.append(data)
            run.chars += num_chars
            run.link_chars += num_chars * is_link
            run.stops += data.count(".") + data.count(",")

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            closed = self._open.pop()
            self._places[closed.tag].pop()
            if closed.node != self._open[-1].node:
                self._run = None
                if closed.tag not in _INLINE_TAGS:
                    self._end_block()

    def _add(self, parent: int, tag: str, hints: int) -> int:
        self.page.parents.append(parent)
        self.page.tags.append(tag)
        self.page.cues.append(hints)
        return len(self.page.tags) - 1

    def _end_block(self) -> None:
        self._block += 1
        self._run = None

    def _end_implied(self, tag: str, is_block: bool) -> None:
        if tag in _IMPLIED_END_TAGS:
            sibling_index, scope_index = (
                self._innermost(tags) for tags in _IMPLIED_END_TAGS[tag]
            )
            if sibling_index > scope_index:
                self._close_from(sibling_index)
        if (
            is_block
            and self._places["p"]
            and self._open[-1].is_shown == self._open[self._places["p"][-1]].is_shown
        ):
            self._close_from(self._places["p"][-1])

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [0] + [indices[-1] for tag in tags if (indices := self._places[tag])]
        )

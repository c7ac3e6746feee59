"""Synthetic annotated pages, used as seed training data when users have no annotations of their own.

Each page is a generated article in a random layout. Layouts identify their sections with semantic
tags, with descriptive class names, or not at all.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from canvass.llm.dom import ANNOTATION_ATTRIBUTE, HINT_KEYWORDS
from canvass.llm.filler import generate_pseudoword

_PAGES_PER_TASK = 200
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "article": "article",
}


def generate_seed_pages(spark: SparkSession, size: int = 1000) -> DataFrame:
    """Generate an ``html`` column of pages whose main content is annotated as ``fit_extractor`` expects."""

    def render_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(map(starter_page, seeds.to_pylist()), pa.string())

    seeds_df = spark.range(0, size, numPartitions=size // _PAGES_PER_TASK + 1)
    return seeds_df.select(arrow_udf(render_pages, "string")("id").alias("html"))


def starter_page(seed: int) -> str:
    """Generate the HTML of one page deterministically from a random seed."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int):
        self._draw = random.Random(seed)
        self._vocabulary = [generate_pseudoword(self._draw) for _ in range(60)]
        self._is_semantic = self._chance(0.5)
        self._named_share = self._draw.choice((0, 0.8, 1, 1, 1))
        self._stop = self._draw.choice((".", ".", ".", ".", ".", "!", ""))
        self._site = self._words(1, 2)

    def page(self) -> str:
        headline = self._words(1, 12)
        article = self._story(headline) + self._some(
            (self._comments, 0.45), (self._link_box, 0.25), (self._advert, 0.2)
        )
        if self._chance(0.5):
            article = self._main(article)
        columns = [article, self._some((self._sidebar, 0.5))]
        self._draw.shuffle(columns)
        layout = (
            "<table><tr><td>{}</td><td>{}</td></tr></table>"
            if self._chance(0.08)
            else self._wrapped("{}{}")
        )
        top_html = self._some(
            (self._header, 0.6),
            (self._menu, 0.6),
            (self._notice, 0.3),
            (self._advert, 0.35),
        )
        bottom_html = self._some(
            (self._footer, 0.9), (self._notice, 0.2), (self._form, 0.15)
        )
        body = top_html + layout.format(*columns) * self._chance(0.97) + bottom_html
        if self._chance(0.12):
            page_class = self._draw.choice(
                (
                    "has-sidebar",
                    "nav-closed",
                    "comments-open",
                    "with-ads",
                    "fixed-header",
                )
            )
            body = (
                f"<form>{body}</form>"
                if self._chance(0.2)
                else f'<div class="page {page_class}">{body}</div>'
            )
        elif self._chance(0.05):
            body = self._story(headline)
        title = self._draw.choice(
            (headline, headline, f"{headline} | {self._site}", self._site, "")
        )
        return f"<html><head><title>{title}</title></head><body>{self._wrapped(body)}</body></html>"

    def _story(self, headline: str) -> str:
        level = self._draw.choice((1, 1, 1, 1, 2))
        heading = (
            f'<h{level} {ANNOTATION_ATTRIBUTE}="1">{headline}</h{level}>'
            * self._chance(0.9)
        )
        if heading and self._chance(0.15):
            heading = self._part("header", heading)
        paragraph_template = self._draw.choice(
            ("<p>{}</p>",) * 6 + ("<p>{}", "<div>{}</div>", "{}<br><br>")
        )
        num_paragraphs = self._draw.choice((1, 1, 2, 3, 5, 8, 12, 20, 40))
        blocks = [
            paragraph_template.format(self._prose()) for _ in range(num_paragraphs)
        ]
        for _ in range(self._draw.choice((0, 0, 1, 2, 2 + num_paragraphs // 4))):
            blocks.insert(self._draw.randint(1, len(blocks)), self._inset())
        if self._chance(0.12):
            blocks = [
                f"<section>{''.join(blocks[i : i + 3])}</section>"
                for i in range(0, len(blocks), 3)
            ]
        boilerplate = (
            self._advert,
            self._advert,
            self._link_box,
            self._notice,
            self._form,
            self._footer,
            self._menu,
        )
        for _ in range(
            self._draw.choice((0, 0, 1, 2)) if self._named_share == 1 else 0
        ):
            blocks.insert(
                self._draw.randint(1, len(blocks)), self._draw.choice(boilerplate)()
            )
        text = "".join(blocks) + self._some(
            (self._comments, 0.1 * self._named_share), (self._link_box, 0.1)
        )
        if self._chance(0.3):
            return self._part(
                "article", heading + self._part("content", text, is_main=True)
            )
        if self._chance(0.15):
            return heading + self._part("article", text, is_main=True)
        role = "article" if self._is_semantic or self._chance(0.4) else "content"
        return self._part(role, heading + text, is_main=True)

    def _main(self, inner_html: str) -> str:
        if self._is_semantic:
            return f"<main>{inner_html}</main>"
        return self._part(self._draw.choice(("article", "content")), inner_html)

    def _table_row(self) -> str:
        return f"<tr><td>{self._words(1, 3)}<td>{self._words(1, 6)}"

    def _inset(self) -> str:
        builders = (
            lambda: f"<h2>{self._words(1, 8)}</h2>",
            lambda: f"<h3>{self._words(1, 8)}</h3><p>{self._prose()}</p>",
            lambda: f"<blockquote><p>{self._prose()}</p></blockquote>",
            lambda: f"<pre>{self._words(3, 40)}</pre>",
            lambda: f"<figure><img><figcaption>{self._words(2, 14)}</figcaption></figure>",
            lambda: f"<ul>{self._several(lambda: f'<li>{self._sentence()}</li>', 2, 6)}</ul>",
            lambda: f"<table>{self._several(self._table_row, 2, 4)}</table>",
        )
        return self._draw.choice(builders)()

    def _header(self) -> str:
        template = self._draw.choice(
            (
                "<h1>{}</h1>",
                "<h1><a href>{}</a></h1>",
                "<a href>{}</a>",
                "<div>{}</div>",
            )
        )
        tagline = f"<p>{self._words(2, 12)}</p>" * self._chance(0.4)
        return self._part(
            "header",
            template.format(self._site)
            + tagline
            + self._some((self._menu, 0.6), (self._form, 0.2)),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _link_box(self) -> str:
        return self._part(
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.7) + self._links(1, 9),
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            card = f"<h3><a href>{self._words(2, 8)}</a></h3><p>{self._sentence()}</p>"
            return (
                self._part("article", card)
                if self._chance(0.4)
                else f"<div>{card}</div>"
            )

        about = (
            f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.6)
            + f"<p>{self._prose()}</p>"
        )
        widgets = self._draw.sample(
            [about, self._links(1, 7), self._several(build_teaser, 1, 3)],
            self._draw.randint(1, 2),
        )
        return self._part("sidebar", "".join(widgets))

    def _comments(self) -> str:
        tag = self._draw.choice(
            ("div", "div", "li", "article" if self._is_semantic else "div")
        )
        class_attr = (
            self._draw.choice(("", ' class="comment"')) if self._named_share else ""
        )
        plain_byline = "" if self._named_share else "{}"
        byline = self._draw.choice(
            ("<b>{}</b>", "<div><a href>{}</a></div>", "<h4>{}</h4>", plain_byline)
        )
        body = self._draw.choice(
            (
                "<p>{}</p>",
                "<div>{}</div><a href>Reply</a>",
                "<div class=content><p>{}</p></div>",
            )
        )

        def build_comment() -> str:
            return f"<{tag}{class_attr}>{byline.format(self._words(1, 4))}{body.format(self._prose())}</{tag}>"

        heading = f"<h2>{self._words(1, 2)}</h2>" * self._chance(0.7)
        return self._part(
            "comment",
            heading
            + self._several(build_comment, 1, 6)
            + self._some((self._form, 0.3)),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._blurb()
            + f" <button>{self._words(1, 2)}</button>" * self._chance(0.6),
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            f"<a href>{self._words(2, 12)}</a>" if self._chance(0.4) else self._blurb(),
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._links(1, 2) * self._chance(0.4) + self._blurb()
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input><button>{self._words(1, 2)}</button>"
        return f'<form {ANNOTATION_ATTRIBUTE}="0">{self._blurb() * self._chance(0.4)}{fields}</form>'

    def _part(self, role: str, inner_html: str, is_main: bool = False) -> str:
        tag = _SEMANTIC_TAGS.get(role, "div") if self._is_semantic else "div"
        has_hint = self._chance(self._named_share * (1 if tag == "div" else 0.4))
        css_class = (
            self._draw.choice(HINT_KEYWORDS[role].split())
            if has_hint
            else f"x{self._draw.randrange(99)}"
        )
        return f'<{tag} class="{css_class}" {ANNOTATION_ATTRIBUTE}="{is_main:d}">{self._wrapped(inner_html)}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        depth = self._draw.choice((0, 0, 0, 0, 0, 0, 1, 1, 2))
        return "<div>" * depth + inner_html + "</div>" * depth

    def _links(self, min_words: int, max_words: int) -> str:
        container, item = self._draw.choice(
            (("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("<p>{}</p>", "{} "))
        )
        return container.format(
            self._several(
                lambda: item.format(f"<a href>{self._words(min_words, max_words)}</a>"),
                2,
                6,
            )
        )

    def _blurb(self) -> str:
        return self._draw.choice(("{}", "<p>{}</p>")).format(
            self._several(self._sentence, 1, 3)
        )

    def _prose(self) -> str:
        if self._chance(0.12):
            return self._words(1, 3) + self._stop
        return self._several(self._sentence, 1, self._draw.choice((2, 5, 5, 10, 40)))

    def _sentence(self) -> str:
        link = f" <a href>{self._words(1, 4)}</a>" * self._chance(0.1)
        return f"{self._words(1, 9)}{link}{self._draw.choice(', ')} {self._words(1, 9)}{self._stop} "

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._draw.choices(
                self._vocabulary, k=self._draw.randint(min_words, max_words)
            )
        )

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _some(self, *options: tuple[Callable[[], str], float]) -> str:
        return "".join(
            builder() for builder, probability in options if self._chance(probability)
        )

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

"""Tests for main-text extraction. All pages here are synthetic, and some are deliberately malformed."""

import html
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.llm import extraction
from canvass.llm.dom import parse_page
from canvass.llm.dom_features import DomForest
from canvass.llm.starter_pages import starter_page, generate_seed_pages
from canvass.sources.tables import read_table
from tests.llm.corpus import make_edge_case_documents, make_edge_case_rows, prose

A, B, C, OTHER = (" ".join(prose(n, 45).split()) for n in range(4))
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "About us")
)
ARTICLE_HTML = f"<p>{A}<p>{B}</p><p>Yes.</p><p>{C}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><div id=cookie-bar>{OTHER}</div>
        <main><article><header><h1>The headline</h1></header>{ARTICLE_HTML}<aside>{OTHER}</aside></article>
        <section id=comments><h2>Comments</h2>{f"<article><p>{OTHER} {OTHER}</p></article>" * 9}</section></main>
        <footer><p>{OTHER}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id=topMenu><ul>{NAV_LINKS_HTML}</ul></div><div class=sidebar><p>{OTHER}</div>
        <div class=post><h1>The headline</h1><div class=entry-content><p>{A}</p><div class=ad-slot>{OTHER}</div>
        <p>{B}</p><p>Yes.</p><p>{C}</p><form><p>Get our letter.</p><button>Go</button></form></div></div>
        <div class=comment><b>bala</b><div class=comment-body><p>{OTHER}</p></div></div></div>""",
    "unnamed": f"""<div class=a1><ul>{NAV_LINKS_HTML}</ul></div><div class=b2><div class=c3><h1>The headline</h1>{ARTICLE_HTML}</div>
        <div class=d4><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div></div><div class=e5>All rights reserved.</div>""",
    "table": f"""<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h1>The headline</h1>{A}<br><br>{B}<br><br>Yes.<br><br>{C}</table>
        <div>All rights reserved.</div>""",
    "bare": f"<h1>The headline</h1>{ARTICLE_HTML}",
}


@pytest.fixture(scope="module")
def model(spark):
    return extraction.fit_extractor(generate_seed_pages(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    page = f"<html><head><title>The headline - The Site</title></head><body>{LAYOUTS[layout]}"
    assert extraction.extract_text_batch([page], model)[0].split("\n") == [
        "The headline",
        A,
        B,
        "Yes.",
        C,
    ]


def test_exact_match_rate_is_high_on_unseen_layouts(model):
    pages = [starter_page(seed) for seed in range(10_000, 10_200)]
    expected_texts = (
        page.text_of(n for n, run in page.runs.items() if run.is_main)
        for page in map(parse_page, pages)
    )
    assert (
        np.mean(
            [
                a == b
                for a, b in zip(
                    extraction.extract_text_batch(pages, model), expected_texts
                )
            ]
        )
        > 0.88
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir, model):
    for row in extraction.extract_main_text(
        read_table(spark, sample_dir, "pages"), model
    ).collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)


def test_strips_markup_and_hidden_text_and_decodes_character_references():
    page = parse_page(
        """<title>T</title><script>"</p><p>no"</script><p> a&amp;b  <b>c</b>d\n&#x1F600; <span class=text>e</span>
        <span class=text>f</span><!-- no --><span hidden>no</span><p style="display: none">no
        <li>1 &lt; 2<![x]><li><i><p>3</i> 4</b>"""
    )
    assert page.text_of(page.runs) == "a&b cd 😀 e f\n1 < 2\n3 4"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ('<p>a <a href="/cut', "a"),
        ("<p>a<!-- cut <b>off", "a"),
        ("<p>a<script>if (1 < 2) go()", "a"),
        ("<p>a<!-->b<!-- - --!>c<?php no ?>", "abc"),
        ("""<P title="1 > 0" lang='>' data-x=it's>a</P>b""", "a\nb"),
        ('<p title="open>a', "a"),
        ('<script src="x"/><svg/><p>a<SCRIPT>"</scripts>"</SCRIPT >b', "ab"),
        (
            "<textarea><!--</textarea><p>a<noframes>no</noframes><datalist><option>no</datalist>",
            "a",
        ),
        ("<div>a</p>b</br>c</div>", "a\nb\nc"),
        ("<p>a <span hidden>no<br>no</span>b", "a b"),
        ("<span><p>a</span> b</p><font size=2><p>c</font> d", "a b\nc d"),
        ("<div><table><tr><td>a</div> b</table>c", "a b\nc"),
        ("<noscript><table><td>no</noscript>a < b", "a < b"),
    ],
)
def test_malformed_markup_is_stripped_and_line_breaks_are_preserved(source, expected):
    page = parse_page(source)
    assert page.text_of(page.runs) == expected


def test_overlong_character_references_are_decoded():
    page = parse_page(
        f'<p title="&#{"1" * 5000};">&#{"0" * 5000}65; &#{"9" * 5000}; &#{"0" * 5000};'
    )
    assert page.text_of(page.runs) == "A \ufffd \ufffd"


@pytest.mark.parametrize(
    "unfinished", ["<a ", '<a b="', "<a b= ", "</a", "<!--", "<!", "<?", "<script>"]
)
def test_parses_repeated_unterminated_markup_in_linear_time(unfinished):
    start_time = time.process_time()
    page = parse_page("<p>a" + unfinished * 300_000)
    assert page.text_of(page.runs) == "a"
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href> <li> <div class=ad> </div> <h1> <svg> <![ <!-- &# < x".split()
        )
    )
)
def test_tag_soup_yields_nonempty_whitespace_normalized_lines(model, fragments):
    [text] = extraction.extract_text_batch([" ".join(fragments)], model)
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_subtree_decoding_finds_optimal_consistent_labeling():
    forest = DomForest([parse_page("<div><p>a</p><ul><li>b<li>c</ul></div><p>d")])
    labelings = np.array(list(product([False, True], repeat=len(forest.nodes))))
    consistent = labelings[(labelings <= labelings[:, forest.parents]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(50, len(forest.nodes))):
        assert (
            extraction.decode_subtrees(forest, log_odds)
            == consistent[(consistent @ log_odds).argmax()]
        ).all()


def test_long_and_deeply_nested_pages_are_not_truncated(model):
    long_page = f"<article>{f'<p>{A}' * 5000}"
    nested_page = f"{'<div>' * 3000}<article><p>{A}"
    assert extraction.extract_text_batch([long_page, nested_page], model) == [
        "\n".join([A] * 5000),
        A,
    ]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    pages = make_edge_case_documents(spark).selectExpr("*", "text AS html")
    result = extraction.extract_main_text(pages, model).collect()
    assert len(result) == len(make_edge_case_rows())
    assert all(
        (row.text, row.n_chars) == ("", 0)
        for row in result
        if not (row.html or "").strip()
    )
    assert extraction.extract_main_text(pages.limit(0), model).collect() == []

"""Tests for main text extraction and boilerplate removal on hand-written, held-out and malformed pages."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.columns import create_small_df
from starloom.llm.decision_tree import Split, fit_tree
from starloom.llm.example_pages import generate_example_pages
from starloom.llm.extraction import extract_main_text, train_block_tree
from starloom.llm.html_blocks import extract_text_blocks
from starloom.llm.queries import main_texts, table
from tests.comparing import assert_rows
from tests.llm.corpora import get_executed_plan

# The pages, notices and reader comments are synthetic test data.
ARTICLE_TEXT = (
    "The river rose all night and by morning "
    + "the lower town stood under water and " * 6
    + "nobody slept."
)
COMMENT_TEXT = "I was there and saw it all happen with my own eyes, " * 3
NAV_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
PAGES = {
    f"""<head><title>Site</title><style>p{{}}</style><script>var end = "</p>";</script></head>
    <header><h1>The Site</h1>{NAV_HTML}</header><div id="cookie-banner"><p>{COMMENT_TEXT}</p></div><!-- <p>old</p> -->
    <main><article><header><h1>Flood &amp; mud</h1></header><p>{ARTICLE_TEXT}<div class="ad slot">{COMMENT_TEXT}</div>
    <p>Caf&eacute;   o<b>pe</b>n,\n see <a href="/map">the map</a>&#x21;<h2 id="related-work">After</h2>
    <ul><li>Sand<li>Pumps</ul><p hidden>Draft</p><form><p>{COMMENT_TEXT}</p><input></form>
    <section class="comments"><article><p>{COMMENT_TEXT * 9}</p></article></section></article></main>
    <aside><p>{COMMENT_TEXT}</p></aside>
    <footer>{COMMENT_TEXT}""": f"Flood & mud\n{ARTICLE_TEXT}\nCafé open, see the map!\nAfter\nSand\nPumps",
    f"""<body class="comments-open"><form><div class="page has-sidebar"><div class="top-menu">{NAV_HTML}</div>
    <div class="post tag-cookies"><h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>Short.</p><p>{ARTICLE_TEXT}</p></div>
    <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div></form>""": f"Flood\n{ARTICLE_TEXT}\nShort.\n{ARTICLE_TEXT}",
    f"""<div>{NAV_HTML}</div><div><h1>Flood</h1><p>{ARTICLE_TEXT}</p><p>Short.</p><p>{ARTICLE_TEXT}</p></div>
    <div><h3>More</h3>{NAV_HTML}</div><div>All rights reserved</div>""": f"Flood\n{ARTICLE_TEXT}\nShort.\n{ARTICLE_TEXT}",
    "<article><p>One<br>two<br><br></p><p><b>Ten<p>x &lt;b&gt; &amp;amp; <a href='cut": "One\ntwo\nTen\nx <b> &amp;",
    "<div>" * 5000 + f"<p>{ARTICLE_TEXT}</p>" * 3000: "\n".join([ARTICLE_TEXT] * 3000),
    "<article>" + "<div>Row</div>" * 30_000: "\n".join(["Row"] * 30_000),
    f"<nav>{NAV_HTML}</nav><footer>{COMMENT_TEXT}</footer>": "",
    ARTICLE_TEXT: ARTICLE_TEXT,
    " \n": "",
    "": "",
    None: "",
}
MARKUP_FRAGMENTS = [
    *"<>/&;#!-[]='\" x",
    "<p>",
    "</p>",
    "<a href>",
    "<div class>",
    "<![",
    "<!--",
    "<script>",
    "&#" + "9" * 5000,
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


def test_extracts_main_text_from_hand_written_pages(spark, tree):
    rows = [(page_id, page, "old", "b") for page_id, page in enumerate(PAGES)] * 2
    pages_df = extract_main_text(
        create_small_df(
            spark, rows, "page int, html string, text string, blocks string"
        ),
        tree,
    )
    assert_rows(
        pages_df.drop("html"),
        [(page_id, "b", text) for page_id, text in enumerate(PAGES.values())] * 2,
    )
    assert (
        "Exchange" not in get_executed_plan(pages_df)
        and get_executed_plan(pages_df).count("EvalPython") == 1
    )


def test_held_out_accuracy(spark, tree):
    pages_df = extract_main_text(
        generate_example_pages(spark, 150, seed=1).withColumn("truth", F.col("text")),
        tree,
    )
    block_counts = Counter()
    for page in pages_df.collect():
        actual = set(page.text.splitlines())
        expected = set(page.truth.splitlines())
        block_counts.update(
            right=len(actual & expected), found=len(actual), wanted=len(expected)
        )
    assert block_counts["right"] > 0.97 * max(
        block_counts["found"], block_counts["wanted"]
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    def extract_article(page):
        parts = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL).group(1)
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = table(spark, sample, "pages").collect()
    assert_rows(
        main_texts(spark, sample),
        [(*page[:2], text := extract_article(page.html), len(text)) for page in pages],
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=20).map("".join))
def test_arbitrary_markup_yields_trimmed_blocks(page):
    for text, word_count, link_density, *_ in extract_text_blocks(page):
        assert (
            text == text.strip()
            and word_count == len(text.split()) > 0
            and 0 <= link_density <= 1
        )


def test_decision_tree_learns_two_feature_rule():
    words, links = (
        grid.ravel() for grid in np.meshgrid(np.arange(20.0), np.arange(10.0))
    )
    fitted_tree = fit_tree({"words": words, "links": links}, (words > 14) & (links < 7))
    assert fitted_tree == Split("words", 14.5, False, Split("links", 6.5, True, False))

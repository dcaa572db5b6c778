"""Test that the block classifier extracts article text from layouts unseen during training.

All pages are synthetic, and some markup is intentionally malformed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeline.llm import queries
from spokeline.llm.html_blocks import split_blocks
from spokeline.llm.labelled_pages import generate_labelled_pages
from spokeline.llm.main_text import extract_main_text, fit_block_tree
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    row_multiset,
    generate_text,
    read_rows,
    create_df,
)

LINES = [
    "A heading",
    generate_text(1, 45),
    "Short.",
    f"See this page and {generate_text(2, 30)}",
    generate_text(3, 25),
]
ARTICLE = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}" for line in LINES[1:]) + "</p>"
ARTICLE = ARTICLE.replace("this page", '<a href="/x">this page</a>')
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
BOILERPLATE = generate_text(4, 50)

LAYOUTS = [
    f'<body class="has-sidebar"><header>{MENU}</header><main>{ARTICLE}</main><footer>{BOILERPLATE}',
    f'<div class="siteNav">{MENU}</div><div class="entry-content">{ARTICLE}</div>'
    f'<ol class="comment-list"><li><article><p>{BOILERPLATE}</article></ol>',
    f'<form id="page"><p>{BOILERPLATE}</p><article>{ARTICLE}<div class="ad-slot">{BOILERPLATE}</div>'
    f"<form><label>Your name <input></label><button>Send</button></form></article></form>",
    f'<div class="content-sidebar-wrap"><main>{ARTICLE}</main>'
    f"<aside><article>{BOILERPLATE}</aside></div>",
    f'<div class="x1">{MENU}</div><div class="x2">{ARTICLE}</div><div class="x3">{MENU}</div>',
    f'<div role="alert">{BOILERPLATE}</div><div role="main">{ARTICLE}<p hidden>{BOILERPLATE}</p></div>',
    f'<script>document.write("</p>{BOILERPLATE}")</script><!-- {BOILERPLATE} -->'
    f"<style>p{{}}</style>{ARTICLE}",
    f'<form id="page"><div id="menu">{MENU}</div><div id="content">{ARTICLE}</div></form>',
    f'<div class="layout-sidebar"><div class="content">{ARTICLE}</div>'
    f'<div class="sidebar"><div class="content">{BOILERPLATE}</div></div></div>',
    f'<main>{ARTICLE}</main><div class="related"><article>{BOILERPLATE}</article></div>',
    f'<div class="sidebar"><article>{BOILERPLATE * 9}</article></div><article>{ARTICLE}</article>',
    f'<div>{ARTICLE}</div><div class="sidebar"><article>{BOILERPLATE}</article></div>',
    f'<article class="post comments-open">{ARTICLE}<article class="sponsored">{BOILERPLATE}',
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def extract_texts(spark, tree, pages: list[str | None]) -> list[str]:
    pages_df = create_df(
        spark, [(page_id, None, page) for page_id, page in enumerate(pages)], "pages"
    )
    return [
        row.text
        for row in extract_main_text(pages_df, tree).orderBy("page_id").collect()
    ]


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == ["\n".join(LINES)] * len(LAYOUTS)


def test_keeps_plain_paragraphs_of_any_length_in_article_element(spark, tree):
    articles = [
        [generate_text(0, n) for n in lengths]
        for lengths in product([1, 3, 8, 14, 60], repeat=3)
    ]
    bodies = ["".join(f"<p>{line}</p>" for line in article) for article in articles]
    for surrounding_html in ("", MENU, f"<div>{BOILERPLATE}</div>"):
        pages = [
            f"{surrounding_html}<article>{body}</article>{surrounding_html}"
            for body in bodies
        ]
        assert extract_texts(spark, tree, pages) == list(map("\n".join, articles))


def test_handles_edge_case_pages(spark, tree):
    long_text = generate_text(5, 100_000)
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        f'<div class="cookie-notice"><div class="content">{BOILERPLATE}': "",
        '<article><p>Before <span class="ad">Buy now</span> and after': "Before and after",
        '<article><pre>x = 1 <span class="comment"># the first one</span>': "x = 1 # the first one",
        "<article><header><h1>Ti<b>tle</h1></header><p>a &amp;lt;\n\t&#233;&nbsp;b<br>c</b></i>": (
            "Title\na &lt; é b c"
        ),
        "<article><![odd]><p>1 < 2</p></div><p>1 < 2": "1 < 2\n1 < 2",
        f"<article>{'<div>' * 5000}{long_text}": long_text,
        f"<article>cut off{'<a ' * 100_000}": "cut off",
        f"<ARTICLE title='a>b'><svg/>&#{'9' * 5000};{'<!--' * 100_000}": "\ufffd",
    }
    assert extract_texts(spark, tree, list(cases)) == list(cases.values())


def test_preserves_rows_and_extra_columns_without_shuffle(spark, tree):
    pages_df = create_df(spark, [(None, None, LAYOUTS[0])] * 2, "pages")
    result_df = extract_main_text(pages_df.withColumn("text", pages_df.key), tree)
    assert row_multiset(result_df) == {
        (None, None, *["extra"] * len(CONFLICTING_COLUMNS), "\n".join(LINES)): 2
    }
    assert "Exchange" not in get_physical_plan(result_df)


def test_extracts_article_elements_from_sample_pages(spark, sample_data):
    expected = Counter()
    for page_id, url, page in read_rows(sample_data, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected[page_id, url, text, len(text)] += 1
    assert row_multiset(queries.page_main_text(spark, sample_data)) == expected


@given(st.lists(st.sampled_from(["</", "<!", "--", "&#", "a ", *"<>[p="]) | st.text()))
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(fragments):
    for block in split_blocks("".join(fragments)):
        assert block.text == " ".join(block.text.split()) != ""
        assert 0 <= block.link_density <= 1

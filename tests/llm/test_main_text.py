"""Test main-text extraction on synthetic pages with different layouts."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import queries
from hazeline.llm.dom import Element
from hazeline.llm.main_text import composite_density, extract_main_text, main_text
from tests.llm.corpus import prose, read_table_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

A, B, C, NOISE = (" ".join(prose(random.Random(seed), 45).split()) for seed in range(4))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
STORY = f"<h1>Title</h1><p>{A}<p>{B}</p><p>Short.</p><p>{C}</p>"
EXPECTED = "\n\n".join(["Title", A, B, "Short.", C])

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><article>{STORY}</article><aside>{NOISE}</aside><footer>x",
    "unnamed": f"<div>{MENU}</div><div>We use cookies.</div><div><div>{STORY}</div><div>{MENU}</div></div><div>©</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<tr><td>All rights reserved</table>",
    "long comments": f"<div>{STORY}</div><div id=comments>{f'<div><p>{NOISE}</p></div>' * 9}</div>",
    "unnamed comments": f"<div>{MENU}</div><div>{STORY}</div><div>{f'<div><p>{NOISE}</p></div>' * 5}</div>",
    "misleading wrapper": f'<form><div class="has-sidebar"><div>{STORY}</div><div class=sideBar>{MENU}</form>',
    "furniture inside": f"<main><h1>Title</h1><p>{A}</p><div class='top-ad'>Buy</div><p>{B}</p><form>Mail</form>"
    f"<p>Short.<p hidden>No</p><script>'<p>no'</script><p>{C}</p><div>{MENU}</div></main>",
    "sections": f"<article><header><h1>Title</h1></header><section><p>{A}<p>{B}</section><h2>Short.</h2><div><p>{C}",
    "two parts": f"<div>{MENU}</div><div><h1>Title</h1><p>{A}<p>{B}</div><div>{MENU}</div><div><p>Short.<p>{C}</div>",
    "headline apart": f"<div>{MENU}</div><div><h1>Title</h1><div><p>{A}<p>{B}<p>Short.<p>{C}</div></div><div>©</div>",
    "unclosed menu": f"<nav>{MENU}<article>{STORY}</article><footer>{NOISE}",
    "article named like furniture": f"<div class='with-comments'>{STORY}</div><ol id=replies>{f'<li>{NOISE}' * 9}",
    "header of a post": f"<div><div class=post-header><h1>Title</h1></div><p>{A}<p>{B}<p>Short.<p>{C}</div>",
    "bare": STORY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(
            f"<html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == EXPECTED
    )


def test_handles_html_entities_inline_markup_and_whitespace():
    page = "<div><p> a&amp;b &#x41;&eacute;\n\t<b>bo</b>ld <a href=x>link</a><br>next <!-- <p>no --></p><li>1 &lt; 2"
    assert main_text(page) == "a&b Aé bold link next\n\n1 < 2"


def test_density_matches_formula_and_decreases_with_links():
    plain = Element("div", None, 0, chars=200, tags=4)
    linked = Element("div", None, 0, chars=200, tags=4)
    linked.link_chars, linked.link_tags = 50, 2
    expected = 50 * math.log(
        200 / 50 * 4 / 2, math.log(200 / 150 * 50 + 0.1 * 200 + math.e)
    )
    assert composite_density(linked, 0.1) == pytest.approx(
        expected
    ) and expected < composite_density(plain, 0.1)


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + A) == A
    assert main_text("<article>" + f"<p><b>{A}" * 5_000) == "\n\n".join([A] * 5_000)
    assert main_text(f"<p>{A}&#{'9' * 5_000};</p>" + "<a " * 50_000) == A + "\ufffd"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <? <!-- p div a td li nav script main h1 &# x " = /'.split()
            + [" "]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert (text := main_text("".join(fragments))) == text.strip()


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, "just text"),
        (4, "just text"),
        (None, STORY),
    ]
    pages = with_conflicting_columns(
        create_df(spark, rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    expected = [
        (None, EXPECTED),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "just text"),
        (4, "just text"),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages).select("page_id", "text"))
        == expected
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_job_extracts_article_from_every_page(spark, corpus_dir):
    expected = []
    for page in read_table_rows(corpus_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, corpus_dir)) == sorted(
        expected
    )

"""Tests for main text extraction. All pages defined here are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridtally.llm.main_text import LineBlockExtractor, extract_main_text
from gridtally.llm.queries import page_main_text
from gridtally.operators.bounded import create_local_df
from tests.llm.samples import generate_text
from tests.support import assert_same_rows, read_rows

extract = LineBlockExtractor().extract

BLOCKS = [
    "A headline",
    generate_text("kor", 90, 1),
    "Short.",
    generate_text("kor", 140, 2),
    "The end.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
MENU_HTML = "<ul>" + "<li><a href='/x'>Some section</a>" * 8 + "</ul>"
ASIDE = generate_text("vel", 12, 3)
RANT = generate_text("vel", 400, 4)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{RANT}</article></section></main><footer>{ASIDE}</footer>",
    "named": f"<div class='cookie-bar'>{ASIDE}</div><div id=content>{ARTICLE_HTML}</div>"
    f"<div class='userComments'><p>{RANT}</div><div class=sidebar>{RANT}</div>",
    "unnamed": f"<div>{MENU_HTML}</div><div>{ASIDE}</div><div>{ARTICLE_HTML}</div>"
    f"<div><p>{ASIDE}<p>{ASIDE}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{ASIDE}</table>",
    "paragraphs as divs": f"<div>{ASIDE}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div>{ASIDE}",
    "line breaks": f"<div>{MENU_HTML}</div><div>{'<br> <BR/>'.join(BLOCKS)}</div><div><p>{ASIDE}</div>",
    "wrapped in a form": f"<form><div class='with-sidebar'>{ARTICLE_HTML}"
    f"<aside>{ASIDE}</aside></div></form>",
    "interrupted": ARTICLE_HTML.replace(
        "<p>Short", f"<div class=ad><p>{ASIDE}</div>{MENU_HTML}<p>Short"
    ),
    "headline apart": f"<div><h1>{BLOCKS[0]}</h1></div><div>{ARTICLE_HTML.split('</h1>')[1]}</div>",
    "teasers": f"<div>{ARTICLE_HTML}</div><article><p>{ASIDE}</article><p hidden>{RANT}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("between_tags", ["><", ">\n\n  <"])
def test_extracts_article_from_each_layout(layout, between_tags):
    head = "<head><title>Title</title><style>p{}</style><script>a='</p><p>x'</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body><!-- <p>note -->{LAYOUTS[layout]}</body></html>"
    assert extract(page.replace("><", between_tags)) == "\n\n".join(BLOCKS)


def test_article_span_runs_from_first_density_rise_to_last_drop():
    lengths = [
        30,
        0,
        0,
        0,
        9,
        8,
        7,
        500,
        0,
        0,
        0,
        5,
        0,
        0,
        0,
        400,
        6,
        5,
        4,
        0,
        0,
        0,
        60,
    ]
    span_lengths = lengths[LineBlockExtractor().article_span(lengths)]
    assert list(filter(None, span_lengths)) == [9, 8, 7, 500, 5, 400, 6, 5, 4]


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a &amp;lt; b&nbsp;&#x263A;\n\t&eacute; </p>", "a &lt; b ☺ é"),
        ("<p>un<b>bro</b>ken<br>line, 1 < 2 > 0", "unbroken line, 1 < 2 > 0"),
        ("<p title='a>b'>see <a href=x>this</a> for more", "see this for more"),
        ("<p>&lt;script&gt;kept&lt;/script&gt;</div></b>", "<script>kept</script>"),
        ("<p>cut off<script>never closed", "cut off"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("<div>" * 20_000 + "deep" + "<a b='" * 20_000, "deep"),
    ],
    ids=range(8),
)
def test_handles_html_edge_cases(html, text):
    assert extract(html) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>&;/='\" \nx", "<p>", "</p>", "<a href>", "<br>", "<!--", "<td>"]
        )
    )
)
def test_normalizes_block_whitespace_for_any_input(fragments):
    blocks = extract("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    def get_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    articles = [
        (p["page_id"], p["url"], get_article_text(p["html"]))
        for p in read_rows(medium_dir, "pages")
    ]
    assert_same_rows(
        page_main_text(spark, medium_dir), [(*row, len(row[2])) for row in articles]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id bigint, html string, text int, n_chars string"
    long_text = "word " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>🙂"),
        (4, "plain"),
        (4, "plain"),
        (5, f"<p>{long_text}"),
    ]
    texts = ["", "", "🙂", "plain", "plain", long_text.strip()]
    expected = [(row[0], text, len(text)) for row, text in zip(rows, texts)]
    assert_same_rows(extract_main_text(create_local_df(spark, rows, schema)), expected)
    assert extract_main_text(create_local_df(spark, [], schema)).isEmpty()

"""Test HTML link extraction, URL resolution and the portal layout check."""

import pyarrow as pa
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gridtally.functions.urls import (
    decode_entities_batch,
    decode_entities,
    resolve_links_batch,
    resolve_link,
)
from gridtally.operators.bounded import create_local_df
from gridtally.plans.ingest import queries
from gridtally.plans.ingest.portal import LayoutChangedError, LinkPattern, extract_links
from tests import plain_ingest as plain
from tests.support import to_tuples

HTML_FRAGMENTS = [
    "<a href=bare>",
    '<A HREF = "x > y" href=second>',
    "<a\nclass='k l'\thref='it\"s'/>",
    '<a href title="&lt;">',
    '<a class="k  l" hreflang=de>',
    '<a title="x"href="tight&amp;1">',
    "<b title='<a href=inner>'>",
    "<article href=no>",
    "<!-- <a href=comment> -->",
    "<script>if (1<a) '<!--'</script>",
    "<style media='>'><a href=style></STYLE>",
    "<!DOCTYPE html>",
    "</a>",
    "it's 1 < 2 \" ",
]
URL_PARTS = "https://a.example/ http://b:80 // / . .. x ä [ ? # &amp; &".split()

# Examples from RFC 3986, section 5.4.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "./g": "http://a/b/c/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "http:g": "http:g",
}


def extract(spark, pages, pattern):
    hrefs_col = extract_links(col("html"), lit(RFC_BASE), pattern)["href"]
    pages_df = create_local_df(spark, zip(pages), "html string")
    return [hrefs for (hrefs,) in to_tuples(pages_df.select(hrefs_col))]


@pytest.mark.parametrize(("href", "link"), RFC_EXAMPLES.items())
def test_resolve_link_follows_rfc_3986(href, link):
    assert resolve_link(RFC_BASE, href) == link


def test_resolve_link_preserves_case_and_encoding():
    assert resolve_link(RFC_BASE, "HTTP://A/b//%7e/./c?") == "HTTP://A/b//%7e/c?"
    assert resolve_link("https://host", "x") == "https://host/x"
    assert resolve_link("no scheme", "x") is None


def test_query_parameter_names_are_not_decoded_as_entities():
    assert (
        decode_entities("?a=1&copy=2&amp;b=&#x41;&auml;&nope;")
        == "?a=1&copy=2&b=Aä&nope;"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(URL_PARTS), max_size=6).map("".join))
)
def test_batch_functions_match_scalar_functions(hrefs):
    values = pa.array(hrefs, pa.string())
    bases = pa.array([RFC_BASE] * len(hrefs), pa.string())
    assert decode_entities_batch(values).to_pylist() == [
        href and decode_entities(href) for href in hrefs
    ]
    assert resolve_links_batch(bases, values).to_pylist() == [
        resolve_link(RFC_BASE, h) for h in hrefs
    ]


# Skip shrinking: every example runs a Spark job, so shrinking a failure would take minutes.
@settings(max_examples=12, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=12).map("".join), min_size=20
    ),
    st.sampled_from([None, "k l"]),
)
def test_extraction_matches_html_parser(spark, pages, css_class):
    expected = [plain.extract_hrefs(page, css_class) for page in pages]
    assert extract(spark, pages, LinkPattern(css_class=css_class)) == expected


def test_tag_class_and_attribute_are_configurable(spark):
    page = '<a class="c+" src=no><img class="c+" SRC=yes><img class=cc src=no>'
    assert extract(spark, [page], LinkPattern("img", "c+", "src")) == [["yes"]]


def test_extraction_handles_large_and_pathological_pages(spark):
    prefixes = [
        "<p>text" * 100_000,
        "<p " + "k=v " * 100_000 + ">",
        "<!--" + "-" * 500_000 + ">",
    ]
    pages = [prefix + "<a href=last>" for prefix in prefixes]
    pages += [
        "<a " + "k='v' " * 100_000 + "href=last>",
        "<a href=last>" + "<a " * 100_000,
    ]
    assert extract(spark, pages, LinkPattern(css_class=None)) == [["last"]] * len(pages)


def test_strict_layout_check_raises_on_missing_links(spark, odd_dir):
    with pytest.raises(LayoutChangedError, match="no download link"):
        queries.portal_layout_check(spark, odd_dir, strict=True)

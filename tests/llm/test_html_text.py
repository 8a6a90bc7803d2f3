"""Tests for HTML-to-text rendering, using synthetic well-formed and malformed markup."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import stored
from tests.support import bag, create_df
from tiffin.llm.html_text import extract_text, render
from tiffin.llm.queries import page_texts

PAGES = {
    "blocks": (
        "<h1>Title</h1><p>One\n  two<br>three<div>a</div><div>b</div>c",
        "Title\n\nOne two\nthree\n\na\nb\nc",
    ),
    "inline": ("un<b>broken</b> <i> word </i> .", "unbroken word ."),
    "references": ("a&nbsp;&amp;&#x41;&copy 1 < 2 &unknown;", "a &A© 1 < 2 &unknown;"),
    "preformatted": ("x<pre>\n a  b\n\n  <b>c</b>\n</pre>y", "x\n\n a  b\n\n  c\n\ny"),
    "lines kept but not spaces": (
        "<div style='white-space:pre-line'>a   b \n  c</div>",
        "a b\nc",
    ),
    "spaces kept by style": (
        "<div style='white-space:break-spaces'>a  <b style='white-space:inherit'>b  c</b>"
        "<i style='white-space:normal'>  d\ne</i></div>",
        "a  b  c d e",
    ),
    "quote": ("<blockquote><p>a<p>b</blockquote>", "  a\n\n  b"),
    "implied paragraph ends": (
        "<p><b>a<p>b<ul><li>c</ul>d</p>e",
        "a\n\nb\n\n* c\n\nd\n\ne",
    ),
    "misnested": ("<b><p>a</b>b</p>c</i>d", "ab\n\ncd"),
    "nested lists": (
        "<ol start=9><li>a<ul><li>b<li>c</ul><li>d<br>e<li value=2>f</ol>",
        "9. a\n   * b\n   * c\n10. d\n    e\n2. f",
    ),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "implied cells": ("<table><td>a<td>bb<tr><th>ccc<td>d</table>", "a    bb\nccc  d"),
    "empty cell": (
        "<table><tr><td>a<td>b<td>c<tr><td><td><td>d</table>",
        "a  b  c\n      d",
    ),
    "spans": (
        "<table><tr><td colspan=2>wide cell<td>x<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>",
        "wide cell  x\na  b       c\n   d       e",
    ),
    "wide characters": (
        "<table><tr><td>日本<td>a<tr><td>b<br>c<td>d</table>",
        "日本  a\nb     d\nc",
    ),
    "caption and stray text": (
        "<table><caption>Sums</caption><thead><tr><td>a</tr>stray<tbody><tr><td>b</table>",
        "Sums\nstray\na\nb",
    ),
    "foot written first": (
        "<table><tfoot><td>sum<tbody><td>row<thead><th>head</table>",
        "head\nrow\nsum",
    ),
    "nested table": (
        "<table><tr><td><table><tr><td>a<td>b</table><td>c</table>",
        "a  b  c",
    ),
    "layout table": (
        "<table><tr><td>menu<td>" + "x<br>" * 9 + "</table>",
        "menu" + "\nx" * 9,
    ),
    "scripts": (
        "<head><script>if (a<b) x='</p>'</script><style>p{}</style>a<!-- <p>b --><noscript>c</noscript>d",
        "ad",
    ),
    "quoted bracket": ("<a title='a>b' href=\"x\">link</a>", "link"),
    "hidden": (
        "a<p hidden>b<p style='color:red; DISPLAY: none'>c</p><template><p>d</template><dialog>e</dialog>f",
        "af",
    ),
    "hidden row": ("<table><tr hidden><td>long one<tr><td>a<td>b</table>", "a  b"),
    "visibility": (
        "<p style='visibility:hidden'>a <b style='visibility:visible'>b</b> c",
        "b",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
        "a\nc\nd",
    ),
    "style sheet": (
        "<style>/* x */ .ad, i {display:none} #keep{display:inline}"
        "@media print {b{display:none}} u{display:block}</style>"
        "<span class='big ad'>a</span><span class=ad id=keep>b</span><i>c</i><b>d</b><u>e</u>",
        "bd\ne",
    ),
    "important": (
        "<style>i{display:none!important}</style>a<i style='display:inline'>b</i>",
        "a",
    ),
    "drawing": ("<svg><title>a</title><style/><text>b</text></svg>c", "bc"),
    "cut short": ("<p>a<a href='x", "a"),
}

TAGS = "p div b li ul ol table tr td tbody caption pre br h1 dd select option button colgroup".split()


@pytest.mark.parametrize("name", PAGES)
def test_render_matches_text_browser_output(name):
    markup, expected_text = PAGES[name]
    assert render(markup) == (None, expected_text)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.builds(
            "<{}{}>".format, st.sampled_from(["", "", "/"]), st.sampled_from(TAGS)
        ),
        max_size=30,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_visible_text(tags):
    _, text = render("".join(f"{tag}w{i}w" for i, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)w", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "<table><tr><td colspan=999999 rowspan=999999>",
    ],
)
def test_deep_nesting_preserves_all_text(opening):
    assert render(f"{opening}x " * 2000)[1].count("x") == 2000


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<a b='", "<!--", "<![", "&#1", "1", "<style>{", "<script></scrip"],
)
def test_pathological_markup_renders_within_time_limit(unit):
    start_time = time.process_time()
    render("&#" + unit * 100_000)
    assert time.process_time() - start_time < 5


def test_extract_text_handles_null_and_empty_pages(spark):
    pages_df = create_df(
        spark,
        "html STRING",
        [(None,), ("",), ("<title> A &amp;\nB </title><title>C</title>",)],
    )
    assert bag(extract_text(pages_df).select("title", "text")) == bag(
        [(None, None), (None, ""), ("A & B", "")]
    )


def test_page_texts_query_returns_all_visible_words_in_order(spark, sample):
    text_by_page_id = {
        row.page_id: row.text for row in page_texts(spark, sample).collect()
    }
    for page_id, markup in stored(sample, "pages", "page_id", "html"):
        body = markup.partition("<body>")[2].replace("<li>", " * ")
        assert (
            text_by_page_id[page_id].split()
            == html.unescape(re.sub("<[^>]*>", " ", body)).split()
        )

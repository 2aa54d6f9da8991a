"""Tests for rendering HTML as visible text. All pages are synthetic, many deliberately malformed."""

import re
import subprocess
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from trisketch.llm.html_text import render_html, extract_visible_text

BLOCK_CASES = {
    "<h1>Title</h1><p>one<p>two": "Title\n\none\n\ntwo",
    "<div>a</div><div><div>b</div></div>c": "a\nb\nc",
    "a <b> bold </b> <i>wo</i>rd\n\tend": "a bold word end",
    "a<br>b<br><br>c</br>d": "a\nb\n\nc\nd",
    "<p><b>a<br><p>b</p>": "a\n\nb",
    "<p>a<div>b</div></p>c": "a\n\nb\n\nc",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "a<hr>b": "a\n\nb",
    "x<pre>\n  a   b\n\n c</pre>": "x\n\n  a   b\n\n c",
    "a<blockquote>b<br>c</blockquote>": "a\n\n  b\n  c",
    "<span style='display:block'>a</span>b<div style='display: inline'>c</div>": "a\nbc",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
}
MARKUP_CASES = {
    "&lt;p&gt; &amp;amp; &copy &#x41;&#66;&nbsp;&bogus;": "<p> &amp; © AB\u00a0&bogus;",
    "1 < 2 <3 a>b": "1 < 2 <3 a>b",
    "<a title='x>y' href=z>link</a>": "link",
    "<!DOCTYPE html><?xml?>a<!-- <p>no -->b<!-->c<!-- open": "abc",
    "<P CLASS=x>Upper</P>text<img src='": "Upper\n\ntext",
    "&#" + "9" * 5000 + ";": "\ufffd",
    "<textarea><b>&lt;</textarea>": "<b><",
    "": "",
}
VISIBILITY_CASES = {
    "<head><title>t</title><style>p{}</style><meta>body": "body",
    '<script>var t="</p><!--";</SCRIPT >a<noscript><p>b</noscript>': "a",
    "<p hidden>a<p>b": "b",
    "<ul><li hidden>a<li>b</ul>": "- b",
    "<div style='color:red; DISPLAY : None !important'>a<p>b</div>c": "c",
    "<p style='visibility:hidden'>a<b style='visibility:visible'>b</b>c": "b",
    "<p><b hidden>a<p>b</b>c": "c",
    "<template><p>a<table></template>b<dialog>c</dialog>": "b",
    "<details><summary>a</summary>b</details><details open>c</details>": "a\nc",
    "<svg><title/><desc>a</desc><text>b</text></svg>": "b",
    "<input type=hidden value=a><input type=submit value=Go><img alt=b>": "Go",
    "<span aria-hidden=true data-hidden>a</span></body></html>b": "ab",
    "<a style='display:none'><div>x</a>a<p>b</p></div>c": "a\n\nb\n\nc",
    "<b hidden>x<div>x<i hidden>x<p>x</b>x</i>a</div>b": "a\n\nb",
    "<svg><defs><p>a": "a",
    "<svg><desc><p>x</p></desc></svg>a": "a",
    "<table style='display:none'>a<b>b<tr><td>x</table>c": "abc",
}
LIST_CASES = {
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>f": "- a\n- b\n  - c\n    d\n- e\n\nf",
    "<ol start=9><li>a<li><p>b<p>c<li value=3>d</ol>": "9. a\n\n10. b\n\n    c\n\n3. d",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<ul><li><li><ol><li>a</ol></ul>": "- 1. a",
    "<dl><dt>a<dd>b<dt>c</dl>": "a\n  b\nc",
    "<select><option>a<option>b</select>": "a\nb",
}
TABLES = {
    "<table><tr><th>Name<th>N<tr><td>x<td>1000</table>": "Name  N\nx     1000",
    "<table><td>a<td>b<td>c<tr><td><td><td>d": "a  b  c\n      d",
    "<table><tr><td colspan=2>wide cell<td>c<tr><td>a<td>b<td>d": "wide cell  c\na  b       d",
    "<table><tr><td rowspan=2>aa<td>b<tr><td>c": "aa  b\n    c",
    "<table><tr><td>a<br>bbb<td>c<br>d<br>e": "a    c\nbbb  d\n     e",
    "<table><tr><td>日本<td>a<tr><td>e\u0301<td>b": "日本  a\ne\u0301     b",
    "<table><tfoot><tr><td>f<tbody><tr><td>b<thead><tr><td>h": "h\nb\nf",
    "<table><caption>c</caption><tr>stray<td>a</table>": "stray\n\nc\na",
    f"<table><td>{'x' * 100}<td>a<tr><td>y<td>b": f"{'x' * 100}\n{'a':>83}\ny{'b':>82}",
    "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>d</table><td>e": "a  b  c  e\n   d",
    "<table><tr hidden><td>long<tr><td hidden>x<td>a<td>b": "a  b",
    "<td>a<td>b": "a b",
}


@pytest.mark.parametrize(
    "cases", [BLOCK_CASES, MARKUP_CASES, VISIBILITY_CASES, LIST_CASES, TABLES]
)
def test_layout(cases):
    assert {page: render_html(page) for page in cases} == cases


@pytest.mark.parametrize("unclosed", ["<div>", "<font>"])
@pytest.mark.parametrize("depth", [127, 3000])
def test_layout_is_independent_of_nesting_depth(unclosed, depth):
    cases = (
        BLOCK_CASES
        | VISIBILITY_CASES
        | LIST_CASES
        | TABLES
        | {"<div hidden><p>x</p></div>y": "y"}
    )
    assert {page: render_html(unclosed * depth + page) for page in cases} == cases


def test_deeply_nested_lists_and_tables_keep_their_layout():
    items = render_html("<ol><li>a" * 400, max_levels=400).split("\n")
    assert items == ["   " * n + "1. a" for n in range(400)]
    assert render_html("<table><tr><td>a<td>" * 400, max_levels=400) == "  ".join(
        "a" * 400
    )
    assert (
        render_html("<ol><li>a" * 4, max_levels=2)
        == "1. a\n   1. a\n      1. a\n      1. a"
    )


@pytest.mark.parametrize(
    "unit", ["<blockquote>word", "<ul><li>word", "<table><tr><td>word<td>"]
)
def test_output_size_is_bounded_for_deeply_nested_pages(unit):
    page = unit * (1_000_000 // len(unit)) + "<p hidden>secret"
    text = render_html(page)
    assert text.count("word") == page.count("word") and "secret" not in text
    assert len(text) < 10 * len(page)


TAGS = "p div b a span ul ol li dl dd table tr td th tbody caption h1 pre br button option".split()
MARKUP_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<a href=x>",
    "<b id=x>",
    "<svg>",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=60))
def test_malformed_html_does_not_drop_or_duplicate_words(fragments):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(fragments))
    assert sorted(map(int, re.findall(r"w(\d+)", render_html(page)))) == list(
        range(len(fragments))
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<table><tr><td>", "<ul><li>", "<b><p>", "</i>", "< "]
)
def test_preserves_all_text_in_long_and_deeply_nested_pages(unit):
    assert render_html(f"{unit}word " * 5000).count("word") == 5000


def test_extract_visible_text_handles_nulls_and_duplicate_rows(spark):
    rows = [(None,), ("",), ("<p>a",), ("<p>a",), ("<p>long</p>" * 100_000,)]
    pages_df = spark.createDataFrame(rows, "html string")
    texts = [row[0] for row in pages_df.select(extract_visible_text("html")).collect()]
    assert texts == ["", "", "a", "a", "\n\n".join(["long"] * 100_000)]
    assert pages_df.limit(0).select(extract_visible_text("html")).collect() == []


def test_pickled_renderer_runs_without_trisketch_installed():
    worker_script = (
        "import pickle, sys; sys.modules['trisketch'] = None; "
        "print(pickle.load(sys.stdin.buffer)('<p>Seen<p hidden>Unseen'))"
    )
    payload = cloudpickle.dumps(render_html)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=payload
        ).strip()
        == b"Seen"
    )

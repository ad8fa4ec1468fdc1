"""Test text extraction from synthetic HTML pages, both well-formed and malformed."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import row_multiset, get_physical_plan
from tests.llm.corpus import with_conflicting_columns
from tests.rows import table
from tickloom.llm.html_text import extract_text, render

BLOCK_CASES = [
    (
        "<h1>A</h1><p>b  <b>c</b>d\n e<p>f<br>g<div>h</div><div>i</div>",
        "A\n\nb cd e\n\nf\ng\n\nh\ni",
    ),
    ("<p>a</p><p></p><p> </p><hr><p>b", "a\n\nb"),
    ("a<br><br>b</br>c</p>d", "a\n\nb\nc\n\nd"),
    ("x<pre>\n  a  b\n\n c</pre>y", "x\n\n  a  b\n\n c\n\ny"),
    ("<p style='white-space: pre-line'>a   b\nc", "a b\nc"),
    ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e", "a\n    b\nc\n\n    d\n    e"),
    (
        "a<span style='display:block'>b</span><div style='display:inline'>c</div>d",
        "a\nb\ncd",
    ),
    ("<h1>a<h2>b</h1>c", "a\n\nb\n\nc"),
    ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    ("<button>a<button>b", "a b"),
]
LIST_CASES = [
    (
        "<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>f",
        "- a\n- b\n  - c\n    d\n- e\n\nf",
    ),
    (
        "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=3>d<li>e",
        "9. a\n10. b\n    c\n3. d\n4. e",
    ),
    (
        "<ol type=a start=26><li>x<li>y<ol type=I start=1994><li>z",
        "z. x\naa. y\n    MCMXCIV. z",
    ),
    ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    ("<ul style='list-style-type:none'><li>a<li><p>b<p>c", "a\nb\n\nc"),
]
TABLE_CASES = [
    ("<table><tr><th>name<th>n<tr><td>a<td>100</table>", "name  n\na     100"),
    ("<table><td>a<td align=right>1<tr><td>b<td>100", "a    1\nb  100"),
    (
        "<table><tr><td colspan=2>wide cell<td>z<tr><td>a<td>b<td>c",
        "wide cell  z\na  b       c",
    ),
    ("<table><tr><td rowspan=2>tall<td>a<tr><td>b", "tall  a\n      b"),
    ("<table><tr><td>a<br>bbb<td>c<tr><td><td>d", "a    c\nbbb\n     d"),
    ("<table><tr><td>漢字<td>a<tr><td>é<td>b", "漢字  a\né     b"),
    ("<table><caption>T<tfoot><tr><td>f<tbody><tr><td>b<thead><tr><td>h", "T\nh\nb\nf"),
    ("<table>stray<tr><td>a</td><b>more</b></tr></table>", "straymore\n\na"),
    (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f",
        "a  b   c  f\n   dd  e",
    ),
    ("<td>a</td><tr>b", "ab"),
]
VISIBILITY_CASES = [
    (
        "<head><title>x</title><script>if (a<b) '</p>'</script><style>p{}</style>a<!-- x -->b",
        "ab",
    ),
    (
        "<template><p>x</p></template><noscript>x</noscript><dialog>x</dialog><dialog open>a",
        "a",
    ),
    ("<p hidden>x<p>a<p style='DISPLAY : none'>x<div>b", "a\n\nb"),
    (
        "<div style='visibility:hidden'>x <b style='visibility:visible'>a</b> x</div>",
        "a",
    ),
    (
        "<details><summary>a</summary>x</details><details open><summary>b</summary>c",
        "a\nb\nc",
    ),
    (
        "<p class='k h'>x<p class=h id=s>a<p class=k>b<style>#s{display:block} .h,q{display:none}",
        "a\n\nb",
    ),
    ("<style>.h{display:none!important}</style><p class=h style='display:block'>x", ""),
    (
        "<style>@media print{p{display:none}} div p{color:red}</style><p aria-hidden=true>a",
        "a",
    ),
    ("<p>a<b hidden>x<p>x</b>b", "a\n\nb"),
    ("<svg><title/><desc>x</desc><text>a</text></svg>", "a"),
    (
        "a<input type=submit value=b><input type=HIDDEN value=x><input type=password value=x>",
        "a b",
    ),
    ("<body hidden>x", ""),
]
SYNTAX_CASES = [
    (
        "&lt;a&gt; &amp;amp; &copy &#x41;&nbsp;&nbsp;b &nosuch;",
        "<a> &amp; © A  b &nosuch;",
    ),
    ("1 < 2 <3 <a title='x>y' href=/>b</A>", "1 < 2 <3 b"),
    ("﻿<!DOCTYPE html><?xml?>a<!-->b<!-- x", "ab"),
    ("a<div class='never closed>x", "a"),
    ("<textarea><b>a&amp;</textarea>", "<b>a&"),
    ("&#" + "9" * 5000 + ";", "�"),
]


@pytest.mark.parametrize(
    ("html", "text"),
    BLOCK_CASES + LIST_CASES + TABLE_CASES + VISIBILITY_CASES + SYNTAX_CASES,
    ids=lambda s: s[:30],
)
def test_renders_html_like_a_text_browser(html, text):
    assert render(html) == text


_STYLED_PAGE = (
    "<div class=menu>a <ul id=top><li class=open>b <span data-state=shut>c</span><li>d</ul>"
    "<span>e</span></div><p lang=de>f <span title='x, p ,y'>g</span>"
)


@pytest.mark.parametrize(
    ("sheet", "hidden"),
    [
        (".menu span{display:none}", "ce"),
        (".menu>span{display:none}", "e"),
        ("DIV > #top  li > *{display:none}", "c"),
        ("div div, span span, p > li{display:none}", ""),
        ("li:not(.open){display:none}", "d"),
        ("[LANG]{display:none}", "fg"),
        ('[data-state="shut"],[lang=en]{display:none}', "c"),
        ("[title='x, p ,y']{display:none}", "g"),
        ("#top span{display:inline} body .menu span{display:none}", "e"),
        ("span{display:none} [title]{display:inline} *{display:block}", "ce"),
        ("li:hover, li + li, p::after, > p, p >{display:none}", ""),
        (":is(a:not(b), p, li):empty{display:none}", ""),
        ("@media print, Screen{p{display:none}} .open{display:none}", "bcfg"),
        (
            "@media screen and (max-width:9px){p{display:none}} .open{display:none}",
            "bc",
        ),
        ("@media print{@media all{p{display:none}}}", ""),
    ],
)
def test_stylesheet_hides_only_matching_elements(sheet, hidden):
    visible = re.findall("[a-g]", render(f"<style>{sheet}</style>{_STYLED_PAGE}"))
    assert visible == [letter for letter in "abcdefg" if letter not in hidden]


def test_ignores_non_screen_and_template_stylesheets():
    sheet = "<style {}>p{{display:none}}</style>"
    assert render(sheet.format("media='screen, print'") + "<p>x") == ""
    assert render(sheet.format("media=print") + "<p>a") == "a"
    assert render(f"<template>{sheet.format('')}</template><p>a") == "a"


def test_long_selector_in_deep_tree_avoids_backtracking():
    page = (
        "<style>{} "
        + "div " * 40
        + "p{{display:none}}</style>"
        + "<div>" * 100
        + "<p>a" * 500
    )
    assert render(page.format("nav")).count("a") == 500
    assert render(page.format("body")) == ""


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w ",
        "<b>w ",
        "<ul><li>w ",
        "<table><td>w ",
        "<tr><td rowspan=0 colspan=9>w ",
        "w <",
    ],
)
def test_deep_nesting_preserves_text_with_bounded_output_size(unit):
    text = render("<table>" + (unit + " ") * 3000)
    assert text.count("w") == 3000
    assert len(text) < 1000 * 3000


_TAGS = "p div b a span ul ol li dd table tr td th tbody caption h1 pre br button select option svg"
_MARKUP = [
    template.format(tag)
    for tag in _TAGS.split()
    for template in ("<{}>", "</{}>", "<{} id=a/>")
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([*_MARKUP, *[None] * 30]), max_size=40))
def test_arbitrary_visible_tags_render_each_word_once(parts):
    html = "".join(part or f" w{i} " for i, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+", render(html))) == sorted(
        re.findall(r"w\d+", html)
    )


def test_extracts_text_for_every_row_without_shuffle(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (None, "b"),
        (4, "<p>long " * 50_000),
    ]
    records = [
        {"page_id": page_id, "html": html, "text": "old"} for page_id, html in rows
    ]
    pages = with_conflicting_columns(
        table(spark, records, "page_id long, html string, text string")
    )
    texts = extract_text(pages)
    long_text = "\n\n".join(["long"] * 50_000)
    assert row_multiset(texts) == {
        (1, ""): 1,
        (2, ""): 1,
        (3, "a"): 2,
        (None, "b"): 1,
        (4, long_text): 1,
    }
    assert "Exchange" not in get_physical_plan(texts)
    assert extract_text(pages.limit(0)).isEmpty()

"""Layout of pages written for the test."""

from __future__ import annotations

import time

import pytest

from wardline.llm.page_text import extract_text, visible_text

CASES = {
    "<p>One<p>Two  <b>bold</b>text": "One\n\nTwo boldtext",
    "<title>no</title><div>a</div><div>b<br>c</div>": "a\nb\nc",
    "<ul><li>x<li>y<ol start=3><li>z</ol></ul>after": "- x\n- y\n\n  3. z\n\nafter",
    "<table><tr><td>long cell<td>b<tr><td>c<td>d</table>": "long cell  b\nc          d",
    "<table><tr><th colspan=2>h<th>i<tr><td>a<td>bb<td>c</table>": "h      i\na  bb  c",
    "<p hidden>no</p><p style='display: none'>no</p><i>yes</i>": "yes",
    "<pre> a\n  b</pre>": " a\n  b",
    "a &amp; b &lt;i&gt; <!-- <p>no --> c<script>if (a<b) '</p>'</script>": "a & b <i> c",
    "1 < 2 and <unclosed 'x": "1 < 2 and <unclosed 'x",
    "<div>" * 3000 + "deep" + "</div>" * 3000: "deep",
    "<div>" * 3000 + "<div hidden>no</div>deep" + "</div>" * 3000 + "end": "deep\nend",
    "<p><i>" + "<b>" * 50000 + "x<span hidden>no</span>" + "</b>" * 50000 + "</i>y": "xy",
    "<table><tr><td>" * 900 + "cell": "cell",
    "<html><head><title>t</title><p>Hello": "Hello",
    "<head><meta charset=utf-8>\n<style>p {}</style>\nplain <b>text</b>": "plain text",
    "<head><noscript><img></noscript><link rel=x><title>t</title></head><body>b": "b",
    "<script>never closed": "", "": "", None: "",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d</table>": "a  b\n   c\nd",
    "<table><tr><td colspan=1000>a<td>b<td>c<tr><td>d</table>": "a  b c\nd",
    "<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p>no</div>": "yes",
    "<div style='display:none'>no<p style='visibility: visible'>no</p></div>yes": "yes",
    "<ul style='visibility:hidden'><li>no<li style='visibility:visible'>yes</ul>": "- yes",
    "<p title=Bob's>it's": "it's",
    "<a title=\"a > b\" href='>'>text</a>": "text",
    "<a title='never closed>text": "<a title='never closed>text",
    "<!-->a<!-- never closed <p>b": "a",
    f"<ol start={'9' * 5000}><li>a</ol>&#{'9' * 5000};&#{'0' * 5000}65;": "1000000000. a\n\n\ufffdA",
}


@pytest.mark.parametrize("page", CASES, ids=range(len(CASES)))
def test_layout(page):
    assert visible_text(page) == CASES[page]


@pytest.mark.parametrize("part", [
    "<b ", "<b", "</b", "<!", "<b>", "<b>x", "<b '", "<b x='>' ", "<b x=\"'>\" ", "<!--", "<p>x", "<li>x",
    "<ul><li>x", "<table><tr><td>x", "<td>x", "<tr><td>x", "<td rowspan=0>x", "<tr><td colspan=999><td>x",
    "&#", "<", "<title>", "<pre>\n",
])
def test_work_grows_with_the_length_of_a_page(part):
    page = "<table>" * (part[:3] in ("<td", "<tr")) + part * (2**18 // len(part)) + "'"
    began = time.process_time()
    text = visible_text(page)
    assert time.process_time() - began < 15
    assert len(text) < 200 * len(page)
    assert text.count("x") >= (page.count("x") if part.endswith(">x") else 0)


def test_other_columns_stay_and_text_is_replaced(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (None, None, None)],
                                  "page_id int, html string, text string")
    got = extract_text(pages)
    assert sorted(got.columns) == ["html", "page_id", "text"]
    assert {(r.page_id, r.text) for r in got.collect()} == {(1, "a"), (None, "")}
    assert extract_text(pages.limit(0)).count() == 0

"""Rendering of small pages written for the test."""

import pytest

from cinegrain.llm.html_text import page_texts, visible_text, with_visible_text

CASES = {
    "": "",
    "plain  text\n here": "plain text here",
    "<p>one<p>two<div>three</div>four": "one\n\ntwo\n\nthree\nfour",
    "<title>no</title><style>p{}</style><h1>Big</h1><script>var a='</p>'</script>a<br>b &amp; c": "Big\n\na\nb & c",
    "<ul><li>a<li>b<ol><li>c</li><li>d</ol></ul>end": "- a\n- b\n  1. c\n  2. d\n\nend",
    "<table><tr><th>name<th>n<tr><td>long name<td>1</table>": "name       n\nlong name  1",
    "<table><tr><td>日本<td>x<tr><td>a<td>y</table>": "日本  x\na     y",
    "<p hidden>x</p><p style='display: none'>y<b>z</b></p><span style='visibility:hidden'>q</span>ok": "ok",
    "<pre>a  b\n  c</pre>d": "a  b\n  c\n\nd",
    "</p></div><b>un<i>closed": "unclosed",
    "a<b>b</b> <i> c</i>": "ab c",
    "<table><tr><td colspan=2>wide heading<td>z<tr><td>a<td>b<td>c</table>": "wide heading  z\na  b  c",
    "<table><tr><td rowspan=2>up<td>1<tr><td>2<tr><td>a<td>3</table>": "up  1\n    2\na   3",
    "<table><tr><td style='visibility:hidden'>xx<td>1<tr><td>ab<td>2</table>": "    1\nab  2",
    "<ol start=5><li>a<li value=9>b<li>c</ol>": "5. a\n9. b\n10. c",
    "<div style='visibility:hidden'>x<b style='visibility: visible'>y</b></div>": "y",
    "<div style='display:none'>x<b style='visibility:visible'>y</b></div>": "",
    "<td>cell without a table</td>": "cell without a table",
    "<!-- x --><template>t</template>&nbsp;v": "\xa0v",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert visible_text(html) == CASES[html]


def test_formulas_and_drawings():
    formula = """<p>So <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow>
        <annotation encoding="application/x-tex">E=m</annotation></semantics></math> holds.</p>"""
    assert visible_text(formula).split() == ["So", "E=m", "holds."]
    drawing = """<svg><title>t</title><desc>d</desc><defs><text>u</text></defs><path d="M0"/><text>Input</text><text>Out<tspan>put</tspan></text></svg>"""
    assert visible_text(drawing) == "Input Output"
    assert visible_text("<desc>seen</desc>") == "seen"


def test_padding_stays_near_the_size_of_the_page():
    page = "<table><tr><td>" + "x" * 20_000 + "<td>y" + "<tr><td>a<td>b" * 300 + "</table>"
    lines = visible_text(page).split("\n")
    assert lines[0].endswith("x  y") and lines[1:] == ["a  b"] * 300


def test_deep_and_long_pages():
    assert visible_text("<div><p>" * 50_000 + "x") == "x"
    assert visible_text("<div>" * 20000 + "x") == "x"
    assert len(visible_text("<p>word " * 50000)) == 50000 * 6 - 2


def test_tables(spark, odd_dir):
    rows = spark.createDataFrame([(1, None, "t"), (2, "<p>a", None)], "page_id long, html string, text string")
    assert [r.text for r in with_visible_text(rows).collect()] == [None, "a"]
    assert with_visible_text(rows.limit(0)).count() == 0
    assert page_texts(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()

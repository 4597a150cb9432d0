"""The main text of small web pages, which are made up for these tests."""

import pytest

from cohortspark.llm.web_text import extract_text, main_text

PROSE = "The river rose for three days, and by the fourth the lower meadow stood under water from fence to fence."
OTHER = "Nobody had expected it; the old gauge at the mill, painted white long ago, was the first thing to go."

PAGES = {
    "article beside everything else": (
        f"<html><head><title>T</title><style>p{{}}</style><script>var a='</p>{OTHER}';</script></head><body>"
        f"<header><h1>Site</h1></header><nav><a href='/'>Home</a></nav><div class='cookie-notice'>{OTHER}</div>"
        f"<article><h1>High &amp; wet</h1><p>{PROSE}</p><p>So.</p><p><b>{OTHER}</p><div class='share'>Share</div>"
        f"<form>Subscribe {OTHER}<input></form><section id='comments'><article class='comment'>{PROSE}</article></section></article>"
        f"<aside>{OTHER}</aside><footer>{OTHER}</footer></body></html>", f"High & wet {PROSE} So. {OTHER}"),
    "no telling names": (
        f"<div><div><a href=a>Home</a> <a href=b>News</a></div><div><h1>Flood</h1><div><p>{PROSE}<p>So.<p>{OTHER}</div></div>"
        f"<div><a href=c>Imprint</a></div></div>", f"Flood {PROSE} So. {OTHER}"),
    "form around the whole page": (
        f"<form><div class='menu'>{OTHER}</div><main><h1>Flood</h1><p>{PROSE}</p></main></form>", f"Flood {PROSE}"),
    "unclosed and stray tags": (f"</div></p><article><p>{PROSE}<br><p><i>So</b>.</article></div>", f"{PROSE} So."),
    "hidden text within a word": ("<p>flo<span hidden>xx</span>od<span class='ad'><span>a</span>b</span>s</p>", "floods"),
    "white space": ("<p>\n a\t<b> b</b>\r\n  c </p>\n<p>d</p>", "a b c d"),
    "only words": ("just words &lt; more", "just words < more"),
    "blank": (" \n ", ""),
    "only furniture": ("<nav>Home</nav>", ""),
    "cut off inside a tag": (f"<article><p>{PROSE}</p><p cla", PROSE),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, want = PAGES[name]
    assert main_text(html) == want


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + PROSE) == PROSE
    assert main_text("<article>" + f"<p>{PROSE}<b>" * 5_000) == " ".join([PROSE] * 5_000)


def test_tables_of_pages(spark):
    schema = "page_id long, html string, text string, `odd name` int"
    rows = [(1, f"<p>{PROSE}", "old", 1), (1, f"<p>{PROSE}", "old", 1), (None, None, None, None), (2, "", None, 2), (3, "a&#xD800;b", None, 3)]
    found = extract_text(spark.createDataFrame(rows, schema))
    assert found.columns == ["page_id", "html", "odd name", "text"]
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, ""), (1, PROSE), (1, PROSE), (2, ""), (3, "a�b")]
    assert extract_text(spark.createDataFrame([], schema)).count() == 0

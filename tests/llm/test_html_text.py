"""Article text of pages whose texts are known, and of broken ones."""

from __future__ import annotations

import html
import re
import time

import pytest

from fanlens.llm import html_text, jobs

LONG = "The crew took the old pump apart, cleaned every seal and put it back together before the night shift came in."

MARKED = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style></head><body class="has-sidebar comments-open">
<header><h1>The Daily Pump</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies. {LONG}</p></div>
<article class="post"><header><h2>A pump  &amp;\nits crew</h2></header><p>{LONG}<br>Then <a href="x">they
<i>slept</i></a>.</p><script>if (a < b) document.write("<p>no</p>")</script><!-- <p>no</p> --><p>Yes.<ul><li>One&nbsp;seal<li><a href="2">Two seals</a></ul>
<div class="related"><a href="3">Ten more pumps</a></div><form>Your mail <input><button>Send</button></form></article>
<aside>{LONG}</aside><section id="comments"><article class="comment"><p>{LONG}</p></article></section><footer>&copy; Pumps</footer></body></html>"""
MARKED_TEXT = f"A pump & its crew\n{LONG} Then they slept.\nYes.\nOne seal\nTwo seals"

UNMARKED = f"""<div><a href=/>Home</a> <a href=/n>News</a> <a href=/a>About</a></div><div class=wrap><h1>How the pump was mended</h1>
<p>{LONG}</p><p>It worked.</p><p>{LONG} {LONG}</p></div><div><a href=1>Ten pumps you should know</a><div><a href=2>Valves explained</a></div></div>"""
UNMARKED_TEXT = f"How the pump was mended\n{LONG}\nIt worked.\n{LONG} {LONG}"

CASES = {
    MARKED: MARKED_TEXT,
    UNMARKED: UNMARKED_TEXT,
    f"<form id=page><div><a href=/>Home</a></div><p>{LONG}</p><p>{LONG}</p><label>Search</label></form>": f"{LONG}\n{LONG}",
    f'<main><p title="a > b">{LONG}</p><p hidden>{LONG}</p><p>Short.</p></main><div>{LONG}</div>': f"{LONG}\nShort.",
    f"<article><p>1 < 2 &lt;b&gt; &amp;amp; &#x41;</p>{LONG}": f"1 < 2 <b> &amp; A\n{LONG}",
    "plain text": "plain text",
    "<nav>Menu</nav>": "",
    "<article><p>cut of<!-- never closed <p>x": "cut of",
    "": "",
    " \n ": "",
    None: "",
}


def test_known_pages(spark):
    rows = [(i, page, "x") for i, page in enumerate(CASES)] + [(None, "<p>again</p>", "x")] * 2
    found = html_text.main_text(spark.createDataFrame(rows, "page_id int, html string, text string").repartition(3)).collect()
    texts = dict(enumerate(CASES.values())) | {None: "again"}
    assert len(found) == len(rows) and {r.id: r.text for r in found} == texts


def test_empty_table(spark):
    assert html_text.main_text(spark.createDataFrame([], "page_id int, html string")).collect() == []


def test_stored_pages(spark, sf001):
    """Pages that mark their article give all of its paragraphs and nothing else."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = jobs.page_texts(spark, sf001).collect()
    assert len(found) == len(pages)
    for row in found:
        article = re.search(r"<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1].replace("<br>", " ")
        parts = [html.unescape(re.sub("<[^>]*>", "", part)).split() for part in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(" ".join(words) for words in parts if words)
        assert row.n_chars == len(row.text)


@pytest.mark.parametrize("part", ["<a ", "<!--", '<p x="', "<div>", "<li>", "</p>", "&", "<", "<p =", "<b>x", "<p a='\"'", "word "])
def test_long_broken_pages_take_linear_time(part):
    started = time.monotonic()
    html_text.blocks_of(part * 200_000)
    assert time.monotonic() - started < 10

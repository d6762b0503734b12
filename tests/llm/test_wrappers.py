"""Wrappers of web pages, and the main text found with them."""

import json
import re
from html import unescape

import pytest

from eventide.llm import wrappers
from eventide.llm.wrappers import align, expression, main_slots, main_text, parse, wrapper_of


def wrapper(*pages):
    out = wrapper_of(parse(pages[0]))
    for page in pages[1:]:
        out = align(out, wrapper_of(parse(page)))
    return out


@pytest.mark.parametrize("pages, wanted", [
    (["<h1>a</h1><p>b</p>"], "<h1>#</h1><p>#</p>"),
    (["<p>a<p>b<p>c"], "(<p>#</p>)+"),
    (["<h1>a</h1><p>b</p>", "<p>c</p>"], "(<h1>#</h1>)?<p>#</p>"),
    (["<p>c</p>", "<p>b</p><ul><li>x<li>y</ul>"], "<p>#</p>(<ul>(<li>#</li>)+</ul>)?"),
    (["<h2>a</h2><p>b</p><h2>c</h2><p>d</p>"], "((<h2>#</h2>)?(<p>#</p>)?)+"),
    (["<h2>a</h2><p>b</p>", "<p>b</p><h2>a</h2>"], "((<h2>#</h2>)?(<p>#</p>)?)+"),
    (["<div></div>", "<div>a</div>", ""], "(<div>(#)?</div>)?"),
])
def test_differences_become_optional_or_repeated_groups(pages, wanted):
    assert expression(wrapper(*pages)) == wanted


PAGE = """<!DOCTYPE html><html><head><title>T &amp; U</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a href=/x>X</a></ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>no</p> -->
{main}<aside>Other</aside><form><p>Search</p></form><div id="comments"><article>First!</article></div><footer>&copy; us</footer></body>"""


def test_an_article_is_read_without_what_surrounds_it():
    main = "<article><header><h1>A &lt;b&gt;\n title</h1></header><p><b>One<i>two</i>&nbsp;&amp;amp; three.<br><p>Next\t para<div class='ad box'>Buy</div><table><tr><td>1<td>2</table><div class=share-buttons>Share</div></article>"
    page = PAGE.format(main=main)
    assert main_text(page, main_slots(wrapper(page))) == "A <b> title\nOnetwo &amp; three.\nNext para\n1\n2"


def test_without_an_article_the_wrapper_tells_text_from_template():
    pages = [PAGE.format(main=f"<div><h1>Title {i}</h1><p>Text {i} goes on.</p><p><a href=/a>Link {i}</a></p></div><div><span>Made with care</span></div>") for i in range(4)]
    slots = main_slots(wrapper(*pages))
    assert [main_text(p, slots) for p in pages] == [f"Title {i}\nText {i} goes on.\nLink {i}" for i in range(4)]


def test_broken_and_deep_pages_are_read_to_their_end():
    deep = "<div>" * 5000 + "low" + "</div>" * 5000 + "<p>after"
    assert main_text(deep, main_slots(wrapper(deep))) == "low\nafter"
    for page in ("", "<", "a < b", "<p", "</p></div>x", "<script>never closed", "<a href=\"x>y</a>z", "<!-- open"):
        text = main_text(page, main_slots(wrapper(page)))
        assert "script" not in text
    assert main_text("a < b &amp; c", main_slots(wrapper("a < b &amp; c"))) == "a < b & c"
    long = "<article>" + "<p>word word</p>" * 100_000 + "</article>"
    assert main_text(long, main_slots(wrapper(long))).count("\n") == 99_999


def test_odd_tables_are_extracted(spark):
    page = "<article><p>text</p></article>"
    rows = [(1, "http://A.example/x", page, "t"), (1, "http://A.example/x", page, "t"), (2, None, page, None), (3, "http://a.example", None, None), (None, "", "", None)]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.text) for r in found) == [(0, ""), (1, "text"), (1, "text"), (2, "text"), (3, "")]
    assert wrappers.extract(spark.createDataFrame(rows[:0], "page_id long, url string, html string")).count() == 0
    hosts = {r.host: expression(json.loads(r.wrapper)) for r in wrappers.infer(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert hosts == {"a.example": "(<article><p>#</p></article>)?", "": "(<article><p>#</p></article>)?"}


def test_articles_of_the_given_pages_are_whole(spark, small):
    """The articles of these pages are marked as such, and a line of theirs ends where a block does."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    found = {r.page_id: r for r in wrappers.page_texts(spark, small).collect()}
    assert found.keys() == pages.keys()
    for page_id, html in pages.items():
        article = re.search(r"(?s)<article>(.*?)</article>", html).group(1)
        blocks = [" ".join(unescape(re.sub(r"</?b>|<br>", " ", x)).split()) for x in re.split(r"</?(?:p|h1)>", article)]
        assert found[page_id].text == "\n".join(x for x in blocks if x)
        assert found[page_id].n_chars == len(found[page_id].text)

"""Main text of pages made up for the tests: what the markup tells, and what the style tree of a site adds."""

from __future__ import annotations

import pytest

from shopkeep.llm.page_text import extract, extract_pages, page_texts

CASES = {
    "nothing": (None, ""),
    "empty": ("", ""),
    "plain": ("a &amp; b&nbsp;&#233; &lt;3", "a & b é <3"),
    "unclosed": ("<article><p><b>one<br><p>two</article>", "one two"),
    "inline": ("<article><p>a <b>b</b>c<script>var t='</p>'</script>d</p></article>", "a bcd"),
    "layout": ("<body><header>H</header><nav><ul><li>m</ul></nav><h1>T</h1><p>x</p><form>f<input></form><footer>F</footer>", "T x"),
    "names": ("<div id='cookie-notice'>c</div><div class='post'>x</div><div class='sidebar'>s</div>", "x"),
    "article first": ("<div>beside</div><article><header><h1>T</h1></header>x<aside>s</aside></article>", "T x"),
    "comments": ("<article>x<section id='comments'><article>no</article></section></article>", "x"),
    "wrapped": ("<form><div class='related'><article>x</article></div></form>", "x"),
    "teasers": ("<article>x</article><div class='related'><article>no</article></div>", "x"),
    "table": ("<table><tr><td>1<td>2<tr><td>3</table>", "1 2 3"),
    "comment in markup": ("<p>a<!-- <p>no</p> -->b</p>", "ab"),
    "only menus": ("<nav>a</nav><script>x</script>", ""),
}


@pytest.mark.parametrize("case", CASES)
def test_markup(case):
    html, text = CASES[case]
    assert extract(html) == text


def test_very_long_and_deep_pages():
    assert extract("<div class='a'>" * 5000 + "x" + "</div>" * 5000) == "x"
    assert len(extract("<article><p>" + "word " * 300_000)) == 1_499_999


def test_site_repeats_are_removed_and_articles_stay(spark):
    """One site has the same unnamed box on all pages, another the same article on all, a third is too
    small to tell."""
    box = "<div class='x7'>Call us today!</div>"
    rows = [(i, f"https://a.example/{i}", f"<div class='t'><p>text number {i}</p></div>{box}", "kept") for i in range(20)]
    rows += [(100 + i, f"http://B.example:80/{i}", f"<article><h1>T{i}</h1><div class='t'>The same long story.</div></article>", None) for i in range(12)]
    rows += [(200 + i, "http://c.example", box, "") for i in range(3)]
    rows += [(300, None, box, ""), (301, "http://a.example", None, ""), (301, "http://a.example", None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, site string")
    got = {r.page_id: r for r in extract_pages(pages).collect()}
    assert all(got[i].text == f"text number {i}" and got[i].site == "kept" for i in range(20))
    assert all(got[100 + i].text == f"T{i} The same long story." for i in range(12))
    assert {got[i].text for i in (200, 201, 202, 300)} == {"Call us today!"}
    assert got[301].text == ""
    assert extract_pages(pages.limit(0)).count() == 0


def test_every_stored_page_gives_its_article(spark, tiny):
    texts = page_texts(spark, tiny)
    assert texts.columns == ["page_id", "url", "text", "n_chars"]
    html = {r.page_id: r.html for r in spark.read.parquet(f"{tiny}/pages.parquet").collect()}
    rows = texts.collect()
    assert len(rows) == len(html)
    for r in rows:
        page = html[r.page_id] or ""
        assert r.text == extract(page) and r.n_chars == len(r.text)
        assert extract(page[page.find("<article>") :]) == r.text

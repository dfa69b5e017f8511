"""Main text of pages: made-up pages with known articles."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sellwise.llm.page_text import Page, extract_text

from made_up import words

SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>one<p>two  \n three<br>four", "one\ntwo three four"),
        ("<article><h1>T</h1><p><b>bold<br><p>next</p></article><p>outside", "T\nbold\nnext"),
        ("<body><header>Site</header><p>text</p><footer>f</footer>", "text"),
        ("<main><header><h1>Title</h1></header>body</main>", "Title\nbody"),
        ("<article>a<aside>s</aside><div class='cookie-notice'>c</div><form>f</form><p id=comments>r</p>b</article>", "a\nb"),
        ("<div class='content with-sidebar'><p>kept</p></div><div class=sidebar>gone</div>", "kept"),
        ("<div class='ad wrap'><article>kept</article></div>", "kept"),
        ("<article>kept</article><article class=comment>gone</article>", "kept"),
        ("<script>var t='</p><p>no';</script><style>p{}</style><!-- no --><p>yes</p><![endif]><![if x]>", "yes"),
        ("<script src=x /><p>yes</p>", "yes"),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "a\nb\nc\nd"),
        ("<b><p>one</b> still</p><i>two</i>three", "one still\ntwothree"),
        ("<p>a&nbsp;&#8212;&lt;b&gt;</p>", "a —<b>"),
        ("<article>" + "<div>" * 3000 + "deep", "deep"),
    ],
)
def test_main_text(html, text):
    assert Page(html).text() == text


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="<>/!-[]&;#'\"= abpdivul\x00é") | st.lists(st.sampled_from(["<p>", "</p>", "<div>", "</b>", "<b>", "x", "<li", "<![", "<!--"])).map("".join))
def test_any_text_is_a_page(html):
    page = Page(html)
    page.text(frozenset(page.subtrees()))


def site(spark, count: int):
    """Made-up pages of a site whose template has no telling tags or names, with one text in half of the articles."""
    quote = words(1, 20)
    rows, texts = [], {}
    for i in range(count):
        own = [words(100 + i, 15), quote] if i % 2 else [words(100 + i, 15)]
        menu = "<div><div><a href=/>Start</a></div><div>Terms of use</div></div>"
        inner = "".join(f"<div>{t}</div>" for t in own)
        rows.append((i, "https://Shop.example.org:80/x", f"<body>{menu}<div>{inner}</div><div>All rights reserved</div></body>"))
        texts[i] = "\n".join(own)
    return spark.createDataFrame(rows, SCHEMA), texts


def test_recurring_subtrees_are_template(spark):
    pages, texts = site(spark, 40)
    found = {r["page_id"]: r for r in extract_text(pages.repartition(3)).collect()}
    assert {i: r["text"] for i, r in found.items()} == texts
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_copied_articles_are_no_template(spark):
    article = "<article><section><p>one text</p><p>more text</p></section></article>"
    pages = spark.createDataFrame([(i, f"http://a.example.com/{i}", f"<nav>{i}</nav>{article}") for i in range(50)], SCHEMA)
    assert {r["text"] for r in extract_text(pages).collect()} == {"one text\nmore text"}


def test_odd_rows(spark):
    rows = [(1, None, "<p>a</p>"), (2, "no host", "<p>b</p>"), (3, "http://x.example.com", None), (3, "http://x.example.com", ""), (None, "", "<p>" + "long " * 200_000)]
    pages = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA + ", host int, template int")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r["page_id"] or 0, r["n_chars"]) for r in found.collect()) == [(0, 999_999), (1, 1), (2, 1), (3, 0), (3, 0)]
    assert extract_text(pages.limit(0)).count() == 0

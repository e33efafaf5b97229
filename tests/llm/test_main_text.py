"""Main texts of web pages. All pages here are made up."""

from __future__ import annotations

import pytest

from orderflow.llm.main_text import main_text, with_main_text

LONG = "The quick cook sends every warm plate to the right table before the bell rings twice. " * 3
OTHER = "Nobody counts the spoons at night, so some of them are missing when breakfast starts. " * 3


def clean(text):
    return " ".join(text.split())


@pytest.mark.parametrize("content", ["<article>{}</article>", "<main><div>{}</div></main>", "<div id='content'>{}</div>"])
def test_only_the_article_is_left(content):
    article = (f"<h1>A &amp; B</h1><p>{LONG}<p>Short&nbsp;<b>and\n bold</b>.<br><p>{OTHER}</p><ul><li>one<li>two</ul>"
               "<div class='cookie-notice'>We use cookies.</div><script>var t='</p>';</script>")
    page = ("<!DOCTYPE html><html><head><title>A</title><style>p{margin:0}</style></head><body class='has-sidebar'>"
            f"<header><h1>The site</h1></header><nav><ul><li><a href='/'>Home</a></ul></nav><div class='ad'>{OTHER}</div>"
            f"{content.format(article)}<aside>{LONG}</aside><form>Mail <input></form>"
            f"<section id='comments'><article class='comment'><p>{OTHER}</p></article></section><footer>&copy;</footer>")
    assert main_text(page) == "\n".join(["A & B", clean(LONG), "Short and bold.", clean(OTHER), "one", "two"])


def test_lists_of_links_and_far_short_lines_are_no_content():
    page = (f"<div><a href='/a'>First</a> <a href='/b'>Second</a></div><div><p>{LONG}</p><p>So.</p><p>{OTHER}</p></div>"
            "<div>Imprint</div>")
    assert main_text(page) == "\n".join([clean(LONG), "So.", clean(OTHER)])


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), (" \n", ""), ("plain &lt;text&gt; x", "plain <text> x"), ("<p>a < b & c", "a < b & c"),
    ("<p>a</p><a href=\"", "a"), ("<!-- x", ""), ("<script>x", ""), ("</p></div>x", "x"), ("<td>a<td>b", "a\nb")])
def test_odd_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", ["<div>x" * 20_000, "<b><i>x" * 20_000 + "</i>" * 20_000, '<a href="' * 20_000,
                                  "<a><div>" + "<p>y" * 20_000 + "</a>" * 20_000, "<p>" + LONG * 20_000])
def test_long_and_deep_pages_end(page):
    assert isinstance(main_text(page), str)


def test_pages_keep_their_rows(spark):
    rows = [(1, f"<p>{LONG}", "clash"), (1, f"<p>{LONG}", "clash"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = with_main_text(pages).collect()
    assert sorted(r.text for r in got) == ["", clean(LONG), clean(LONG)] and got[0].html
    assert with_main_text(pages.limit(0)).count() == 0

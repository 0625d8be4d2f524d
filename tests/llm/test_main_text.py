"""The main text of small pages. All pages are made up for the tests."""

import pytest

from fleetwise.llm.main_text import extract_main_text, main_text

LONG = "Enough words to look like a paragraph of an article. " * 4
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
PARTS = f"""<header>Site name</header><nav>{MENU}</nav><div class="cookie-notice">We use cookies. {LONG}</div>
<div id="sideBar2">{LONG}</div><aside>{LONG}</aside><form>Your name <input></form>"""


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div class=text>{}</div></main>", "<div id=content class=has-sidebar>{}</div>", "{}"])
def test_only_the_article_is_kept(around):
    body = f"<h1>A &amp; B&eacute;</h1><p>{LONG}<p>Short.<br>\n next<script>x('</p>')</script>" + f"<ul><li>one <b>bold</b><li>two</ul><p>{LONG}</p>"
    text = main_text(f"<!DOCTYPE html><title>T</title><body>{PARTS}{around.format(body)}<div class=comments><p>{LONG}</div><footer>{LONG}</footer>")
    assert text.split("\n") == ["A & Bé", LONG.strip(), "Short. next", "one bold", "two", LONG.strip()]


def test_an_unnamed_list_of_links_is_no_content():
    assert main_text(f"<div>{MENU}<p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>") == "\n".join([LONG.strip()] * 3)


def test_a_form_around_the_whole_page_is_no_form():
    assert main_text(f"<body><form><main><p>{LONG}</p></main></form>") == LONG.strip()


def test_a_short_article_beside_longer_text():
    assert main_text(f"<body><div>{LONG * 9}</div><article><h1>Be.</h1><p>Is.</p></article>") == "Be.\nIs."


@pytest.mark.parametrize("text", ["<!-- " * 50_000, "<a " * 50_000, "</div>" * 50_000, "<div>" * 50_000, "<script>" + "</x" * 50_000, "<p hidden>no", ""])
def test_broken_and_empty_pages_have_no_text(text):
    assert main_text(text) == ""


def test_one_row_for_every_page(spark):
    rows = [(1, "u", f"<p>{LONG}", "x"), (1, "u", f"<p>{LONG}", "x"), (None, None, None, None), (2, "u", "", "x"), (3, "v", "plain words", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(tuple(r) for r in extract_main_text(pages).na.fill(-1, "page_id").collect() if r["page_id"] != -1)
    assert got == [(1, "u", LONG.strip(), len(LONG) - 1)] * 2 + [(2, "u", "", 0), (3, "v", "plain words", 11)]
    assert extract_main_text(pages).where("page_id IS NULL AND text = ''").count() == 1
    assert extract_main_text(pages.limit(0)).count() == 0

"""Pages made up for these tests: where main text begins and ends."""

import pytest

from docshift.llm import main_text
from docshift.llm.main_text import extract_main_text

LONG = "The harvest began early this year, and every barn along the river was full before the first frost came."
MENU = '<div><ul><li><a href="/">Home</a></li><li><a href="/b">Blog</a></li></ul></div>'
FOOTER = "<div><p>2024 Example Ltd.</p><p><a href='/t'>Terms</a></p></div>"


def text(html):
    return main_text.main_text(html)


def test_unnamed_menu_and_footer_are_left_out():
    page = f"<body>{MENU}<div><h1>Harvest</h1><p>{LONG}</p><p>{LONG}</p><p>The end.</p></div>{FOOTER}</body>"
    assert text(page) == f"Harvest\n{LONG}\n{LONG}\nThe end."


@pytest.mark.parametrize("name", ["content has-sidebar", "content-sidebar-wrap", "no-header menu-left"])
def test_wrapper_with_a_telling_name_keeps_its_text(name):
    page = (f'<body><div class="{name}"><div><p>{LONG}</p><p>{LONG}</p></div>'
            f'<div class="sidebar"><p>{LONG} Subscribe.</p></div></div>{FOOTER}</body>')
    assert text(page) == f"{LONG}\n{LONG}"


def test_form_around_the_page_keeps_its_text():
    assert text(f"<form id=f><div><p>{LONG}</p><p>{LONG}</p></div></form>") == f"{LONG}\n{LONG}"


def test_short_lines_surge_together(monkeypatch):
    verses = [f"Line {i} of a song about the river and rain" for i in range(6)]
    page = f"<div>{''.join(f'<p>{v}</p>' for v in verses)}</div><div><p>2024 Example Ltd. of York</p><p><a>Terms</a></p></div>"
    assert text(page) == "\n".join(verses)
    monkeypatch.setattr(main_text, "WINDOW", 1)
    assert text(page) != "\n".join(verses)


def test_text_around_an_advert_stays_and_comments_go():
    page = (f'<div><p>{LONG}</p><div class="ad"><p>Buy now.</p></div><p>Short end.</p></div>'
            f'<div id="comments">{f"<p>{LONG} I agree.</p>" * 30}</div>')
    assert text(page) == f"{LONG}\nShort end."


def test_teaser_article_does_not_hide_the_text():
    page = f"<article><a href='/n'>News</a></article><div><p>{LONG}</p><p>{LONG}</p></div>"
    assert text(page) == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("page, found", [
    (None, ""), ("", ""), ("<p>", ""), ("</div></p>", ""), ("Hi", "Hi"), ("<p>a &amp;\n b<br>c", "a & b c"),
    ("<a href=x>only a link</a>", ""), ("<nav>Home</nav><!-- open", ""), ("<div class=ad>Buy now</div><article></article>", ""),
    ("<div class=ad>x</div><p>y", "y")])
def test_odd_pages(page, found):
    assert text(page) == found


def test_unclosed_and_deep_markup_ends_in_time():
    assert text("<div><b>" * 20_000 + LONG + "</section>" * 20_000) == LONG


def test_empty_table_and_clashing_columns(spark):
    pages = spark.createDataFrame([], "page_id long, html string, text int, n_chars string")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "text", "n_chars"] and out.count() == 0

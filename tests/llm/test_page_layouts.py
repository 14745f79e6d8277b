"""Main text of pages in the layouts of common kinds of sites.  All pages are made up for the test."""

import pytest

from stellate.llm import pages

LONG = ["The river rose by two metres during the night and flooded the lower part of the old town before anyone woke.",
        "Firefighters pumped water out of forty cellars, and the school stayed closed for the rest of the week.",
        "By Friday the water had fallen again, leaving a layer of mud that volunteers cleared from the streets."]
TITLE = "Flood in the old town"
TEXT = "\n".join([TITLE, *LONG])
MENU = "<nav><a href=/>Home</a> <a href=/n>News</a></nav>"
FOOT = "<footer>All rights reserved. <a href=/i>Imprint</a></footer>"


def paragraphs(before="<p>", after="</p>"):
    return "".join(f"{before}{text}{after}" for text in LONG)


PAGES = {
    "page builder, each paragraph a widget": f"<body>{MENU}<article><div class='elementor-widget elementor-widget-heading'><h1>{TITLE}</h1></div>"
        + paragraphs("<div class='elementor-widget'><div class='elementor-widget-container'><p>", "</p></div></div>") + f"</article>{FOOT}",
    "frame word as a subject": f"<body>{MENU}<div class='social science'><h1>{TITLE}</h1>{paragraphs()}</div>{FOOT}",
    "frame word in the page's id": f"<body><div id='search-page'>{MENU}<h1>{TITLE}</h1>{paragraphs()}{FOOT}</div>",
    "page inside a form": f"<body><form action='.'>{MENU}<h1>{TITLE}</h1>{paragraphs()}{FOOT}</form>",
    "news with adverts and related links": f"<body>{MENU}<main><article class='story'><header><h1>{TITLE}</h1></header><p>{LONG[0]}</p>"
        "<div class='ad-slot'>Buy new boots now, at half the price, only this week and only in our shop in the centre of the town.</div>"
        f"<p>{LONG[1]}</p><aside>More on floods</aside><p>{LONG[2]}</p><div class='related-posts'><a href=a>Storm in the north</a></div></article></main>{FOOT}",
    "advert and share links in a line": f"<body><article><h1>{TITLE} <span class='share'>Share <a href=x>by mail</a></span></h1><p>{LONG[0]} "
        f"<span class='ad'>Buy <b>boots</b> now!</span></p><p>{LONG[1]}</p><p>{LONG[2]}</p></article>",
    "layout names around the article": f"<body class='has-sidebar'><div class='content-sidebar-wrap'><main><h1>{TITLE}</h1>{paragraphs()}</main>"
        f"<div class='sidebar'><p>{LONG[0]}</p></div></div>{FOOT}",
    "long reader comments": f"<body>{MENU}<article><h1>{TITLE}</h1>{paragraphs()}</article><section id='comments'><h2>Comments</h2>"
        + "".join(f"<article class='comment'><p>I saw it too. {text}</p></article>" for text in LONG * 2) + f"</section>{FOOT}",
    "no article element": f"<body><div class='top'><a href=/>Home</a> | <a href=/n>News</a></div><div><h1>{TITLE}</h1>{paragraphs()}</div>"
        "<div class='cookie-notice'>We use cookies to make this page better for all our readers and partners.</div><div><a href=/i>Imprint</a></div>",
    "documentation": f"<body><div class='navbar'><a href=/>Docs</a></div><div class='sphinxsidebar sidebar'><ul><li><a href=a>Install</a><li><a href=b>Use</a></ul></div>"
        f"<div class='document' role='main'><h1>{TITLE}</h1>{paragraphs()}</div><div class='footer'>Built today</div>",
    "table layout": f"<table><tr><td class='nav'><a href=/>Home</a><td><h1>{TITLE}</h1>{paragraphs()}</table>",
    "newsletter form and subscribe box": f"<body><article><h1>{TITLE}</h1>{paragraphs()}<div class='newsletter-signup'><p>Get our news by mail every morning.</p></div></article>"
        "<form><p>Your name</p><input></form>",
}


@pytest.mark.parametrize("kind", PAGES)
def test_page_gives_its_article(kind):
    assert pages.main_text(PAGES[kind]) == TEXT


def test_cut_overrules_the_cost_of_a_single_block():
    """A short line in a loosely named element costs more to keep than to drop, but all around it is text."""
    assert pages.IN_LOOSE > pages.LEAST
    text = " ".join(LONG)
    assert pages.main_text(f"<body>{MENU}<p>{text}</p><p class='notice-line'>No one was hurt.</p><p>{text}</p>{FOOT}") == f"{text}\nNo one was hurt.\n{text}"
    assert pages.main_text(f"<body>{MENU}<p class='notice-line'>No one was hurt.</p>{FOOT}<p>{text}</p>") == text


def test_forum_keeps_all_posts():
    posts = "".join(f"<div class='post'><div class='post-author'><a href=u>ann</a></div><div class='post-body'><p>{text}</p></div></div>" for text in LONG)
    assert pages.main_text(f"<body>{MENU}<h1>{TITLE}</h1>{posts}{FOOT}").split("\n") == [TITLE, *LONG]


def test_page_table_with_odd_rows(spark, tmp_path):
    rows = [(1, "u", PAGES["table layout"], "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "v", "<p>" + "word " * 400_000, "x"), (1, "u", PAGES["table layout"], "x")]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(str(tmp_path / "pages.parquet"))
    got = pages.page_texts(spark, str(tmp_path))
    assert got.columns[:4] == ["page_id", "url", "text", "n_chars"]
    assert sorted((str(r.page_id), r.n_chars, r.text[:4]) for r in got.collect()) == [
        ("1", len(TEXT), "Floo"), ("1", len(TEXT), "Floo"), ("2", 0, ""), ("3", 0, ""), ("None", 1_999_999, "word")]

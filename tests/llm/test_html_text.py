"""Test article text extraction on synthetic HTML pages with various layouts."""

import pytest

from litrank.llm.html_text import extract_article_text
from litrank.llm.jobs import extract_page_texts, read_table

FIRST_PARAGRAPH = "The river rose, slowly at first, and then all at once. By noon, the streets were closed; nobody was hurt."
SECOND_PARAGRAPH = "Engineers, who had warned of it, spent the night at the dam. They expect the water to fall, little by little."
STORY_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>What next</h2><ul><li>Sandbags</li><li>Pumps</li></ul><p>{SECOND_PARAGRAPH}</p><p>Yes</p>"
EXPECTED_TEXT = (
    f"Flood {FIRST_PARAGRAPH} What next Sandbags Pumps {SECOND_PARAGRAPH} Yes"
)

MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(30)
    )
    + "</ul>"
)
COOKIE_NOTICE_HTML = (
    "<p>We use cookies to improve this site, and you agree to that.</p>"
)
COMMENT_HTML = "<p>I was there, and I must say that it was not so bad at all. Really, it was not.</p>"
COMMENT_SECTION_HTML = (
    "<h2>Your say</h2>"
    + f"<div class='qp'><span>Ann, 3 May</span>{COMMENT_HTML * 5}</div>" * 2
)
SIDEBAR_HTML = f"<h3>About us</h3>{COOKIE_NOTICE_HTML}{MENU_HTML}"
TEASER_HTML = (
    f"<article><h2><a href='/next'>Drought</a></h2>{COMMENT_HTML * 9}</article>"
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1>{MENU_HTML}</header><main><article><header><h1>Flood</h1></header><div>{STORY_HTML}</div>"
        f"<aside>{COOKIE_NOTICE_HTML}</aside><section id='comments'>{f'<article>{COMMENT_HTML * 9}</article>' * 9}</section></article>"
        f"</main><form>{COOKIE_NOTICE_HTML}<button>Send</button></form><footer>{COOKIE_NOTICE_HTML}</footer>"
    ),
    "named": (
        f"<div class='page has-sidebar'><div class='topMenu'>{MENU_HTML}</div><div class='cookie-bar'>{COOKIE_NOTICE_HTML}</div>"
        f"<div class='post'><h1>Flood</h1><div class='ad'>{COOKIE_NOTICE_HTML}</div>{STORY_HTML}</div>"
        f"<div class='comment-list'>{COMMENT_HTML * 30}</div></div>"
    ),
    "unnamed": (
        f"<div class='qa'>{MENU_HTML}</div><div class='qb'>{COOKIE_NOTICE_HTML}</div>"
        f"<div class='qc'><h1>Flood</h1><div>{STORY_HTML}</div></div>"
        f"<div class='qd'>{f'<div><b>Ann</b>{COMMENT_HTML}</div>' * 30}</div><div class='qe'>All rights reserved.</div>"
    ),
    "misnamed": (
        f"<div class='tag-ads'><article class='sponsored'><h1>Flood</h1>{STORY_HTML}</article></div>"
        f"<div id='replies'>{COMMENT_HTML * 30}</div>"
    ),
    "table": f"<table><tr><td class='l'>{MENU_HTML}<td class='r'><h1>Flood</h1>{STORY_HTML}<tr><td>All rights reserved.</table>",
    "one form": f"<form><div>{MENU_HTML}</div><div class='c'><h1>Flood</h1>{STORY_HTML}</div></form>",
    "numbered classes": f"<div class='c1'><h2>Flood</h2>{STORY_HTML}</div><div class='c2'>{SIDEBAR_HTML}</div>",
    "no classes": f"<div>{MENU_HTML}</div><div><div><h1>Flood</h1>{STORY_HTML}</div><div>{SIDEBAR_HTML}</div></div><div>{COOKIE_NOTICE_HTML}</div>",
    "bare cells": f"<table><tr><td>{MENU_HTML}<td><h1>Flood</h1>{STORY_HTML}<td>{SIDEBAR_HTML}</table>",
    "sections with ids": (
        f"<div><h1>Flood</h1><section id='rise'>{STORY_HTML.removesuffix('<p>Yes</p>')}</section>"
        f"<section id='fall'><p>Yes</p></section></div><div>{SIDEBAR_HTML}</div>"
    ),
    "posts in the article": f"<article><h1>Flood</h1>{STORY_HTML}<section>{COMMENT_SECTION_HTML}</section></article>",
    "posts beside it": f"<div class='qa'><h1>Flood</h1>{STORY_HTML}</div><div class='qb'>{COMMENT_SECTION_HTML}</div>",
    "links in the article": f"<article><h1>Flood</h1>{STORY_HTML}<div><h3>Read on</h3>{MENU_HTML}</div></article>",
    "other articles": f"<main><article><h1>Flood</h1>{STORY_HTML}<article>{COMMENT_HTML}</article></article>{TEASER_HTML * 2}</main>",
    "headline in a header": f"<div><div class='entry-header'><h1>Flood</h1></div><div class='qa'>{STORY_HTML}</div></div>",
    "headline apart": f"<div class='qa'><h1>Flood</h1></div><div class='qb'>{STORY_HTML}</div>",
    "two headings": f"<article><h1>Flood</h1>{STORY_HTML}</article>".replace(
        "<h2>What next</h2>", "<div><h2>What</h2><h3>next</h3></div>"
    ),
    "site name above": f"<header><h1>Site</h1></header><div><p>Flood</p>{STORY_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>Title</title><style>p {}</style><script>var end = '</p>';</script>"
    assert (
        extract_article_text(f"{head}<body class='menu-open'>{LAYOUTS[layout]}")
        == EXPECTED_TEXT
    )


def test_interview_turns_are_not_treated_as_comments():
    interview_html = f"<div><b>Ann</b><p>{FIRST_PARAGRAPH}</p></div><div><b>Ben</b><p>{SECOND_PARAGRAPH}</p></div>"
    assert (
        extract_article_text(f"<article><h1>Flood</h1>{interview_html}</article>")
        == f"Flood Ann {FIRST_PARAGRAPH} Ben {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;lt; b&#233;\n\t c<!-- <p>no -->d</p>", "a &lt; bé cd"),
        ("<p><b>un<i>closed<br>line<p>next</div></b> one", "unclosed line next one"),
        (
            "<p>See <a href='x'>this</a>, too<button><div>Press</div></button>.</p>",
            "See this, too.",
        ),
        ("<div>before<p>inside</p>after<p hidden>no</p></div>", "before inside after"),
        ("<p>text<![odd[ section ]]> stays", "text stays"),
        (f"<nav>{MENU_HTML}</nav>{MENU_HTML}<footer>{COOKIE_NOTICE_HTML}</footer>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=[
        "references",
        "unclosed",
        "inline",
        "mixed",
        "marked section",
        "no article",
        "deep",
    ],
)
def test_parses_markup_like_a_browser(html, text):
    assert extract_article_text(html) == text


def test_job_extracts_article_element_text(spark, sample_dir):
    strip_tags_expr = "regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>'), '(<[^>]*>|[ \n])+', ' ')"
    plain_text_expr = f"""replace(replace(trim({strip_tags_expr}), '&quot;', '"'), '&amp;', '&') AS plain"""
    expected_df = read_table(spark, sample_dir, "pages").selectExpr(
        "page_id", plain_text_expr
    )
    rows = extract_page_texts(spark, sample_dir).join(expected_df, "page_id").collect()
    assert len(rows) == expected_df.count()
    assert all((row.text, row.n_chars) == (row.plain, len(row.plain)) for row in rows)

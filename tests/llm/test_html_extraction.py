"""Tests for main-content extraction from synthetic pages, with and without host-level voting."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, read_rows, with_conflicting_columns
from tests.support import rows
from tillroll.llm.html_extraction import extract_articles, run_html_extraction
from tillroll.llm.page_outline import PageOutline

ARTICLE_HTML = (
    "<p>First paragraph of the story, long enough.</p><p>Second <a href=x>one</a>.</p>"
)
ARTICLE_TEXT = "First paragraph of the story, long enough. Second one."
TAGS = "<p> </p> <div> </div> <a> </a> <li> <tr> <td> </b> <b> < x".split()
LINKS = "<a href=/a>Home</a> <a href=/b>News</a>"
COMMENT_HTML = (
    "<p>An opinion that is a good deal longer than the story that it is about.</p>"
)
COMMENTS_WITH_BYLINE = (
    f"<div class=c><span class=user>someone</span>{COMMENT_HTML}</div>" * 6
)
COMMENTS_WITHOUT_BYLINE = f"<div class=c><b>someone</b>{COMMENT_HTML}</div>" * 6


def alone(html):
    outline = PageOutline(html)
    scores = outline.scores()
    return outline.text(max(scores, key=scores.get)) if scores else ""


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("a &amp;lt; b&#233;&#x21;&nbsp;\n c < d", "a &lt; bé! c < d"),
        (
            "<P>un<B>broken<BR>line<p>next<ul><li>one<li>two</ul>end",
            "unbroken line next one two end",
        ),
        (
            "<p title='a > b'>x<!-- <p>y -->z<script>'</p>'</script><img alt=no><p class=",
            "xz",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><p>A caption for them.",
            "a b c A caption for them.",
        ),
        (
            f"<header>Site</header><main>{ARTICLE_HTML}</main><aside>More</aside><footer>Legal",
            ARTICLE_TEXT,
        ),
        (
            f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><p>Small</p><p>print</p></div>",
            ARTICLE_TEXT,
        ),
        (f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>Offer</table>", ARTICLE_TEXT),
        (
            f"<div class=post><h1>Head</h1><div class=text>{ARTICLE_HTML}</div></div><p>Imprint",
            f"Head {ARTICLE_TEXT}",
        ),
        (
            f"<article><header><h1>Head</h1>By someone</header>{ARTICLE_HTML}</article>",
            f"Head {ARTICLE_TEXT}",
        ),
        (
            f"<form><div class=sidebar-left><h1>Head</h1>{ARTICLE_HTML}</div></form>",
            f"Head {ARTICLE_TEXT}",
        ),
        (
            f"<article><section>{ARTICLE_HTML}</section><section>Short.</section></article>",
            f"{ARTICLE_TEXT} Short.",
        ),
        (
            f"<article>{ARTICLE_HTML}<div class='adSlot'>Buy</div><form>Name</form><p hidden>No</p>",
            ARTICLE_TEXT,
        ),
        (
            f"<article>{ARTICLE_HTML}<div id=comments>{ARTICLE_HTML * 30}</div></article>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class=story>{ARTICLE_HTML}</div><div class=comments>{ARTICLE_HTML * 30}</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class=cookie-notice>We use cookies</div><div class='x has-sidebar'>{ARTICLE_HTML}</div>",
            ARTICLE_TEXT,
        ),
        (f"<nav>{LINKS}</nav><div class=ad>Buy<br>now</div><article></article>", ""),
        pytest.param(
            "<div class=a>" * 20_000 + "deep" + "</span>" * 20_000, "deep", id="deep"
        ),
        pytest.param("<p>word " * 50_000, " ".join(["word"] * 50_000), id="long"),
    ],
)
def test_extracts_main_text_from_single_page(html, expected):
    assert alone(html) == expected


@pytest.mark.parametrize(
    "furniture",
    [
        f"<section class=discussion>{COMMENT_HTML}</section>",
        f"<div id=x7>{COMMENTS_WITH_BYLINE}</div>",
        f"<section><h2>12 Comments</h2>{COMMENT_HTML}</section>",
        f"<div><h3>Kommentare (3)</h3>{COMMENT_HTML}</div>",
        f"<section id=related-articles><h2>Related articles</h2>{COMMENT_HTML}</section>",
        f"<div itemprop=comment>{COMMENT_HTML}</div>",
        f"<section aria-label=Comments>{COMMENT_HTML}</section>",
        f"<section><article>{COMMENT_HTML}</article><article>{COMMENT_HTML}</article></section>",
        "<div class=cookiebar>a</div><div class=commentbox>b</div><div id=leftsidebar>c</div>",
        "<div data-ad-slot=4>Buy</div><div class='alert alert-info'>Closed today</div>",
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    assert (
        alone(f"<article><h1>Head</h1>{ARTICLE_HTML}{furniture}</article>")
        == f"Head {ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        (
            "<pre><code>x = 1 <span class='token comment'># one</span></code></pre>",
            "x = 1 # one",
        ),
        (
            "<table><thead><tr class=header><th>Year</thead><tr><td>2020</table>",
            "Year 2020",
        ),
        (
            "<h2 id=side-effects>Risks</h2><h3 class=section-header>More</h3>",
            "Risks More",
        ),
        (
            "<section id=social-life><h2>Social life</h2><p>Busy.</section>",
            "Social life Busy.",
        ),
        (
            "<section id=discussion><h2>Discussion</h2><p>Unclear.</section>",
            "Discussion Unclear.",
        ),
        ("<div class=commentary data-address=4>Our view.</div>", "Our view."),
        ("<div class=step><b>Step</b><p>Stir.</div>" * 2, "Step Stir. Step Stir."),
        ("<article><h2>Part</h2><p>More.</article>" * 2, "Part More. Part More."),
    ],
)
def test_keeps_content_that_resembles_boilerplate(part, expected):
    assert (
        alone(f"<article><h1>Head</h1>{ARTICLE_HTML}{part}</article>")
        == f"Head {ARTICLE_TEXT} {expected}"
    )


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_long_unlabelled_comment_thread_does_not_outscore_article(heading):
    article = f"<div class=b><{heading}>Head</{heading}>{ARTICLE_HTML}</div>"
    assert (
        alone(
            f"<div class=a>{article}<div class=d>{COMMENTS_WITHOUT_BYLINE}</div></div>"
        )
        == f"Head {ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=a><div class=b><h3>Advertisement</h3>Buy</div><div class=c>{ARTICLE_HTML}</div>",
        f"<div class=a><aside><h3>Related posts</h3>More</aside>{ARTICLE_HTML}</div>",
        f"<div data-ad-zone=news><main>{ARTICLE_HTML}</main></div>",
        f"<article data-ad-targeting=sport>{ARTICLE_HTML}</article>",
    ],
)
def test_content_wrapper_is_not_misclassified_as_ad(page):
    assert alone(page) == ARTICLE_TEXT


def test_repeated_steps_below_headline_score_as_article_content():
    steps = f"<div class=step><b>Step</b>{ARTICLE_HTML}</div>" * 6
    page = f"<div class=a><h1>Head</h1>{steps}</div><div class=b>{COMMENT_HTML}</div>"
    assert alone(page) == " ".join(["Head", *[f"Step {ARTICLE_TEXT}"] * 6])


def test_grid_rows_with_bylines_are_not_misclassified_as_comments():
    byline_row = f"<div class=row><span class=author>By us</span>{ARTICLE_HTML}</div>"
    page = f"<main><div class=row><h1>Head</h1></div>{byline_row * 2}</main>"
    assert alone(page) == f"Head By us {ARTICLE_TEXT} By us {ARTICLE_TEXT}"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TAGS)))
def test_parser_handles_arbitrary_tag_order(fragments):
    assert set(alone("".join(fragments))) <= set("x< ")


def test_extracts_articles_from_sample_pages(spark, sample_corpus):
    def extract_expected_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (*page[:2], extract_expected_text(page[2]))
        for page in read_rows(sample_corpus, "pages")
    ]
    articles_df = run_html_extraction(spark, sample_corpus).drop("path", "agreed")
    assert rows(articles_df) == [(*page, len(page[2])) for page in expected]


def test_host_vote_overrides_misleading_page_scores(spark, as_if_large):
    def make_page(page_id, num_replies):
        replies = "<p>Me too" * num_replies
        return f"<div class='piece-{page_id}'>{ARTICLE_HTML}</div><div class=talk>{replies}</div>"

    pages = [(n, f"https://www.One.example/{n}", make_page(n, 1)) for n in range(6)]
    pages += [
        (n, f"http://one.example:80/{n}", f"<main>{ARTICLE_HTML}</main>")
        for n in range(6, 9)
    ]
    pages += [
        (9, "//one.example", make_page(9, 50)),
        (10, "http://two.example", make_page(10, 50)),
    ]
    pages += [
        (11, None, ARTICLE_HTML),
        (11, None, ARTICLE_HTML),
        (None, "http://one.example", None),
    ]
    articles_df = extract_articles(
        with_conflicting_columns(create_df(spark, pages, "pages"))
    )
    expected = [(n, ARTICLE_TEXT, True) for n in range(10)] + [
        (10, " ".join(["Me too"] * 50), False)
    ]
    expected += [
        (11, ARTICLE_TEXT, False),
        (11, ARTICLE_TEXT, False),
        (None, "", False),
    ]
    assert rows(articles_df.select("page_id", "text", "agreed")) == expected


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert run_html_extraction(spark, empty_corpus).count() == 0

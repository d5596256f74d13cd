"""Tests for main-text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.html_text import extract_main_text, extract_page_text
from tests.llm.support import make_sentence
from tests.support import collect_sorted_rows

FIRST, SECOND, OTHER = (f"It is the {make_sentence(seed, 50)}" for seed in range(3))
LINKS = '<div><a href="/a">Home</a> | <a href="/b">About us</a></div>'
KEYWORDS = " ".join(f"keyword{n}" for n in range(30))
FUZZ_FRAGMENTS = (
    "< > </ <p> </p> <li> <![ <!-- <svg> <article> <form> <h1> <a/> & &# x".split()
)


def test_removes_boilerplate_around_article():
    html = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style>
        <script>var t = "</p>";</script></head><body class="has-sidebar">
        <header><h1>The site</h1></header><nav>{LINKS}</nav><div id="cookie-notice">{OTHER}</div>
        <main><article class="post tag-social"><header><h1>A &amp; B</h1></header><p><b>{FIRST}<br>
        <p>Short.</p><div class="ad">{OTHER}</div><!-- {OTHER} --><p hidden>{OTHER}</p>
        <p>{SECOND} <span class="share">Share</span></p><form><p>{OTHER}</p></form>
        <section class="comments"><article><p>{OTHER}</p></article></section></article>
        <div>{OTHER}</div></main><aside>{OTHER}</aside><footer>{OTHER}</footer>"""
    assert extract_page_text(html) == f"A & B {FIRST} Short. {SECOND}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"{LINKS}<p>{FIRST}<p>Yes.<p>{SECOND}<p>Top{LINKS}", f"{FIRST} Yes. {SECOND}"),
        (f"{LINKS}<h2>Title</h2><p>{FIRST}</p>", f"Title {FIRST}"),
        (f"<p>{FIRST}</p>{LINKS}<h2>More</h2>{LINKS}<p>{KEYWORDS}</p>", FIRST),
        (
            f"<p>{FIRST}<p>{SECOND[:90]}x{LINKS}<p>{OTHER[:90]}",
            f"{FIRST} {SECOND[:90]}x",
        ),
        (f'<p><a href="/">{FIRST}</a></p>', ""),
        (f'<p>{FIRST} <a href="/">a link</a></p>', f"{FIRST} a link"),
        (f"<article><p>{KEYWORDS}</p><p>Hi</p></article>", f"{KEYWORDS} Hi"),
        (
            '<article><div class="ad">Buy</div><p>Hi</p><div class="ad">Buy</div></article>',
            "Hi",
        ),
        (f"<article><p>{FIRST}</p>{LINKS}<p>See also</p>{LINKS}</article>", FIRST),
        (f"<p>{FIRST}</p>{LINKS}<article>A teaser</article>{LINKS}", FIRST),
        (f'<p class="ad">Buy<p>{FIRST}', FIRST),
        ("<article>un<i>cut</i>\n\t&nbsp;x<br>y</article>", "uncut x y"),
        ("<article>&lt;b&gt;&#233;&amp;amp;</article>", "<b>é&amp;"),
    ],
)
def test_classifies_blocks_by_content_then_context(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize(
    "wrapper",
    [
        '<form id="page">{}</form>',
        '<div class="content-sidebar-wrap">{}</div>',
        '<article class="post comments-open">{}</article>',
        '<form><header><h1>The site</h1></header><div class="hasSidebar">{}</div></form>',
        '<div id="post-5ad3f" class="kXAdQz">{}</div>',
    ],
)
def test_keeps_article_and_removes_boilerplate_inside_wrapper(wrapper):
    sidebar = f'<div class="sidebar"><h1>About me</h1><p>{OTHER}</p></div>'
    comments = f'<section id="comments"><article><p>{OTHER}</p></article></section>'
    content = f"<nav>{LINKS}</nav>{sidebar}<h1>Title</h1><p>{FIRST}</p>{comments}"
    assert extract_page_text(wrapper.format(content)) == f"Title {FIRST}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<form><article><p>{FIRST}</p></article><p>{OTHER}</p></form>", FIRST),
        (
            f'<div class="cookieBanner">{OTHER}</div><p>{FIRST}<p id="AD2">{OTHER}',
            FIRST,
        ),
        (
            f"<article><h1>A</h1><p>{FIRST}</article><article><h3>B</h3>{OTHER}",
            f"A {FIRST}",
        ),
        (
            f"<article><h1>A</h1><p>{FIRST}<article><p>{OTHER}</article></article>",
            f"A {FIRST}",
        ),
        (f"<article><h1>A</h1><article><p>{FIRST}</article></article>", f"A {FIRST}"),
        (f'<div class="cookie-notice"><h1>Privacy</h1><p>{OTHER}</p></div>', ""),
        (f'<div class="comments"><article><p>{OTHER}</p></article></div>', ""),
        (f"<form><p>{OTHER}</p></form>", ""),
    ],
)
def test_excludes_notices_teasers_and_comments(html, text):
    assert extract_page_text(html) == text


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "  " not in extract_page_text("".join(fragments))


def test_handles_edge_case_rows(spark):
    deeply_nested_html = "<div>" * 20_000 + f"<p>{FIRST}" * 2_000
    rows = [
        (1, None),
        (2, ""),
        (3, deeply_nested_html),
        (4, FIRST),
        (4, FIRST),
        (None, FIRST),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "0 AS text"
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == [
        (1, ""),
        (2, ""),
        (3, " ".join([FIRST] * 2_000)),
        *rows[3:],
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []

"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from slotcast.llm import queries
from slotcast.llm.html_extraction import (
    cluster_threshold,
    gaussian_smooth,
    main_text,
    with_main_text,
)
from tests.llm.corpus import generate_text
from tests.rows import values

ONE, TWO, THREE, CHATTER = (generate_text(seed, 60) for seed in range(4))
LINKS = "<ul>" + '<li><a href="/">Section name</a></li>' * 8 + "</ul>"
BODY = f"<h1>Title</h1><p>{ONE}</p><h2>More</h2><p>Yes.</p><p>{TWO}</p>"
ARTICLE = f"Title\n\n{ONE}\n\nMore\n\nYes.\n\n{TWO}"

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article></main>
        <aside><p>{CHATTER}</p></aside><footer><p>{CHATTER}</p></footer>""",
    "classes": f"""<div class="cookieBanner">{CHATTER}</div><div class="page has-sidebar"><div class="text">{BODY}</div>
        <div id="sidebar"><p>Popular today</p></div></div>""",
    "no hints": f"""<div>{LINKS}</div><div>Buy now and save</div><div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div>
        <div><div><b>Ann</b><p>Nice one, thanks.</p></div><div><b>Bo</b><p>I doubt it.</p></div></div>
        <div>© 2020</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved</table>",
    "long comments": f"""<article>{BODY}
        <section id="comments"><article><p>{CHATTER * 9}</p></article></section></article>""",
    "unnamed long comments": f"""<div>{BODY}</div>
        <div><div><p>{CHATTER * 3}</p></div><div><p>{CHATTER * 3}</p></div></div>""",
    "site name as headline": f"""<body><div><h1>Site</h1></div><div>{LINKS}</div><div>Sign up</div><div>Today</div>
        <div>Sunny</div><div>{BODY.replace("h1", "h2")}</div><div>All rights reserved</div></body>""",
    "wrapped paragraphs": f"""{LINKS}<div><h1>Title</h1><div><p>{ONE}</p></div><h2>More</h2><div><p>Yes.</p></div>
        <div><p>{TWO}</p></div></div><div>All rights reserved</div>""",
    "page in a form": f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
    "page in a form, no headline": f"<form><div>{LINKS}</div><div>{BODY.replace('h1', 'h2')}</div></form>",
    "describing classes": f"""<div class="layout has-sidebar"><article class="post tag-social comments-open">
        {BODY.replace("h1", "h2")}</article></div><div id="comments"><p>{CHATTER * 9}</p></div>""",
    "anchored heading": f"""<article>{BODY.replace("<h2>", '<h2 id="side-effects">')}
        <h2 id="comments">Comments</h2></article>""",
    "comments as articles": f"""<article>{BODY}
        <section><article><p>{CHATTER * 3}</p></article><article><p>{CHATTER}</p></article></section></article>""",
    "article in an article": f"<p>Welcome</p><article><header><p>News</p></header><article>{BODY}</article></article>",
    "interrupted": f"""<h1>Title</h1><div class="part"><p>{ONE}</p><h2>More</h2></div><div class="ad">{CHATTER}</div>
        <div class="part"><p>Yes.</p><p>{TWO}</p></div>""",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By someone</p></header><p>{ONE}</p>
        <script>a="</p>"</script>
        <form><label>Your email</label><input></form><h2>More</h2><p hidden>No.</p><p>Yes.<button>Like</button></p>
        <p><a href="/next">Read the next story</a></p><style>p {{}}</style><!-- note --><p>{TWO}</p></article>""",
    "unclosed": f"""<title>Tab</title><nav>{LINKS}</nav>
        <article><h1>Title</h1><p><b>{ONE}<br><h2>More</h2><p>Yes.<p>{TWO}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{}</div><div>{}</div>",
        '<div class="lead">{}</div><div class="body">{}</div>',
        f'<section>{{}}</section><div class="ad"><p>{CHATTER}</p></div><div>{{}}</div>',
        '<div class="lead">{}</div><div class="body"><div class="inner">{}</div></div>',
    ],
    ids=["no classes", "unlike classes", "unlike tags around an advert", "wrapped"],
)
def test_extracts_article_split_across_dissimilar_siblings(layout):
    parts = layout.format(
        f"<p>{ONE}</p><p>{TWO}</p>", f"<p>{THREE}</p><p>Yes.</p><p>{ONE}</p>"
    )
    page = (
        f"<div>{LINKS}</div><h1>Title</h1>{parts}<div><p>All rights reserved</p></div>"
    )
    assert main_text(page) == "\n\n".join(["Title", ONE, TWO, THREE, "Yes.", ONE])


def test_tag_ratios_alone_distinguish_prose_from_longer_listing():
    listing = (
        "<div>"
        + "<p><b><i>Item</i></b> <span>for</span> <em>sale</em></p>" * 80
        + "</div>"
    )
    assert (
        main_text(f"{listing}<div><p>{ONE}</p><p>{TWO}</p></div>") == f"{ONE}\n\n{TWO}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;\n\tb&#33; &lt;i&gt; <a href='/'>c</a><i>d</i><br>e </p>",
            "a & b! <i> cd e",
        ),
        ("<div>one<br> <br>two</div>", "one\n\ntwo"),
        ("just text", "just text"),
        (f"<nav>{LINKS}</nav><footer>{CHATTER}</footer>", ""),
        (
            f"<form><p>{CHATTER}</p><p><a href='/'>Forgot your password?</a></p></form>",
            "",
        ),
        ("</p></div><p>a &#" + "9" * 5_000 + ";", "a \ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "breaks",
        "no markup",
        "no article",
        "only a form",
        "broken",
        "deep",
    ],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert main_text(page) == text


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    smoothed = gaussian_smooth(np.array([0.0, 0, 0, 1, 0, 0, 0]), sigma=1)
    assert (smoothed.sum(), smoothed[2] / smoothed[3]) == pytest.approx(
        (1, np.exp(-0.5))
    )
    assert cluster_threshold(np.array([0.2, 5.0, 0.4, 4.0, 6.0])) == 4
    assert cluster_threshold(np.array([5.0, 4.0, 6.0])) == 4


def test_with_main_text_handles_edge_case_rows(spark):
    long_html = f"<p>{THREE}</p>" * 8_000
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (2, "<p>a", None),
        (2, "<p>a", None),
        (3, long_html, "old"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    expected = [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join([THREE] * 8_000)),
    ]
    assert values(with_main_text(pages), "page_id", "text") == expected
    assert with_main_text(pages.limit(0)).collect() == []


def test_query_returns_text_blocks_of_each_article_element(spark, medium_dir):
    expected = []
    for page_id, url, page in values(queries.read(spark, medium_dir, "pages")):
        parts = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert values(queries.page_texts(spark, medium_dir)) == expected

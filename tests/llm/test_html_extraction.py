"""Tests for article extraction and boilerplate removal. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayline.llm import queries
from quayline.llm.html_extraction import (
    gaussian_smooth,
    extract_article_text,
    two_means_threshold,
)
from quayline.llm.tables import read_corpus_table
from tests.llm.corpus import generate_text

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
LINKS = "<ul>" + '<li><a href="/x">Section</a></li>' * 8 + "</ul>"
PARAGRAPHS = BODY.removeprefix("<h1>Title</h1>")
COMMENTS_WITH_REPLY_LINKS = (
    f'<div><a href="/u">Jo</a> wrote:<p>{OTHER}</p><a href="#">Answer</a></div>' * 3
)
COMMENTS_WITH_TIMESTAMPS = f"<li><b>Jo</b> <time>Monday</time><p>{OTHER}</p></li>" * 3
TAGS = "a article b br div form h1 h2 header li main nav p svg td time".split()
FRAGMENTS = [
    *(f"<{end}{tag}>" for tag in TAGS for end in ("", "/")),
    "<a href>",
    *[" {} "] * 12,
]


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{LINKS}</nav><main>{BODY}</main><footer>{OTHER}</footer>",
        f'<div id="cookieNotice">{OTHER}</div><div class="post has-sidebar">{BODY}</div>',
        f'<article>{BODY}<div class="comments"><article>{OTHER * 9}</article></div></article>',
        f"<body><div>{LINKS}</div><div>{BODY}</div><div>All rights reserved.</div></body>",
        f"<table><tr><td>{LINKS}<td>{BODY}<td><b>Buy</b> <i>now</i></table>",
        f"<body><div>Welcome</div>{LINKS}{BODY}{LINKS}<div>Imprint</div></body>",
        f"<article>{BODY}<aside>{OTHER}</aside><form><p>{OTHER}</p></form>{LINKS}</article>",
        f'<article><p hidden>x</p><script>a="</p>"</script><!-- y --><![odd]>{BODY}',
        "<article><header><h1>Title</h1><p>By someone</p></header>" + PARAGRAPHS,
        "<div>" * 5000 + BODY,
    ],
    ids=range(10),
)
def test_extracts_article_across_layouts(page):
    assert extract_article_text(page) == ARTICLE


MISLEADING_LAYOUTS = {
    "page in a form": f"<form>{LINKS}<div>{BODY}</div><div>Imprint</div></form>",
    "wrapper named after the sidebar": (
        f'<div class="content-sidebar-wrap"><div>{BODY}</div><div id="sidebar">{OTHER}</div></div>'
    ),
    "article named after its options": f'<article class="comments-open">{BODY}</article>',
    "menu left open": f"<nav>{LINKS}<article>{BODY}</article>",
    "title in a header of its own": (
        f'<div><div class="entry-header"><h1>Title</h1>By Jo</div><div>{PARAGRAPHS}</div></div>'
    ),
    "hidden paragraph left open": f"<div><h1>Title</h1><p hidden>x{PARAGRAPHS}</div>",
    "very long class": f'<div class="{"a" * 200_000}">{BODY}</div>',
}
UNLABELLED_BOILERPLATE = {
    "comments with answer links": f"<div>{BODY}</div><div>{COMMENTS_WITH_REPLY_LINKS}</div>",
    "comments with times": f"<article>{BODY}<ol>{COMMENTS_WITH_TIMESTAMPS}</ol></article>",
    "comments under a heading": f"<main>{BODY}<h2>2 Kommentare</h2><p>{OTHER}<p>{OTHER}</main>",
    "comments as inner articles": f"<article>{BODY}<article><p>{OTHER}</p></article></article>",
    "teaser": f'<div>{BODY}</div><article><h3><a href="/x">Next</a></h3><p>{OTHER}</p></article>',
    "adverts": f'<main>{BODY}<p aria-label="Advertisement">{OTHER}<p id="ad2">{OTHER}</main>',
}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_article_from_misleading_layout(layout):
    assert extract_article_text(MISLEADING_LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("layout", UNLABELLED_BOILERPLATE)
def test_removes_boilerplate_without_class_hints(layout):
    assert extract_article_text(UNLABELLED_BOILERPLATE[layout]) == ARTICLE


@pytest.mark.parametrize(
    "part, lines",
    [
        (f"<h2>Comments</h2><p>{OTHER}<h2>Loops</h2>", ["Comments", OTHER, "Loops"]),
        (f"<div><b>Why?</b><p>{OTHER}</p></div>" * 2, ["Why?", OTHER] * 2),
        (f"<div><time>1990</time><p>{OTHER}</p></div>" * 2, ["1990", OTHER] * 2),
    ],
    ids=["section on comments", "questions and answers", "timeline"],
)
def test_keeps_article_sections_that_resemble_comments(part, lines):
    assert extract_article_text(f"<article>{BODY}{part}</article>") == "\n".join(
        [ARTICLE, *lines]
    )


def test_extracts_forum_posts_as_main_content():
    assert (
        extract_article_text(
            f"<h1>Title</h1><ol>{COMMENTS_WITH_TIMESTAMPS}</ol>"
        ).count(OTHER)
        == 3
    )


@pytest.mark.parametrize(
    "furniture",
    [
        f'<div class="page-header"><h1>Site</h1><p>{OTHER}</p></div>',
        f"<form><h1>Sign in</h1><p>{OTHER}</p></form>",
        f'<div class="post-comments"><h2>Readers</h2><p>{OTHER}</p></div>',
    ],
    ids=["top bar", "form", "comments"],
)
def test_prefers_short_article_over_long_boilerplate(furniture):
    assert (
        extract_article_text(f"{furniture}<div><p>Closed today.</p></div>")
        == "Closed today."
    )
    assert extract_article_text(furniture) == ""


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a&amp;b &lt;i&gt;\n &#233;&nbsp;<b>c</b>d <a href=x>e</a> </p>",
            "a&b <i> é cd e",
        ),
        ("<article><p><b>one<br><p>two</article>", "one\ntwo"),
        (
            '<p>one <span class="ad">buy</span>two<script>x</script> three</p>',
            "one two three",
        ),
        ("no markup at all", "no markup at all"),
        (f"<title>Title</title><nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
        ("</p></div>", ""),
    ],
    ids=range(6),
)
def test_decodes_and_normalises_text(page, text):
    assert extract_article_text(page) == text


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_malformed_html_never_reorders_or_duplicates_words(fragments):
    page = "".join(fragment.format(number) for number, fragment in enumerate(fragments))
    numbers = [int(word) for word in extract_article_text(page).split()]
    assert numbers == sorted(set(numbers))


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    assert gaussian_smooth(np.eye(9)[4], 1.0).sum() == pytest.approx(1)
    assert two_means_threshold(np.array([0.5, 9, 1, 7, 8])) == 7


def test_sample_pages_match_reference_extraction(spark, sample_dir):
    def extract_reference(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_reference(p.html), len(extract_reference(p.html)))
        for p in pages
    ]
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)

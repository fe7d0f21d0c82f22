"""Tests for main text extraction, using synthetic pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import runs
from quayside.llm.main_text import (
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.compare import row_multiset, collect_row_counts
from tests.llm.samples import (
    read_exported_rows,
    make_df,
    prose,
    with_conflicting_columns,
)
from tests.llm.sites import NAMING_SCHEMES, PARAGRAPH_TEMPLATES, SyntheticPage

FIRST = prose(1, 60)
SECOND = prose(2, 40)
OTHER = prose(3, 150)
BODY = f"<h1>The title</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"The title {FIRST} Part two {SECOND} End."
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
    )
    + "</ul>"
)
POST = f'<li><a href="/reader">Reader</a> wrote<p>{OTHER}</p></li>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}</article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main><aside>{OTHER}</aside>""",
    "class names": f"""<div class="cookieNotice">{OTHER}</div><div class="page has-sidebar"><div class="post">{BODY}
        </div><div class="sidebar"><p>{OTHER}</p></div></div><div id="site-footer">{SECOND}</div>""",
    "no labels": f"""<div>{MENU}</div><div>Buy it now</div><div>{BODY}</div><div>{MENU}</div>
        <div><div><b>Reader</b><p>{prose(4, 30)}</p></div></div><div>All rights reserved</div>""",
    "layout table": f"<table><tr><td>{MENU}<td>{BODY}<td>Buy it now<tr><td>All rights reserved</table>",
    "one big form": f"<form><div>{MENU}</div><div>{BODY}</div><button>Send</button></form>",
    "furniture inside": f"""<article><header><h1>The title</h1><p>By someone</p></header><p>{FIRST}</p>
        <div class="ad">{OTHER}</div><h2>Part two</h2><p>{SECOND}<span class="share">Share</span></p>{MENU}<p>End.</p>
        <form><label>Your name</label><textarea>Write here</textarea></form><p hidden>Unseen</p></article>""",
    "split article": f"""{MENU}<h1>The title</h1><div class="part"><p>{FIRST}</p></div><div>Buy it now</div>
        <div class="part"><h2>Part two</h2><p>{SECOND}</p></div><div class="part"><p>End.</p></div>""",
    "heading between parts": f"""<div class="a"><h1>The title</h1><p>{FIRST}</p></div><h2>Part two</h2>
        <div class="a"><p>{SECOND}</p><p>End.</p></div><p>All rights reserved</p>""",
    "divs as paragraphs": f"""<div>{MENU}</div><div><h1>The title</h1><div>{FIRST}</div><div>Part two</div>
        <div>{SECOND}</div><p>End.</p></div><div>All rights reserved</div>""",
    "unlabelled boxes inside": f"""<div><div class="x1">Buy it now</div>{BODY}<div class="x2"><h3>Readers say</h3>
        <p>{prose(4, 50)}</p></div><div>All rights reserved</div></div><div><p>{FIRST}</p><p>{SECOND}</p></div>""",
    "paragraphs in boxes": f"""<div><h1>The title</h1><div class="t"><p>{FIRST}</p></div><h2>Part two</h2>
        <div class="t"><p>{SECOND}</p></div><div class="t">End.</div></div><div class="c"><p>{OTHER}</p></div>""",
    "unlabelled advert and posts": f"""<article><h1>The title</h1><p>{FIRST}</p><div>Buy <a href="/">now</a></div>
        <h2>Part two</h2><p>{SECOND}</p><p>End.</p><h3>Readers say</h3><ol>{POST * 3}</ol></article>""",
    "no end tags": f"<div>{MENU.replace('</li>', '')}</div><div>{BODY.replace('</p>', '')}",
    "broken off": f'<title>Tab</title><script>"</p>"</script><![if odd]><![bogus]><div>{BODY}<a href="/unfinis',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize("naming", NAMING_SCHEMES)
def test_high_precision_and_recall_on_synthetic_pages(naming):
    scores = []
    for seed, paragraph in product(range(5000, 5020), PARAGRAPH_TEMPLATES):
        page = SyntheticPage(seed, naming, paragraph)
        actual, expected = (
            Counter(pairwise(text.split()))
            for text in (extract_page_text(page.html), page.text)
        )
        scores.append(
            [
                (actual & expected).total() / bigrams.total()
                for bigrams in (actual, expected)
            ]
        )
    precision, recall = np.mean(scores, axis=0)
    assert precision > 0.97 and recall > 0.99


@pytest.mark.parametrize("paragraph", PARAGRAPH_TEMPLATES[:4])
@pytest.mark.parametrize("names", [("", "", ""), ("lead", "body", "rest")])
@pytest.mark.parametrize(
    "gap",
    ["", f'<div class="ad">{OTHER}</div>', '<div><a href="/">Buy now</a></div>'],
    ids=len,
)
def test_extracts_full_article_split_across_different_containers(paragraph, names, gap):
    for sizes in [(2, 2, 2), (1, 9, 1), (2, 1, 9)]:
        parts = [
            [prose(10 * part + i, 60) for i in range(size)]
            for part, size in enumerate(sizes)
        ]
        bodies = ["".join(map(paragraph.format, part)) for part in parts]
        bodies[0] = "<h1>The title</h1>" + bodies[0]
        bodies[1:] = [f"<h2>More</h2>{body}" for body in bodies[1:]]
        page = gap.join(
            f'<div class="{name}">{body}</div>' for name, body in zip(names, bodies)
        )
        assert extract_page_text(MENU + page + MENU) == "The title " + " More ".join(
            map(" ".join, parts)
        )


@pytest.mark.parametrize(
    "other",
    [
        f"<h3>About</h3><p>{FIRST}</p>{MENU}",
        f"<ol>{POST * 2}</ol>",
        f"<h1>Next story</h1><p>{SECOND}</p>",
    ],
    ids=["sidebar", "posts", "next story"],
)
def test_excludes_unrelated_content_after_split_article(other):
    page = f'<div>{BODY}</div><div class="ad"></div><div><p>{SECOND}</p><p>{FIRST}</p></div><div>{other}</div>'
    assert extract_page_text(page) == f"{EXPECTED_TEXT} {SECOND} {FIRST}"


def test_guide_steps_are_not_misclassified_as_user_posts():
    step = f'<div><h3>Step</h3><p>{SECOND}</p><p>See <a href="/more">more</a></p></div>'
    assert (
        extract_page_text(f"<article>{BODY}{step * 2}</article>")
        == EXPECTED_TEXT + f" Step {SECOND} See more" * 2
    )


def test_decodes_html_entities_and_splits_words_only_at_block_and_br_tags():
    page = "<article><p>\n A&amp;B &lt;i&gt;&#x1F600;&nbsp;un<b>break</b>able<br>next\t </p><ul><li>item</ul></article>"
    assert extract_page_text(page) == "A&B <i>😀 unbreakable next item"


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = gaussian_smooth(np.array([0, 0, 0, 0, 5, 5, 0, 5, 5, 0, 0, 0, 2, 0]), 1)
    assert np.flatnonzero(
        ratios >= two_means_threshold(ratios, np.ones(14))
    ).tolist() == [4, 5, 6, 7, 8]


def test_selects_region_by_text_to_tag_ratio_not_text_length():
    tag_cloud = "".join(
        f"<li><span><i><b>{word}</b></i></span></li>" for word in OTHER.split()
    )
    assert (
        extract_page_text(f"<div><ul>{tag_cloud}</ul></div><div><p>{SECOND}</p></div>")
        == SECOND
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>", "".join(LAYOUTS.values()))
            + ["x y", "<", "<![", "&#", "<!--"]
        )
    )
)
def test_malformed_html_yields_normalised_whitespace(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_returns_one_row_per_edge_case_page(spark):
    long_text = prose(5, 50_000)
    text_by_page = {
        None: "",
        "": "",
        MENU: "",
        "plain": "plain",
        "<div>" * 20_000 + f"<p>{long_text}": long_text,
    }
    rows = [(None, None, page) for page in text_by_page] * 2
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, "pages"), "text")
    )
    assert collect_row_counts(result_df, "html", "text") == row_multiset(
        *text_by_page.items(), *text_by_page.items()
    )


def test_extracts_articles_from_exported_pages(spark, shop_dir):
    def parse_article(page: str) -> tuple[str, int]:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return text, len(text)

    expected = [
        (row["page_id"], row["url"], *parse_article(row["html"]))
        for row in read_exported_rows(shop_dir, "pages")
    ]
    assert collect_row_counts(runs.extract_pages(spark, shop_dir)) == row_multiset(
        *expected
    )

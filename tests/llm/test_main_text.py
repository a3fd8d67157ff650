"""Main text of pages written by hand, not by the generator of the training pages."""

import time

import pytest

from roadcast.llm import html_extract

# Made-up article and comment texts.
RIVER = "The river rises in the hills and runs south. It passes four old mills on its way."
MILL = "Most of the mills stopped working long ago. One of them still grinds flour on Sundays."
READER = "Great read, thank you! I grew up next to one of those mills."

PAGES = {
    "comments inside a div": (
        f"<div id='content'><h1>Mills</h1><p>{RIVER}</p><p>{MILL}</p><div id='comments'><p>{READER}</p><p>{READER}</p></div></div>",
        ["Mills", RIVER, MILL]),
    "comments inside the article": (
        f"<article><h1>Mills</h1><p>{RIVER}</p><section class='comments'><h3>Comments</h3><p>{READER}</p></section></article>",
        ["Mills", RIVER]),
    "a list of comments inside main": (
        f"<main><p>{RIVER}</p><p>{MILL}</p><ol class='comment-list'><li><p>{READER}</p></li><li>{READER}</li></ol></main>",
        [RIVER, MILL]),
    "menu and footer": (
        f"<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav><article><p>{RIVER}</p></article>"
        "<footer><p>© The Mill Post</p></footer>", [RIVER]),
    "sidebar": (
        f"<div class='sidebar'><h3>Related</h3><ul><li><a href='/a'>Old bridges</a></li></ul></div><div class='post'><p>{RIVER}</p><p>{MILL}</p></div>",
        [RIVER, MILL]),
    "cookie notice": (
        f"<div class='cookie-notice'><p>We use cookies.</p></div><main><h1>Mills</h1><p>{MILL}</p></main>", ["Mills", MILL]),
    "scripts, styles and a form": (
        f"<head><title>x</title><style>p {{}}</style></head><body><article><script>var a = 1;</script><p>{RIVER}</p></article>"
        "<form class='search'><label>Search</label><button>Go</button></form></body>", [RIVER]),
    "markup and references in a line": (
        "<article><p>Salt &amp; flour were <b>sold</b>\n  at the <a href='/m'>mill</a> for years. It was a good trade.</p></article>",
        ["Salt & flour were sold at the mill for years. It was a good trade."]),
    "an advert between paragraphs": (
        f"<article><p>{RIVER}</p><div class='advert'><p>Buy boots now</p></div><p>{MILL}</p></article>", [RIVER, MILL]),
    "headings and a quotation": (
        f"<main><h1>Mills</h1><h2>The river</h2><p>{RIVER}</p><blockquote>{MILL}</blockquote></main>",
        ["Mills", "The river", RIVER, MILL]),
    "only a menu": ("<nav><ul><li><a href='/'>Home</a></li></ul></nav>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages_written_by_hand(name):
    html, expected = PAGES[name]
    model, blocks = html_extract.default_model(), html_extract.page_blocks(html)
    labels = model.decode([html_extract.block_features(*block) for block in blocks])
    assert [block[0] for block, label in zip(blocks, labels) if label] == expected


def test_deeply_nested_pages_take_linear_time():
    began = time.monotonic()
    html = "<div class='a'>" * 40_000 + RIVER + "</div>" * 40_000
    assert [block[0] for block in html_extract.page_blocks(html)] == [RIVER]
    assert time.monotonic() - began < 20

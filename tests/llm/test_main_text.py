"""Main texts of pages: markup by hand, the chain field by brute force, and held-out pages. All pages are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from sanpulse.llm import main_text
from sanpulse.llm.page_layouts import labelled_pages

BLOG = """<!DOCTYPE html><html><head><title>A walk along the old canal</title><style>.x{}</style></head>
<body class="single has-sidebar comments-open"><header class="site-header"><a href="/">Towpath notes</a><p>Walks near water</p>
<nav id="menu"><ul><li><a href="/a">Home</a><li><a href="/b">Walks</a></ul></nav></header>
<div class="cookie-banner">We use cookies to improve your visit. <button>Accept</button></div>
<div id="page"><div class="entry-content" data-x="a > b"><h1>A walk along the old canal</h1><p>We set out at dawn, when the <b>mist</b> still lay&nbsp;on the water &amp; nobody was about.
<p>Half an hour later we met a heron.<br>It did not move.<script>if (a < b) track("</p>");</script></p><!-- <p>hidden</p> --><ul><li>Bring boots</li><li>Bring tea</li></ul></div></div>
<section id="comments"><h3>2 replies</h3><ol><li class="comment"><b>Ann</b><p>What a lovely walk, I went there last year with my sister and we saw two herons.</p></li></ol>
<form><label>Your reply</label><textarea>text</textarea><input type="submit"></form></section>
<aside class="widget"><h3>Recent posts</h3><ul><li><a href="/c">Ten bridges you should cross</a></li></ul></aside>
<footer>&copy; 2024 Towpath notes. All rights reserved.</footer></body></html>"""
BLOG_TEXT = "A walk along the old canal We set out at dawn, when the mist still lay on the water & nobody was about. Half an hour later we met a heron. It did not move. Bring boots Bring tea"
NEWS = """<html><body><div class="topbar"><a href="/">Harbour Daily</a></div><div class="ad-slot">Buy two lamps, get one free!</div>
<main><article><h1>Council votes to rebuild the pier</h1><div class="body"><p>The council voted on Monday to rebuild the pier that a storm destroyed in March.</p>
<div class="advert"><p>Lamps for every room, now at half price.</p></div><p>Work begins in June.</p></div></article></main><div class="related-posts"><h4>More on this</h4><a href="/1">Storm closes the harbour for a week</a></div>
<div class="newsletter"><form><p>Get the news every morning.</p><input></form></div><div class="site-footer">Imprint | Privacy</div>"""
NEWS_TEXT = "Council votes to rebuild the pier The council voted on Monday to rebuild the pier that a storm destroyed in March. Work begins in June."


@pytest.fixture(scope="module")
def field():
    return main_text.fit_field(labelled_pages())


@pytest.mark.parametrize(("page", "text"), [(BLOG, BLOG_TEXT), (NEWS, NEWS_TEXT)])
def test_pages_of_other_layouts(field, page, text):
    assert field.main_text(page) == text


def test_held_out_pages(field):
    wrong = total = 0
    for page in labelled_pages(150, seed=77):
        blocks, labels = field.labelled(page)
        total += len(blocks)
        wrong += sum(block.main != label for block, label in zip(blocks, labels, strict=True))
    assert wrong / total < 0.02


def test_broken_and_empty_pages(field):
    assert field.main_text(None) == field.main_text("") == field.main_text("<p>") == ""
    for cut in range(0, len(BLOG), 37):
        field.main_text(BLOG[:cut])
    deep = "<article>" + "<div>" * 20_000 + "<p>A long way down there is a sentence, and here it ends." + "</b>" * 20_000
    assert field.main_text(deep) == "A long way down there is a sentence, and here it ends."


def test_blocks_follow_implied_end_tags():
    blocks = main_text.page_blocks("<ul class=Side-Bar><li>one<li>t<i>w</i>o<ul><li>three</ul></ul><p>fo<a>ur<p>five &lt;b&gt;<table><tr><td>6<td>7</table>")
    assert [block.text for block in blocks] == ["one", "two", "three", "four", "five <b>", "6", "7"]
    assert [name for name, _ in blocks[0].around] == ["ul", ".side", ".bar", "li"]
    assert [name for name, _ in blocks[2].around] == ["ul", ".side", ".bar", "li", "ul", "li"]
    assert blocks[0].around[0][1] == main_text.FADE
    assert blocks[4].around == ()


def test_likeliest_labels_match_brute_force():
    rng = random.Random(2)
    for size in range(1, 9):
        field = main_text.ChainField({}, np.array([[rng.gauss(0, 2) for _ in range(2)] for _ in range(3)]))
        scores = [rng.gauss(0, 2) for _ in range(size)]

        def worth(labels):
            before = (0, *(label + 1 for label in labels))
            return sum(field.follow[b, label] + label * score for b, label, score in zip(before, labels, scores, strict=False))

        assert tuple(field.labels(scores)) == max(itertools.product((0, 1), repeat=size), key=worth)
        inside = np.ones((1, size), bool)
        chance, pairs = main_text._expected(np.array([scores]), inside, field.follow)
        odds = {labels: np.exp(worth(labels)) for labels in itertools.product((0, 1), repeat=size)}
        share = [sum(o for labels, o in odds.items() if labels[t]) / sum(odds.values()) for t in range(size)]
        assert np.allclose(chance[0], share)
        assert np.isclose(pairs.sum(), size)


def test_rows_stay_whole(spark, field):
    rows = [(1, BLOG, "x"), (1, BLOG, "x"), (None, None, None), (2, "", None), (3, NEWS * 200, "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    found = main_text.with_main_text(pages)
    assert found.columns == ["page_id", "html", "main_text", "main_text_"]
    texts = [(row["page_id"], row["main_text"], row["main_text_"]) for row in found.collect()]
    assert texts[:4] == [(1, "x", BLOG_TEXT), (1, "x", BLOG_TEXT), (None, None, ""), (2, None, "")]
    assert texts[4][2].count("Council votes") == 200
    assert main_text.with_main_text(pages.limit(0)).count() == 0

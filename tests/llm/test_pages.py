"""Main text survives page frames, odd names and broken quotes; the cut is exact and fast."""

from __future__ import annotations

import itertools
import random
import time

import pytest

from stridelab.llm import pages

# A page made up for the test.
WORDS = "some words of text that go on " * 8
ARTICLE = f"<article><h1>Title</h1><p>{WORDS}</p><p>{WORDS}</p></article>"
PAGE = f"<nav><a href=x>Home</a></nav>{ARTICLE}<div class=comments><p>nice article</p></div><footer>legal</footer>"
TEXT = "\n\n".join(["Title", WORDS.strip(), WORDS.strip()])


@pytest.mark.parametrize("page", [
    PAGE,
    f'<div class="has-sidebar header-fixed">{PAGE}</div>',
    f'<form id="aspnetForm">{PAGE}</form>',
    PAGE.replace("<p>", '<p class="comment-on-budget">', 1),
    PAGE.replace("<h1>Title</h1>", '<div class="article-header"><h1>Title</h1></div>'),
    PAGE.replace("<p>", '<p class="a"">', 1),
    PAGE.replace("<p>", "<p title=it's>", 1),
])
def test_only_the_article_is_kept(page):
    assert pages.main_text(page) == TEXT


def test_long_comments_are_no_frame():
    assert pages.main_text(PAGE.replace("nice article", WORDS * 20)) == TEXT


def test_the_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 9)
        evidence = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(i - 1, i, rng.uniform(0, 1.5)) for i in range(1, n)] + [(0, n - 1, 0.5)] * (n > 2)

        def cost(labels):
            return sum(abs(x) for x, kept in zip(evidence, labels) if kept != (x > 0)) + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert cost(pages.minimum_cut(evidence, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_long_pages_take_little_longer():
    n = 8000
    edges = [(i - k, i, 0.4) for k in (1, 2) for i in range(k, n)]
    began = time.process_time()
    kept = pages.minimum_cut([3.0 if i % 2 else -3.0 for i in range(n)], edges)
    assert kept == [bool(i % 2) for i in range(n)] and time.process_time() - began < 2

import random

import numpy as np
from corpus import prose

from wicketlake.llm.html_text import _vectors, blocks, fit_labeller, main_text, practice_page
from wicketlake.llm.recurrent import Labeller, _backward, _forward


def test_blocks_decode_text_and_ignore_markup():
    page = """<html><head><title>no</title><script>var t="</p>";</script></head><body><p>a &amp; b\n\n c<!-- x --><br>d
        <p><b>bold</b>er<div class="Ad big"><a href='x>y'>link</a></div>tail &lt;i&gt;</body>"""
    found = blocks(page)
    assert [t for t, _ in found] == ["a & b c d", "bolder", "link", "tail <i>"]
    assert found[2][1] == ("html", "body", "div", ".ad", ".big")
    assert blocks("") == [] and blocks("<p>  <script>never closed") == []


def test_text_after_custom_and_self_closed_elements_stays():
    page = "<p>a<svg-icon name='x'></svg-icon> b</p><select-menu>c</select-menu><p>d<svg/> e<svg width='1' /> f<svg><text>no</text></svg> g</p>"
    assert [t for t, _ in blocks(page)] == ["a b", "c", "d e f g"]


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    w, x = rng.normal(0, 0.5, (3 + 2 + 1, 8)), rng.normal(size=(4, 2, 3))
    slope = rng.normal(size=(4, 2, 2))
    _, steps = _forward(w, x)
    grad = _backward(w, x, steps, slope)
    for at in [(0, 0), (2, 7), (4, 3), (5, 5)]:
        moved = w.copy()
        moved[at] += 1e-3
        change = ((_forward(moved, x)[0] - _forward(w, x)[0]) * slope).sum() / 1e-3
        assert abs(change - grad[at]) < 1e-2


def test_labels_depend_on_the_whole_sequence():
    rng = np.random.default_rng(2)
    items = [rng.integers(0, 2, (6, 1)).astype(np.float32) for _ in range(300)]
    truth = [np.full(6, s[0, 0], np.float32) for s in items]
    found = Labeller(1).fit(items, truth, epochs=40).label(items)
    assert np.mean([(p > 0.5) == t for p, t in zip(found, truth)]) > 0.97


def test_held_out_practice_pages():
    model = fit_labeller([prose(i, 200) for i in range(30)])
    rng, pages = random.Random(77), []
    for i in range(300):
        html, labels = practice_page([prose(500 + i, 100)], rng)
        page = blocks(html)
        assert len(page) == len(labels)
        pages.append((_vectors(page, {}), labels))
    right = [(p > 0.5) == np.array(y, bool) for p, (_, y) in zip(model.label([x for x, _ in pages]), pages)]
    assert np.concatenate(right).mean() > 0.99


def test_pages_without_text(spark):
    page = "<body><nav><a>menu</a></nav><article><h1>Title</h1><p>Some long text of the article</p></article><footer>end</footer></body>"
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string")
    got = {r.page_id: r.main_text for r in main_text(pages).collect()}
    assert got == {1: "Title\n\nSome long text of the article", 2: "", 3: ""}
    assert main_text(pages.limit(0)).count() == 0


def test_articles_in_unnamed_and_unknown_elements(spark):
    """Hand-written layouts that practice pages do not have as such."""
    body = [prose(i, 60) for i in range(4)]
    article = f"<h1>{prose(9, 6)}</h1>" + "".join(f"<p>{p}</p>" for p in body)
    expected = "\n\n".join([prose(9, 6), *body])
    around = "<header><a href='/'>Home</a></header><nav><ul><li>News</li><li>Sport</li></ul></nav>{}<div class='comments'><p>Nice read</p></div><footer>All rights reserved</footer>"
    layouts = ["<div>{}</div>", "<div class='article-body'>{}</div>", "<div class='x1y2 css-9z'><div>{}</div></div>", "<section id='story'>{}</section>",
               "<table><tr><td>{}</td></tr></table>", "{}", "<div class='wrapper'><div class='story-text'>{}</div></div>"]
    pages = spark.createDataFrame([(n, around.format(layout.format(article))) for n, layout in enumerate(layouts)] + [(99, around.format("<div>" + "<p>word</p>" * 60_000 + "</div>"))],
                                  "page_id long, html string")
    got = {r.page_id: r.main_text for r in main_text(pages).collect()}
    assert {n: got[n] for n in range(len(layouts))} == dict.fromkeys(range(len(layouts)), expected)
    assert got[99].count("word") > 59_000

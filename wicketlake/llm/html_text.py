"""Extract the main text of web pages.

A page is read as a sequence of text blocks.  A bidirectional LSTM sees for each
block the path of tags above it and its hashed words, and decides with the whole
page in view which blocks belong to the article.  It learns from practice pages:
passages of real pages laid out anew between menus, notices, forms and the like,
so that the right answer is known.  Articles there often stand in elements without a
telling name, and names that practice pages do not use tell nothing.
"""

from __future__ import annotations

import random
import re
from html import escape, unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.recurrent import Labeller

#: Pages whose passages practice pages are made from, at most.
SAMPLE = 300
WORD_WIDTH = 16

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|title|template|noscript|textarea|select|svg|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"[ \t-\r]+")
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def blocks(html: str) -> list[tuple[str, tuple[str, ...]]]:
    """(text, path) of each block with text, in page order.

    Character references are decoded and white space becomes single spaces.  The path
    names the tags still open at its end, and the classes, ids and roles they carry.
    """
    out, held, stack, at = [], [], [], 0

    def close() -> None:
        if held:
            text = _SPACE.sub(" ", unescape("".join(held))).strip(" ")
            if text:
                out.append((text, tuple(name for _, names in stack for name in names)))
            held.clear()

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            held.append(html[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            held.append(" ")
        if tag in _BLOCKS:
            close()
        if m[2]:
            for n in range(len(stack) - 1, -1, -1):
                if stack[n][0] == tag:
                    del stack[n:]
                    break
        elif tag not in _VOID:
            if tag in _BLOCKS:  # a new block ends an open paragraph
                for n in range(len(stack) - 1, -1, -1):
                    if stack[n][0] == "p":
                        del stack[n:]
                        break
                    if stack[n][0] in _BLOCKS:
                        break
            names = [w for found in _NAMES.findall(m[4]) for w in re.split(r"[\s_-]+", "".join(found).lower()) if w] if m[4] else []
            stack.append((tag, (tag, *("." + w for w in names))))
    held.append(html[at:])
    close()
    return out


_ARTICLE = ['<article>', '<main>', '<div class="content">', '<div class="post entry">', '<main><article class="article">', '<div id="main">',
            '<div>', '<div><div>', '<section>', '<div><section><div>', '<table><tr><td>', '']
_OTHER = """<nav> <header> <footer> <aside> <form> <nav><ul><li> <footer><p> <header><h1> <aside><h2> <aside><p> <form><label> <form><p>
    <div|class="ad"> <div|class="ads|banner"> <div|class="advert"> <div|class="sidebar"> <div|class="menu"> <div|class="cookie|notice"> <div|class="notice">
    <div|class="comments"><p> <section|class="comments"><article> <div|class="comment"> <section|id="comments"><div|class="comment"><p>
    <div|class="footer"> <div|class="header"> <div|class="nav"> <div|class="share|social"> <div|class="related"><ul><li> <div|class="newsletter"><p>
    <div|class="popup"> <div|class="promo"> <div|class="breadcrumb"> <aside|class="sidebar"><ul><li> <div|role="navigation">
    <div|class="masthead"> <div|class="navbar"><ul><li> <div|class="subscribe"> <div|class="signup|form"> <div|class="consent"> <div|class="sponsored">
    <div|class="recommended"><ul><li> <div|class="pagination"> <div|class="widget"> <div|class="login"> <div|class="search"> <div|class="replies"><p>
    <div|class="modal"> <div|class="copyright"> <div|class="toolbar"> <div|class="links"><ul><li>""".split()


#: Names on paths that mean something: those of practice pages.
_KNOWN = {name: n for n, name in enumerate(sorted({name for opening in (*_ARTICLE, *_OTHER, "<h1><h2><p><li><blockquote><pre><td><tr><table><b><a>")
                                                   for _, path in blocks(re.sub(r"\|", " ", opening) + "x") for name in path}))}


def _vectors(page: list[tuple[str, tuple[str, ...]]], paths: dict) -> np.ndarray:
    """One row for each block: names on its path, hashed words and length."""
    out = np.zeros((len(page), len(_KNOWN) + WORD_WIDTH + 1), np.float32)
    for n, (text, path) in enumerate(page):
        if path not in paths:
            paths[path] = [_KNOWN[name] for name in set(path) if name in _KNOWN]
        words = text.encode().split()
        out[n, paths[path]] = 1
        out[n, len(_KNOWN):-1] = np.bincount([crc32(w) % WORD_WIDTH for w in words], minlength=WORD_WIDTH) / (len(words) or 1)
        out[n, -1] = np.log1p(len(words)) / 5
    return out


def practice_page(passages: list[str], rng: random.Random) -> tuple[str, list[int]]:
    """A page laid out from ``passages``, and for each of its blocks whether it is of the article."""

    def wrapped(opening: str, inner: str) -> str:
        return opening + inner + "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening)))

    def others(most: int) -> None:
        for _ in range(rng.randint(0, most)):
            opening = rng.choice(_OTHER).replace("|", " ")
            for _ in range(rng.randint(1, 3)):
                text = " ".join(rng.choice(passages).split()[:rng.choice([1, 2, 6, 15, 60])])
                parts.append(wrapped(opening, f"<a href='/'>{escape(text)}</a>" if rng.random() < 0.4 else escape(text)))
                labels.append(0)

    parts: list[str] = []
    labels: list[int] = []
    others(4)
    inside = len(parts)
    for n in range(rng.randint(1, 9)):
        tag = "h1" if n == 0 and rng.random() < 0.7 else rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"])
        text = " ".join(rng.choice(passages).split()[:rng.choice([1, 3, 12, 80, 400])])
        parts.append(f"<{tag}>" + ("<b>" if rng.random() < 0.2 else "") + escape(text) + f"</{tag}>")
        labels.append(1)
        if rng.random() < 0.15:
            others(1)
    article = wrapped(rng.choice(_ARTICLE), "".join(parts[inside:]))
    del parts[inside:]
    parts.append(article)
    others(4)
    return "<html><head><title>x</title></head><body>" + "".join(parts) + "</body></html>", labels


def fit_labeller(passages: list[str], pages: int = 700, seed: int = 3) -> Labeller:
    """Learn from practice pages; without any passage, from plain ones."""
    rng, paths, sequences, truth = random.Random(seed), {}, [], []
    usable = [p for p in passages if p.split()] or ["a page of text"]
    for _ in range(pages):
        html, labels = practice_page(usable, rng)
        page = blocks(html)
        sequences.append(_vectors(page, paths))
        truth.append(np.array(labels, np.float32))
    return Labeller(len(_KNOWN) + WORD_WIDTH + 1).fit(sequences, truth)


def main_text(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``pages`` with ``main_text``: the blocks of the article, joined by blank lines.

    A page without an article, or null, has an empty text.  The model is fitted on
    passages of at most ``sample`` pages, those with the smallest hash of page_id.  Every row is
    read alone, so repeated rows have equal texts.
    """
    # Ids are chosen first, so that no task sends pages that another one's push out.
    ids = [r.page_id for r in pages.filter("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).collect()]
    chosen = pages.filter(F.col("page_id").isin(ids) & F.col("html").isNotNull()).select("page_id", "html").limit(sample).collect()
    passages = [text for r in sorted(chosen, key=lambda r: (r.page_id, r.html)) for text, _ in blocks(r.html)]
    model = fit_labeller(passages)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        out, paths = [], {}
        for first in range(0, len(html), 500):
            read = [blocks(h or "") for h in html[first:first + 500].to_pylist()]
            for page, p in zip(read, model.label([_vectors(page, paths) for page in read]), strict=True):
                out.append("\n\n".join(text for (text, _), share in zip(page, p, strict=True) if share >= 0.5))
        return pa.array(out, pa.string())

    return pages.select(*[c for c in pages.columns if c.lower() != "main_text"], extract("html").alias("main_text"))

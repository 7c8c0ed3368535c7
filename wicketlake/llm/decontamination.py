"""Find passages of a benchmark inside documents.

Benchmark items are cut into windows of ten words.  All windows are searched
at once in one pass over each document (Wu-Manber): a table tells for each pair
of words how far the search may jump, pairs that end a window lead to the
windows that end so, and a direct comparison decides.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.columns import utf8

WINDOW = 10
#: Benchmark text searched for at once; a larger benchmark is searched in several passes.
SLICE_BYTES = 1 << 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOUND = "struct<n_words:bigint,spans:array<array<bigint>>,items:array<string>>"


def words_of(text: bytes) -> list[bytes]:
    """Words after lower-casing A-Z: runs of digits, a-z and non-ASCII characters."""
    return _WORD.findall(text.lower())


class WindowSearch:
    """Finds windows of one length; ``entries`` are (item, words, end of the window)."""

    def __init__(self, length: int, entries: list[tuple[str, list[bytes], int]]):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], list[tuple[str, list[bytes], int]]] = defaultdict(list)
        for item, words, end in entries:
            for back in range(self.jump):
                pair = tuple(words[end - back - self.block:end - back])
                self.jumps[pair] = min(back, self.jumps.get(pair, self.jump))
            self.endings[tuple(words[end - self.block:end])].append((item, words, end))

    def search(self, words: list[bytes], spans: list[list[int]], items: set[str]) -> None:
        """Add the occurrences in ``words``: spans [first, past the last] in order, and items."""
        at, n, length, block, jump = self.length, len(words), self.length, self.block, self.jump
        jumps = self.jumps.get
        while at <= n:
            pair = (words[at - 2], words[at - 1]) if block == 2 else (words[at - 1],)
            step = jumps(pair, jump)
            if step:
                at += step
                continue
            first, here = words[at - length], None
            for item, theirs, end in self.endings[pair]:
                if theirs[end - length] == first:
                    here = here or words[at - length:at]
                    if theirs[end - length:end] == here:
                        items.add(item)
                        if not spans or spans[-1] != [at - length, at]:
                            spans.append([at - length, at])
            at += 1


def _searches(items: tuple[tuple[str, bytes], ...], window: int) -> list[WindowSearch]:
    by_length = defaultdict(list)
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for end in range(length, len(words) + 1) if words else ():
            by_length[length].append((item, words, end))
    return [WindowSearch(length, entries) for length, entries in by_length.items()]


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching spans joined."""
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _scan(items: tuple[tuple[str, bytes], ...], window: int):
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])

    searches: list[WindowSearch] = []

    @F.arrow_udf(_FOUND)
    def scan(text: pa.Array, before: pa.Array) -> pa.Array:
        if not searches:  # built once in each task
            searches.extend(_searches(items, window))
        out = []
        for t, old in zip(text.to_pylist(), before.to_pylist(), strict=True):
            words, spans, found = words_of(t), [], set()
            for search in searches:
                search.search(words, spans, found)
            if old:
                spans, found = spans + old["spans"], found | set(old["items"])
            out.append({"n_words": len(words), "spans": merged(spans), "items": sorted(found)})
        return pa.array(out, kind)

    return scan


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The rows of ``docs`` with ``found``: n_words, spans of hit words and items.

    A window is ``window`` consecutive words of an item; an item with fewer words
    is one window, an item without words none.  ``spans`` are [first word, word
    after the last], joined where they touch; ``items`` are the ids, as text and
    sorted, whose windows occur.  Null texts have no words; items without an id
    are left out.  Documents are never shuffled.  The benchmark goes to the
    executors in slices of ``slice_bytes``, one pass for each slice.
    """
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item"), utf8("text").alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = max(1, math.ceil(total / slice_bytes))
    found = F.lit(None).cast(_FOUND)
    for n in range(slices):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == n).collect()
        found = _scan(tuple(sorted((r.item, bytes(r.text)) for r in part)), window)(utf8("text"), found)
    return docs.select(*[c for c in docs.columns if c.lower() != "found"], found.alias("found"))

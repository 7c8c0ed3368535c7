"""Collapse stretches of text that repeat themselves.

A run is a stretch of words that repeats the words ``period`` before them, at
least three times over, and that neither neighbour continues.  The first period
of a run stays, the rest goes.

Every pair of equal strings that can be extended neither to the left nor to the
right is a maximal pair.  Its two places, ``period`` apart, bound a stretch with
that period, so a maximal pair no farther apart than half its length is a run as
it stands.  Maximal pairs are read off the tree of LCP intervals, bottom-up: the
places of two child intervals meet in their parent, whose depth is their common
length, and pairs with one left word are skipped.  Places in between would give a
shorter period, so only neighbouring places have to be paired.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wicketlake.llm.columns import utf8
from wicketlake.llm.words import Words, split_words

#: Words of the shortest run, and how often a run repeats its period at least (three or more).
LEAST_WORDS = 24
TIMES = 3

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_suffixes(number: np.ndarray, end: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``depth`` words (a power of two) occur twice in their text, in suffix order,
    and which of them share those words with the place before.

    ``number`` has the words of all texts, ``end`` the end of each word's text.  Suffixes are
    sorted by 1, 2, 4 and more words; only those that are still alike are sorted again.
    """
    rank = end * (int(number.max(initial=0)) + 1) + number  # texts share no suffix
    active, second, length = np.arange(len(number)), np.zeros(len(number), np.int64), 0
    found, opening = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(active):
        order = np.lexsort((second, rank[active]))
        active, second = active[order], second[order]
        before = rank[active]
        group = np.ones(len(active), bool)
        group[1:] = before[1:] != before[:-1]
        new = group.copy()
        new[1:] |= second[1:] != second[:-1]
        at = np.arange(len(active))
        if length:  # ranks leave room for the members of their group
            rank[active] = before + np.maximum.accumulate(at * new) - np.maximum.accumulate(at * group)
        else:
            rank[active] = np.maximum.accumulate(at * new) + 1
        length = 2 * length or 1
        alone = new & np.append(new[1:], True)
        active = active[~alone]
        if length == depth:
            found, opening = active, rank[active].copy()
        ahead = active + length
        inside = ahead < end[active]
        second = np.where(inside, rank[np.where(inside, ahead, 0)], 0)
    order = np.argsort(rank[found])
    return found[order], np.diff(opening[order], prepend=-1) == 0


def common_lengths(words: list[int], end: list[int], order: list[int], alike: list[bool], depth: int) -> list[int]:
    """How many words each place of ``order`` shares with the place before; 0 where not even ``depth``."""
    before = {place: order[n - 1] if alike[n] else -1 for n, place in enumerate(order)}
    shared, length, last = {}, depth, -2
    for place in sorted(order):
        length = max(length - 1, depth) if place == last + 1 else depth
        last, other = place, before[place]
        if other < 0:
            shared[place], length = 0, depth
            continue
        most = end[place] - max(place, other)
        while length < most and words[place + length] == words[other + length]:
            length += 1
        shared[place] = length
    return [shared[place] for place in order]


def maximal_pairs(words: list[int], end: list[int], order: list[int], shared: list[int], times: int) -> list[tuple[int, int, int]]:
    """(first place, distance, common length) of neighbouring maximal pairs that repeat their distance ``times`` times."""
    pairs = []

    def joined(length: int, some: list[int], others: list[int]) -> list[int]:
        """The places of two intervals that share ``length`` words, in order."""
        if len(some) > len(others):
            some, others = others, some
        for place in some:
            at = bisect_left(others, place)
            for a, b in [(a, place) for a in others[max(at - 1, 0):at]] + [(place, b) for b in others[at:at + 1]]:
                if (times - 1) * (b - a) <= length and (a == 0 or end[a - 1] != end[a] or words[a - 1] != words[b - 1]):
                    pairs.append((a, b - a, length))
        if len(some) > 1:
            return sorted(others + some)
        others.insert(at, place)
        return others

    open_intervals: list[tuple[int, list[int]]] = []
    for n, place in enumerate(order):
        length, places = shared[n + 1] if n + 1 < len(order) else 0, [place]
        while open_intervals and open_intervals[-1][0] >= length:
            depth, earlier = open_intervals.pop()
            places = joined(depth, earlier, places)
        if length:
            open_intervals.append((length, places))
    return pairs


def find_runs(words: Words, least: int, times: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text, by start, then period."""
    texts = len(words.starts) - 1
    shortest = -(-least * (times - 1) // times)  # words that the two places of a run share at least
    depth = 1 << (shortest.bit_length() - 1)
    end = np.repeat(words.starts[1:], np.diff(words.starts))
    order, alike = repeated_suffixes(words.number, end, depth)
    runs: list[dict[tuple[int, int], int]] = [{} for _ in range(texts)]
    if len(order):
        number, ends, places = words.number.tolist(), end.tolist(), order.tolist()
        for place, period, common in maximal_pairs(number, ends, places, common_lengths(number, ends, places, alike.tolist(), depth), times):
            if common + period >= least:
                text = int(np.searchsorted(words.starts, place, "right")) - 1
                key = (place - int(words.starts[text]), common + period)
                runs[text][key] = min(period, runs[text].get(key, period))
    return [sorted((start, length, period) for (start, length), period in found.items()) for found in runs]


def _collapsed(least: int, times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in split_words(batch.column(1)):
                runs = find_runs(words, least, times)
                edges = np.zeros(len(words.number) + 1, np.int64)
                for base, found in zip(words.starts.tolist(), runs):
                    for start, length, period in found:
                        edges[base + start + period] += 1
                        edges[base + start + length] -= 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(runs)), pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], pa.list_(_RUN)),
                     words.joined(np.cumsum(edges[:-1]) == 0).cast(pa.binary())], ["doc_id", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, times: int = TIMES) -> DataFrame:
    """The repeating stretches of each text, and the text with the first period of each.

    A run has ``least`` words or more and repeats its smallest period ``times`` (three or
    more) times.  Returns one row per row of ``docs``: doc_id, runs (structs of start, the
    number of its first word, length and period, by start, then period) and collapsed (the
    words that stay, joined by one space, as UTF-8 bytes).  Words are split at ASCII white
    space.  A null or empty text has no words.  Every row is looked at alone, so repeated
    rows and doc_ids change nothing.  Other columns are ignored.
    """
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        _collapsed(least, times), "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")

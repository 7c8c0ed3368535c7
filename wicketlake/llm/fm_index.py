"""A compressed index of word sequences that is searched backwards.

The last words before every place, in the order of what follows the place, are
kept in a wavelet matrix: one bit for each place and bit of a word number.  Ranks
in it lead from the places of a string to those of the string with one more word
in front.  Searches take whole arrays of strings at once.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of symbols in any prefix of a sequence."""

    def __init__(self, symbols: np.ndarray):
        self.levels, count = [], np.bincount(symbols)
        for level in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            bit = (symbols >> level) & 1 == 1
            packed = np.packbits(np.append(bit, np.zeros(64 - len(bit) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, before, len(bit) - int(before[-1])))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])
        numbers = np.arange(len(count))
        #: Added to the place that the levels lead to, gives the number of smaller symbols and of equal ones before.
        self.shift = np.cumsum(count) - count - self._down(numbers, np.zeros(len(count), np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where((symbols >> level) & 1 == 1, zeros + ones, at - ones)
        return at

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Number of smaller symbols in all, plus equal symbols before ``at``."""
        return self._down(symbols, at) + self.shift[symbols]


class FMIndex:
    """Finds strings of up to ``depth`` words in ``words``, which is read as a ring."""

    def __init__(self, words: np.ndarray, depth: int):
        self.depth = depth
        rank, length = np.unique(words, return_inverse=True)[1], 1
        while 2 * length < depth:
            rank = np.unique(rank * (len(words) + 1) + np.roll(rank, -length), return_inverse=True)[1]
            length *= 2
        key = rank * (len(words) + 1) + np.roll(rank, length - depth)
        #: Places in the order of the ``depth`` words that start there.
        self.order = np.argsort(key, kind="stable")
        self.before = WaveletMatrix(np.roll(words, 1)[self.order])
        #: For each row the first row with the same ``depth`` words, and the range that shares one word less.
        self.first = self._first(key)
        shorter = self._first(rank * (len(words) + 1) + np.roll(rank, length - depth + 1))
        ends = np.append(np.flatnonzero(np.diff(shorter)) + 1, len(words))
        self.shorter = shorter, ends[np.searchsorted(ends, np.arange(len(words)), "right")]

    def _first(self, key: np.ndarray) -> np.ndarray:
        new = np.diff(key[self.order], prepend=-1) != 0
        return np.maximum.accumulate(np.arange(len(key)) * new)

    def matches(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` where a string of ``depth`` words starts that the index has, and the first row of each.

        Each piece of ``words`` is read from its end.  Once ``depth`` words match, the rows are
        widened to those that share one word less, so the next place costs a single step.
        """
        start, end = starts[lengths >= self.depth], (starts + lengths)[lengths >= self.depth]
        none, every = np.zeros(len(end), np.int64), np.full(len(end), len(self.order))
        low, high, matched = none, every, none
        known, places, rows = len(self.before.shift), [none[:0]], [none[:0]]
        while len(end):
            word = words[end - 1 - matched]
            inside = np.minimum(word, known - 1)
            low, high = self.before.place(inside, low), self.before.place(inside, high)
            found = (low < high) & (word < known)
            matched = np.where(found, matched + 1, 0)
            full = matched == self.depth
            places.append(end[full] - self.depth)
            rows.append(low[full])
            row = np.where(full, low, 0)
            low = np.where(full, self.shorter[0][row], np.where(found, low, 0))
            high = np.where(full, self.shorter[1][row], np.where(found, high, len(self.order)))
            matched, end = matched - full, end - (full | ~found)
            left = end - start >= self.depth
            if not left.all():
                start, end, low, high, matched = (x[left] for x in (start, end, low, high, matched))
        return np.concatenate(places), np.concatenate(rows)

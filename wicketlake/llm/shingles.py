"""Word shingles of texts as sorted arrays of 64-bit names."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wicketlake.llm.columns import text_chunks

_BASE = 0x9E3779B97F4A7C17
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 2**63, 32, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = _RANDOM.integers(0, 2**63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FACTORS[2]
    x = (x ^ (x >> np.uint64(29))) * _FACTORS[0]
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words, and the number of the first word of each text (and the total)."""
    n = len(data)
    space = np.ones(n + 2, bool)
    space[1:-1] = _SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    first = np.flatnonzero(~space[1:-1] & (space[:-2] | edge[:-1]))
    last = np.flatnonzero(~space[1:-1] & (space[2:] | edge[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_BASE, n), out=sums[1:])
    name = (sums[last] - sums[first]) * _powers(pow(_BASE, -1, 2**64), n)[first]
    return _mixed(name + (last - first).astype(np.uint64)), np.searchsorted(first, offsets)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text its distinct shingles of ``words`` words, sorted.

    A-Z are lower-cased; words are split at ASCII white space; ``words`` is 32 at most.  A text with fewer
    words is one shingle, one without words has none.
    """
    out = []
    for _, data, offsets in text_chunks(texts):
        name, starts = _words(data, offsets)
        full = np.zeros(max(0, len(name) - words + 1), np.uint64)
        for k in range(words):
            full += name[k:k + len(full)] * _FACTORS[k]
        full = _mixed(full)
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a >= words:
                out.append(np.unique(full[a:b - words + 1]))
            elif b > a:
                out.append(_mixed((name[a:b] * _FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
            else:
                out.append(np.zeros(0, np.uint64))
    return out

import random

import numpy as np
import pytest
from corpus import documents, prose, with_odd_columns

from wicketlake.llm import suffix_dedup
from wicketlake.llm.suffix_dedup import COVER, PERIOD, remove_repeated_passages


def brute_force(texts):
    """Documents in order of their ids; every string of 50 bytes is remembered."""
    seen, out = set(), []
    for text in texts:
        t = (text or "").encode()
        windows = [t[i:i + 50] for i in range(len(t) - 49)]
        gone = [False] * len(t)
        for i, w in enumerate(windows):
            if w in seen:
                gone[i:i + 50] = [True] * 50
        seen.update(windows)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_cover_reaches_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("spread", [1, 3, 1 << 40])  # names that differ in their lowest bits only, and in higher ones
def test_order_by_name_is_exact_and_stable(spread):
    name = np.random.default_rng(2).integers(0, 500, 3000).astype(np.uint64) * np.uint64(spread)
    order, in_order = suffix_dedup._order(name)
    assert np.array_equal(order, np.argsort(name, kind="stable"))
    assert np.array_equal(in_order, np.sort(name))


@pytest.mark.parametrize("block", [1 << 21, 700])  # all texts in one block, and in many
def test_result_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("wicketlake.llm.columns.CHUNK_BYTES", block)
    monkeypatch.setattr(suffix_dedup, "RANGE_BYTES", 5000)
    rng, texts = random.Random(5), []
    for i in range(120):
        text = prose(i, 40)
        for _ in range(rng.randint(0, 3)):  # passages of 40 to 90 bytes from elsewhere
            other = rng.choice(texts or ["é" * 60]) or "x"
            a, b = rng.randint(0, len(other)), rng.randint(0, len(text))
            text = text[:b] + other[a:a + rng.randint(40, 90)] + text[b:]
        texts.append(text)
    texts += [texts[3], texts[3], None, "", "a" * 49, "a" * 49, "a" * 50, "a" * 51, "é" * 25, "é" * 26, "ab" * 3000, texts[7] + texts[9]]
    docs = with_odd_columns(documents(spark, texts)).repartition(3)
    got = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeated_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0

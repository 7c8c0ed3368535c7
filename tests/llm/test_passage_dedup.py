import random

import numpy as np
import pytest
from corpus import documents, prose, with_odd_columns

from wicketlake.llm import passage_dedup
from wicketlake.llm.fm_index import FMIndex
from wicketlake.llm.passage_dedup import remove_earlier_passages


def brute_force(texts, size=20):
    """Documents in order of their ids; every window is remembered."""
    seen, out = set(), []
    for text in texts:
        w = (text or "").encode().split()
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            window = tuple(w[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        out.append((len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g)))
    return out


@pytest.mark.parametrize("many", [64, 1])  # anchors in few blocks, and in too many for one shard
def test_result_matches_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr("wicketlake.llm.columns.CHUNK_BYTES", 3000)
    monkeypatch.setattr(passage_dedup, "SHARD_BYTES", 9000)
    monkeypatch.setattr(passage_dedup, "MANY_BLOCKS", many)
    rng, texts = random.Random(5), []
    for i in range(150):
        words = prose(i, 60).split()
        for _ in range(rng.randint(0, 3)):  # passages of 15 to 45 words from elsewhere
            other = rng.choice(texts or ["é " * 60]).split()
            a, b = rng.randint(0, len(other)), rng.randint(0, len(words))
            words[b:b] = other[a:a + rng.randint(15, 45)]
        texts.append("  ".join(words))
    texts += [texts[3], texts[3], None, "", " \n", "a " * 19, "a " * 20, "a " * 21, "a\x0b" * 21, "ab cd " * 3000, texts[7] + "\n" + texts[9],
              texts[8].upper(), " ".join(texts[5].split()[:20]), " ".join(texts[5].split()[1:20])]
    docs = with_odd_columns(documents(spark, texts)).repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in remove_earlier_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_repeated_null_and_no_rows(spark):
    text = prose(1, 50)
    docs = spark.createDataFrame([(4, text), (4, text), (7, text), (None, prose(2, 30)), (1, prose(2, 30))], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_earlier_passages(docs).collect())
    assert got == [(0, 0), (1, 30), (4, 0), (4, 0), (7, 50)]
    assert remove_earlier_passages(docs.limit(0)).count() == 0


def test_index_finds_what_a_search_word_by_word_finds():
    rng = np.random.default_rng(1)
    for words, depth in ((2, 5), (3, 4), (40, 2)):
        text, asked = rng.integers(0, words, 700), rng.integers(0, words + 1, 300)
        index, ring = FMIndex(text, depth), np.concatenate([text, text[:depth]])
        places, rows = index.matches(asked, np.array([0, 10, 290]), np.array([10, 280, 10]))
        strings = {tuple(ring[i:i + depth]) for i in range(len(text))}
        expected = [i for a, b in ((0, 10), (10, 290), (290, 300)) for i in range(a, b - depth + 1) if tuple(asked[i:i + depth]) in strings]
        assert sorted(places.tolist()) == expected
        assert all((ring[index.order[row]:][:depth] == asked[place:place + depth]).all() for place, row in zip(places, rows))

import random

import pyarrow as pa
from corpus import documents, prose, with_odd_columns

from wicketlake.llm.run_collapse import collapse_runs, find_runs
from wicketlake.llm.words import split_words


def brute_force(text, least=24, times=3):
    """Every period of a text is tried; a stretch counts with its smallest one."""
    w = (text or "").encode().split()
    best = {}
    for q in range(1, len(w) // times + 1):
        i = 0
        while i + q < len(w):
            if w[i] != w[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            length = i + q - start
            if length >= max(least, times * q):
                best.setdefault((start, length), q)
    runs = sorted((s, n, q) for (s, n), q in best.items())
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, b" ".join(x for i, x in enumerate(w) if i not in gone)


def periodic_texts(seed, n):
    """Few different words, so that runs overlap, nest and touch."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        w = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
            w += (unit * rng.randint(1, 12))[rng.randint(0, 3):]
        out.append(" ".join(w))
    return out


def test_runs_match_brute_force(spark):
    texts = periodic_texts(1, 600) + [None, "", " \n\t ", "a " * 23, "a " * 24, "a\x0b" * 5000, "é  " * 30, " " + "x  " * 30]
    texts += [prose(4, 300), "\n".join([prose(5, 40)] * 2), "\n".join([prose(6, 40)] * 3), " ".join(["ab cd"] * 3000), texts[0]]
    docs = with_odd_columns(documents(spark, texts)).repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], bytes(r.collapsed)) for r in collapse_runs(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [brute_force(t) for t in texts]
    assert collapse_runs(docs.limit(0)).count() == 0
    assert collapse_runs(docs.unionByName(docs)).count() == 2 * len(texts)


def test_other_lengths_and_repeats():
    texts = periodic_texts(2, 800)
    for least, times in ((9, 3), (30, 4), (5, 5)):
        found = [r for _, words in split_words(pa.array([t.encode() for t in texts], pa.binary())) for r in find_runs(words, least, times)]
        assert found == [brute_force(t, least, times)[0] for t in texts]

import random

import pyarrow as pa
import pytest
from corpus import documents, prose, with_odd_columns

from wicketlake.llm import ngram_join
from wicketlake.llm.components import components
from wicketlake.llm.ngram_join import similar_documents
from wicketlake.llm.shingles import shingle_sets


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} if w else set()


def brute_force(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(a & b)
            if a and b and 100 * both >= 85 * (len(a) + len(b) - both) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def edited(text, rng, share):
    words = text.split()
    for i in range(len(words)):
        if rng.random() < share:
            words[i] = rng.choice(["new", "other", "x" + words[i]])
    return "  ".join(words)


def test_shingle_sets():
    texts = ["", "a", "A", "a b", "b a", "a b c d", " A\tb\x0bC\nd\r", "a b c d e", "a b c d a b c d", "é É"]
    sets = [frozenset(s.tolist()) for s in shingle_sets(pa.array([t.encode() for t in texts]), 4)]
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts]
    for i in range(len(texts)):
        for j in range(len(texts)):
            assert len(sets[i] & sets[j]) == len(shingles(texts[i]) & shingles(texts[j]))


@pytest.mark.parametrize("rows", [2000, 40])  # groups that fit into one task, and groups that don't
def test_groups_match_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", rows)
    rng, texts = random.Random(9), []
    for i in range(60):
        base = prose(i, rng.choice([3, 5, 8, 12, 20, 40, 90, 300]))
        texts.append(base)
        for _ in range(rng.choice([0, 0, 1, 3])):
            texts.append(edited(base, rng, rng.choice([0.0, 0.01, 0.03, 0.05])))
    chain = prose(777, 120)
    for _ in range(150):  # each is close to the one before, the ends are far apart
        texts.append(chain)
        chain = edited(chain, rng, 0.02)
    texts += [None, "", "  ", "", texts[0].upper(), texts[0]] + ["one two"] * 30 + ["One  two", "two one"]
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(with_odd_columns(documents(spark, texts)), words=4, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_passages_in_common_make_no_candidates(spark, monkeypatch):
    rng, seen = random.Random(4), []
    passages = [prose(1000 + i, 60) for i in range(5)]
    texts = [passages[i % 5] + " " + prose(2000 + i, 60) for i in range(200)]  # half of each text is shared
    texts += [edited(t, rng, 0.01) for t in texts[:20]]

    def watched(pairs):
        seen.append(pairs.filter("a != b").distinct().count())
        return components(pairs)

    monkeypatch.setattr(ngram_join, "components", watched)
    monkeypatch.setattr(ngram_join, "COMMON", 1)  # a large corpus has more common parts than tasks know
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, texts), words=4, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)
    assert seen[0] <= 20


@pytest.mark.parametrize("many, many_here", [(20, 1000), (20_000, 20)])  # counted over all tasks, and within one
def test_parts_of_very_many_documents(spark, monkeypatch, many, many_here):
    monkeypatch.setattr(ngram_join, "MANY", many)
    monkeypatch.setattr(ngram_join, "MANY_HERE", many_here)
    rng = random.Random(5)
    base = prose(3, 90)
    texts = [edited(base, rng, 0.02) for _ in range(120)] + [prose(i, 60) for i in range(10, 30)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, texts), words=4, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 40)] + [(7, 7)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(10, 40)]}


def test_empty_table(spark):
    assert similar_documents(documents(spark, [])).count() == 0

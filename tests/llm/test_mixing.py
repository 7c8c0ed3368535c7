import pytest
from corpus import documents, prose, with_odd_columns

from wicketlake.llm.mixing import mix_sources, mixed_documents


def water_level(sizes, share, weights, epochs):
    """Share the budget by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), sum(sizes.values()) * share, set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in list(free):
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= epochs * sizes[s]:
                left += target[s] - epochs * sizes[s]
                target[s] = epochs * sizes[s]
                free.discard(s)
    return target


def test_targets_and_taken_words(spark):
    texts = [prose(i, 5 + i % 37) for i in range(400)] + [None, "", "one"]
    sources = [["a", "b", "c", "é", None][min(i % 9, 4)] for i in range(403)]
    docs = with_odd_columns(documents(spark, texts, sources))
    rows = mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    sizes, taken, longest = {}, {}, {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        longest[r.source] = max(longest.get(r.source, 0), r["size"])
    target = water_level(sizes, 1.5, (5, 2, 1), 2)
    assert len(rows) == 403
    for r in rows:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= longest[s]
    assert {(r.doc_id, r.copies) for r in rows} == {
        (r.doc_id, r.mix.copies) for r in mix_sources(docs.repartition(5)).select("doc_id", "mix").collect()}


def test_documents_are_repeated_whole(spark):
    docs = documents(spark, ["a b c"] * 10 + ["d"] * 10, ["x"] * 10 + ["y"] * 10)
    out = mixed_documents(docs)
    assert out.columns == docs.columns and out.count() >= 20


def test_tables_without_words(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r.mix.copies for r in mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]

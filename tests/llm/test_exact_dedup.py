from collections import defaultdict
from hashlib import sha256

from corpus import documents, with_odd_columns

from wicketlake.llm.exact_dedup import exact_duplicates, frequent_digests


def lower(text):
    return (text or "").encode().lower()


def test_groups_match_brute_force(spark):
    texts = ["Same TEXT"] * 40 + ["same text"] * 5 + ["É", "é", None, "", " ", "x" * 300_000, "X" * 300_000]
    texts += [f"t{i % 90}" for i in range(150)]
    got = {r.doc_id: r for r in exact_duplicates(with_odd_columns(documents(spark, texts)), counters=10).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lower(t)].append(i)
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        group, r = groups[lower(t)], got[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), i == max(group))
        assert r.text_sha256 == sha256(lower(t)).hexdigest()


def test_repeated_ids_share_a_verdict(spark):
    docs = documents(spark, ["one", "ONE", "two"])
    rows = exact_duplicates(docs.unionByName(docs)).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 4, False)] * 2 + [(1, 1, 4, True)] * 2 + [(2, 2, 2, True)] * 2


def test_no_task_holds_a_group(spark):
    plan = exact_duplicates(documents(spark, ["a", "b"] * 20))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "collect" not in plan


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_frequency_summary_is_small_and_misses_no_frequent_digest(spark):
    rows = spark.range(4000).selectExpr("cast(if(id % 3 = 0, 'hot', if(id % 7 = 0, 'warm', cast(id as string))) as binary) digest")
    found = {bytes(r.digest) for r in frequent_digests(rows.repartition(7), counters=19).collect()}
    assert {b"hot", b"warm"} <= found and len(found) <= 20

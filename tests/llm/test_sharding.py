from collections import Counter

from corpus import documents, prose, with_odd_columns

from wicketlake.llm.sharding import shard_documents, write_shards


def test_every_row_has_one_place(spark):
    texts = [prose(i, 20) for i in range(300)] + [None, "", "same", "same", "y" * 200_000]
    docs = with_odd_columns(documents(spark, texts))
    docs = docs.unionByName(docs.limit(3))
    rows = shard_documents(docs, shards=7, bucket_bytes=4000).select("doc_id", "text", "placed.*").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    rises = sum(a < b for a, b in zip(order, order[1:]))
    assert 0.35 < rises / len(order) < 0.65  # shuffled, not sorted


def test_fewer_rows_than_shards_and_no_rows(spark):
    rows = shard_documents(documents(spark, ["a", "b"]), shards=16).collect()
    assert len({r.placed.shard for r in rows}) == 2 and {r.placed.slot for r in rows} == {0}
    assert shard_documents(documents(spark, [])).count() == 0


def test_places_depend_on_the_rows_alone(spark):
    docs = documents(spark, [prose(i % 390, 12) for i in range(400)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    places = []
    try:
        for tasks in (3, 8, 20):
            spark.conf.set("spark.sql.shuffle.partitions", tasks)
            rows = shard_documents(docs.repartition(tasks), shards=5, bucket_bytes=3000).collect()
            places.append({r.doc_id: tuple(r.placed) for r in rows})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert places[0] == places[1] == places[2] and len(places[0]) == 400
    assert {r.doc_id: tuple(r.placed) for r in shard_documents(docs, shards=5, bucket_bytes=3000, seed=5).collect()} != places[0]


def test_written_shards_hold_all_documents(spark, scratch):
    docs = documents(spark, [prose(i, 9) for i in range(50)])
    write_shards(docs, f"{scratch}/shards", shards=4, bucket_bytes=400)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(r.doc_id for r in back.select("doc.doc_id").collect()) == list(range(50))
    assert back.select("shard").distinct().count() == 4
    for shard in range(4):
        slots = [r.slot for r in back.filter(f"shard = {shard}").collect()]
        assert sorted(slots) == list(range(len(slots)))

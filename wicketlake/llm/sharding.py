"""Shuffle documents into evenly filled shards.

Two passes.  The first scatters rows into buckets that fit in memory, by a
seeded hash of the whole row.  The second shuffles each bucket and numbers its
rows after those of the buckets before it.  Consecutive numbers fill the shards,
so shard counts differ by one row at most.

A bucket is put in the order of a second seeded hash.  Such an order is as random
as one drawn by swaps, but it depends on the rows alone: a repeated task, or
another number of tasks, gives every row the same place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.llm.columns import settle

BUCKET_BYTES = 16 << 20


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` in random order, with ``placed``, a struct of shard (0 to
    ``shards`` - 1) and slot (position in the shard, without gaps).

    Buckets hold about ``bucket_bytes`` of text.  Nulls, empty texts and repeated
    rows are placed like any others; the same rows and ``seed`` give the same places.  An empty table gives an empty result.
    """
    row = F.struct(F.xxhash64(F.lit(seed + 1), *docs.columns).alias("key"), F.struct(*docs.columns).alias("row"))
    total = docs.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64), F.lit(0))).first()[0]
    buckets = max(1, math.ceil(total / bucket_bytes))
    scattered = docs.select(F.pmod(F.xxhash64(F.lit(seed), *docs.columns), F.lit(buckets)).alias("bucket"), row.alias("doc"))
    # One row for each bucket: a bucket's first number is the rows of all buckets before it.
    running = Window.orderBy("bucket")
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    starts = settle(counts.select("bucket", (F.sum("n").over(running) - F.col("n")).alias("start"),
                                  F.sum("n").over(Window.partitionBy()).alias("rows")))
    shuffled = (scattered.groupBy("bucket").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
                .join(starts, "bucket").select("start", "rows", F.posexplode("docs").alias("at", "doc")))
    number = F.col("start") + F.col("at")
    shard = F.expr(f"(start + at) * {shards} div rows")
    first = F.expr(f"(((start + at) * {shards} div rows) * rows + {shards - 1}) div {shards}")
    return shuffled.select(*[F.col("doc.row")[c].alias(c) for c in docs.columns if c.lower() != "placed"],
                           F.struct(shard.cast("int").alias("shard"), (number - first).alias("slot")).alias("placed"))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shards as Parquet, one folder each.

    Every task writes the buckets it has shuffled, so a large shard has several files; rows
    are in slot order in each, and ``slot`` tells their order in the shard.
    """
    placed = shard_documents(docs, **options)
    (placed.select(F.struct(*docs.columns).alias("doc"), "placed.shard", "placed.slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))

"""Find equal texts, with frequent texts kept out of the shuffle.

A text that a third of all rows share would send a third of all rows to one
task.  Misra-Gries counters find every digest that frequent in one pass; their
exact counts and winners are a small table that is joined where the rows are.
Only the other digests are shuffled; each task adds up its own copies first, and
the groups are joined back to their rows, so no task holds a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wicketlake.llm.columns import settle, utf8

#: Counters of each frequency summary; digests above 2 / (COUNTERS + 1) of all rows are always found.
COUNTERS = 1000


@F.arrow_udf(T.BinaryType())
def _digest(text: pa.Array) -> pa.Array:
    return pa.array([sha256(t.lower()).digest() for t in text.to_pylist()], pa.binary())


def _summaries(counters: int):
    """One Misra-Gries summary for each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            for entry in pc.value_counts(batch.column(0)).to_pylist():
                held[entry["values"]] = held.get(entry["values"], 0) + entry["counts"]
            if len(held) > counters:
                cut = sorted(held.values(), reverse=True)[counters]
                held = {k: n - cut for k, n in held.items() if n > cut}
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                                         ["digest", "seen"])

    return run


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests that may be frequent: at most ``counters`` + 1 rows, and every digest
    above 2 / (counters + 1) of all rows is among them."""
    least = rows.count() / (counters + 1)
    found = rows.select("digest").mapInArrow(_summaries(counters), "digest binary, seen long")
    return found.groupBy("digest").agg(F.sum("seen").alias("seen")).filter(F.col("seen") >= least).select("digest")


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Which document stays of each group of equal texts.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The largest ``doc_id`` stays.  Rows that repeat a ``doc_id`` with an equal
    text share one verdict.  Returns one row per row of ``docs``: doc_id,
    keep_id, group_size, kept, text_sha256.  Other columns are ignored; an
    empty table gives an empty result.
    """
    rows = settle(docs.select("doc_id", _digest(utf8("text")).alias("digest")))
    # The frequency summary bounds this table, so sending it to every executor is safe.
    winners = settle(rows.join(F.broadcast(frequent_digests(rows, counters)), "digest")
                     .groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    split = F.broadcast(winners)
    rare = rows.join(split, "digest", "left_anti")
    copied = rare.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1")
    rare = rare.join(copied, "digest", "left").select("digest", "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                                                      F.coalesce("group_size", F.lit(1)).alias("group_size"))
    found = rows.join(split, "digest").select("digest", "doc_id", "keep_id", "group_size").unionByName(rare)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))

"""Mix sources to target weights.

The mix has a budget of words.  Sources share it by weight; a source never
gives more than a set number of epochs, and what it can't give goes to the
others.  Within a source, documents are put in a random but repeatable order
and taken until the source's share is used up.

A source may hold most of the corpus, so its order is never built in one task:
random keys are cut into ranges, the words of every range are summed, and
running sums of those few totals give each range its start.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.llm.columns import settle, word_count

#: Documents of one key range when one source holds the whole corpus.
RANGE_ROWS = 5000


def source_targets(totals: DataFrame, share: float, weights: tuple[float, ...], epochs: int) -> DataFrame:
    """Words that each source gives: its weighted part of ``share`` times all words, at
    most ``epochs`` times its own, the excess dealt out again by weight.

    ``totals`` has one row per source (source, source_size).  Sorted by the level at
    which they run dry, sources are exhausted in turn, so one pass of running sums
    finds the level at which the budget is spent.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    dry = Window.orderBy("dry_at", F.col("source").asc_nulls_last())
    levels = (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                 ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(epochs))
        .withColumn("dry_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn("given", F.coalesce(F.sum("most").over(dry.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("given"))
                    / F.sum("weight").over(dry.rowsBetween(0, Window.unboundedFollowing)))
    )
    final = F.min_by(F.when(F.col("level") <= F.col("dry_at"), F.col("level")),
                     F.when(F.col("level") <= F.col("dry_at"), F.col("dry_at"))).over(everything)
    return levels.withColumn("final", final).select(
        "source", "source_size", F.least("most", F.coalesce(F.col("final") * F.col("weight"), "most")).alias("target"))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), epochs: int = 2,
                seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Returns the rows of ``docs`` with ``mix``, a struct of size (words of the text,
    null: 0), source_size, target (words the source gives) and copies (0 to
    ``epochs``).  Documents are taken whole, so a source misses its target by half
    a document at most.  ``weights`` repeat over the sources in code point order,
    null last.  The order depends on ``doc_id``, ``source`` and ``seed`` alone, so
    reruns agree.  An empty table gives an empty result.
    """
    ranges = max(1, math.ceil(docs.count() / RANGE_ROWS))
    key = F.xxhash64(F.lit(seed), "doc_id")
    place = F.struct(F.pmod(key, F.lit(ranges)).alias("range"), F.xxhash64(F.lit(seed + 1), "doc_id").alias("key"))
    rows = docs.select("source", F.struct(*docs.columns).alias("doc"), word_count("text").alias("size"), place.alias("at"))
    sums = settle(rows.groupBy("source", F.col("at.range").alias("range")).agg(F.sum("size").alias("size")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, epochs)
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    starts = settle(starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
                    .select(F.col("s.source").alias("of"), "range", "start", "source_size", "target"))
    order = Window.partitionBy("source", "at.range").orderBy("at.key", "doc.doc_id")
    placed = rows.withColumn("through", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("at.range") == F.col("range")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - whole * F.col("source_size")
    middle = F.col("start") + F.col("through") - F.col("size") / 2
    copies = (whole + F.when(middle < rest, 1).otherwise(0)).cast("int")
    return placed.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "mix"], F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options)
    again = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))).alias("_copy")
    return mixed.select(F.struct(*docs.columns).alias("doc"), again).select("doc.*")

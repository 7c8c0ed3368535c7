"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.columns import settle


#: Pairs that one task handles; a shrinking graph is worth fewer tasks.
TASK_PAIRS = 200_000


def _least(edges: DataFrame, tasks: int) -> DataFrame:
    """(a, b) pairs with the smallest of a and its neighbours b."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a").coalesce(tasks)


def components(pairs: DataFrame) -> DataFrame:
    """The smallest id that each id of ``pairs`` (a, b) is connected to: (id, component_id).

    Alternates two steps until nothing changes: every id links its larger
    neighbours, then its smaller ones, to the smallest id it knows.  Stars
    remain after a number of rounds that grows with the logarithm of the
    graph; no id's neighbours are ever gathered in one place.
    """
    edges = settle(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                edges.select("b", "b").distinct())
        before, tasks = now, 1 + now[0] // TASK_PAIRS
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("b", "a"))
        large = _least(both, tasks).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
        known = _least(large, tasks)
        small = known.select("b", "m").union(known.select("a", "m")).toDF("a", "b")
        edges = settle(small.filter("a > b").distinct().coalesce(tasks))

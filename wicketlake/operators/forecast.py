"""The table that a season's remaining fixtures lead to.

Many seasons are played out at random.  Fixtures between the same teams with the
same chance are drawn together, and every task adds up the points of its own
fixtures for all seasons, so the fixture list is never gathered.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Seasons played out: chances are off by 0.01 at most, but for one case in ten thousand.
SEASONS = 40_000
#: Seasons that one task ranks.
BLOCK = 2_000
PLAYOFF_PLACES = 4


def _played(seed: int):
    """Points of each team in every season from the fixtures of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(SEASONS, np.int64))
        for batch in batches:
            for row in batch.to_pylist():
                key = blake2b(repr((seed, row["team1"], row["team2"], row["p_team1"])).encode(), digest_size=8).digest()
                won = np.random.default_rng(int.from_bytes(key)).binomial(row["n"], row["p_team1"], SEASONS)
                points[row["team1"]] += 2 * won
                points[row["team2"]] += 2 * (row["n"] - won)
        for team, total in points.items():
            cuts = range(0, SEASONS, BLOCK)
            yield pa.RecordBatch.from_arrays([pa.array([team] * len(cuts)), pa.array(cuts, pa.int32()), pa.array([total[a:a + BLOCK].tobytes() for a in cuts], pa.binary())],
                                             ["team", "block", "points"])

    return run


def _ranked(places: int):
    """In how many seasons of a block each team ends with fewer than ``places`` teams above it."""

    def run(table: pa.Table) -> pa.Table:
        totals: dict[str, np.ndarray] = {}
        for team, points in zip(table.column("team").to_pylist(), table.column("points").to_pylist()):
            totals[team] = totals.get(team, 0) + np.frombuffer(points, np.int64)
        points = np.stack(list(totals.values()))
        needed = np.sort(points, 0)[-min(places, len(points))]
        return pa.table({"team": list(totals), "reached": pa.array((points >= needed).sum(1) if len(points) >= places else np.full(len(points), points.shape[1]), pa.int64())})

    return run


def season_forecast(predictions: DataFrame, places: int = PLAYOFF_PLACES, seed: int = 42) -> DataFrame:
    """Expected points and playoff chance of every team in ``predictions`` (team1, team2, p_team1).

    A win gives 2 points.  A team reaches the playoffs if fewer than ``places`` others end
    with more points.  Fixtures are independent of each other.
    """
    sides = F.inline(F.array(F.struct(F.col("team1").alias("team"), F.col("p_team1").alias("p")), F.struct(F.col("team2").alias("team"), (1 - F.col("p_team1")).alias("p"))))
    expected = predictions.select(sides).groupBy("team").agg(F.count(F.lit(1)).alias("fixtures"), (2 * F.sum("p")).alias("expected_points"))
    alike = predictions.groupBy("team1", "team2", "p_team1").agg(F.count(F.lit(1)).alias("n"))
    reached = alike.mapInArrow(_played(seed), "team string, block int, points binary").groupBy("block").applyInArrow(_ranked(places), "team string, reached long")
    chance = reached.groupBy("team").agg((F.sum("reached") / SEASONS).alias("playoff_chance"))
    return expected.join(chance, "team").select("team", "fixtures", "expected_points", "playoff_chance")

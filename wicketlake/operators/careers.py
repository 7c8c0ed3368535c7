"""Career figures kept up to date load by load.

A load is all balls that landed on one day.  What earlier loads came to is stored:
one row of sums per player, the matches each player batted in, and the day of the
last load.  An update reads only balls that landed later, whatever their match, and
adds them to the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketlake.functions import ratio, round_half_even
from wicketlake.operators.players import not_extra
from wicketlake.sources.tables import complete_versions, mark_complete, new_version_path

#: Sums that are carried from load to load.
SUMS = ["total_runs", "balls_faced", "matches", "runs_conceded", "legal_balls", "wickets", "balls_bowled"]


def _added(balls: DataFrame, known: DataFrame | None) -> DataFrame:
    """What each load adds to the sums of its players, match by match.

    A match counts in the load in which a player first batted in it.  ``known`` has the matches
    that players have batted in before.  Balls that name no player add a row without one.
    """
    bats, bowls = F.col("side.bats"), ~F.col("side.bats")
    sides = balls.withColumn("side", F.explode(F.array(*[
        F.struct(F.col(c).alias("player"), F.lit(c == "batsman").alias("bats")) for c in ("batsman", "bowler")])))
    lines = sides.groupBy("load_date", F.col("side.player").alias("player"), "match_id").agg(
        F.sum(F.when(bats, F.col("batsman_runs")).otherwise(0)).alias("total_runs"), F.count_if(bats).alias("balls_faced"),
        F.sum(F.when(bowls, F.col("total_runs")).otherwise(0)).alias("runs_conceded"),
        F.count_if(bowls & not_extra("wides", "noballs")).alias("legal_balls"),
        F.count_if(bowls & (F.col("is_wicket") == 1)).alias("wickets"), F.count_if(bowls).alias("balls_bowled"))
    batted = F.when(F.col("balls_faced") > 0, F.col("load_date"))
    first = F.min(batted).over(Window.partitionBy("player", "match_id"))
    new = (F.col("balls_faced") > 0) & F.col("load_date").eqNullSafe(first)
    if known is not None:
        lines = lines.join(known.withColumn("known", F.lit(True)), ["player", "match_id"], "left")
        new &= F.col("known").isNull()
    return lines.withColumn("matches", new.cast("long")).select("load_date", "player", "match_id", *SUMS)


def apply_loads(spark: SparkSession, deliveries: DataFrame, root: str) -> None:
    """Bring the careers stored at ``root`` up to date with the loads after the last one applied.

    An update is a new version folder, complete only once all its parts are written, so a
    stopped update leaves the careers as they were.  Without new balls nothing is written.
    """
    done = complete_versions(spark, root)
    balls = deliveries.withColumn("load_date", F.to_date("ingested_at"))
    known = careers = None
    if done:
        last = spark.read.parquet(f"{done[-1]}/last").first()["load_date"]
        balls = balls.where(F.col("ingested_at") >= F.lit(last).cast("timestamp") + F.expr("INTERVAL 1 DAY"))
        known = spark.read.parquet(*[f"{version}/batted" for version in done]).select("player", "match_id")
        careers = spark.read.parquet(f"{done[-1]}/careers")
    added = _added(balls, known).persist()
    try:
        _write_update(spark, added, careers, root)
    finally:
        added.unpersist()


def _write_update(spark: SparkSession, added: DataFrame, careers: DataFrame | None, root: str) -> None:
    newest = added.agg(F.max("load_date").alias("load_date"))
    if newest.first()["load_date"] is None:
        return
    path = new_version_path(root)
    so_far = Window.partitionBy("player").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    loads = added.where(F.col("player").isNotNull()).groupBy("load_date", "player").agg(*[F.sum(c).alias(c) for c in SUMS])
    states = loads.select("load_date", "player", *[F.sum(c).over(so_far).alias(c) for c in SUMS])
    if careers is not None:
        before = careers.select("player", *[F.col(c).alias(f"old_{c}") for c in SUMS])
        states = states.join(before, "player", "left").select(
            "load_date", "player", *[(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).alias(c) for c in SUMS])
    states.write.parquet(f"{path}/states")
    states = spark.read.parquet(f"{path}/states")
    latest = states.groupBy("player").agg(F.max_by(F.struct(*SUMS), "load_date").alias("s")).select("player", "s.*")
    if careers is not None:
        latest = latest.unionByName(careers.join(latest, "player", "left_anti"))
    latest.write.parquet(f"{path}/careers")
    added.where((F.col("matches") > 0) & F.col("player").isNotNull()).select("player", "match_id", "load_date").write.parquet(f"{path}/batted")
    newest.write.parquet(f"{path}/last")
    mark_complete(spark, path)


def career_updates(spark: SparkSession, root: str) -> DataFrame:
    """The figures of every player after each load that has a ball of theirs, by the simple formulas."""
    done = complete_versions(spark, root)
    if done:
        states = spark.read.parquet(*[f"{version}/states" for version in done])
    else:  # no ball has landed yet
        states = spark.createDataFrame([], "load_date date, player string, " + ", ".join(f"{c} long" for c in SUMS))
    batted, bowled = F.col("balls_faced") > 0, F.col("balls_bowled") > 0
    overs = F.col("legal_balls") / F.lit(6.0)
    batting = {"total_runs": F.col("total_runs"), "balls_faced": F.col("balls_faced"),
               "strike_rate": round_half_even(ratio("total_runs", "balls_faced") * 100, 2), "average": round_half_even(ratio("total_runs", "matches"), 2)}
    bowling = {"runs_conceded": F.col("runs_conceded"), "overs_bowled": overs, "wickets": F.col("wickets"),
               "economy_rate": round_half_even(ratio("runs_conceded", overs), 2), "bowling_average": round_half_even(ratio("runs_conceded", "wickets"), 2)}
    return states.select("load_date", "player", *[F.when(batted, c).alias(name) for name, c in batting.items()],
                         *[F.when(bowled, c).alias(name) for name, c in bowling.items()])

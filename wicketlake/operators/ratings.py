"""Ratings that look past bare totals: whom a team beat, and what an innings led one to expect."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.operators.players import not_extra, without_super_overs
from wicketlake.sources.tables import shared_root


def paired_ratings(won: np.ndarray) -> np.ndarray:
    """Ratings r that make the results ``won`` (winner by loser, counts) most likely, with half the squares of r as penalty.

    A winner beats a loser with the chance 1 / (1 + exp(loser's r - winner's r)).  Newton's
    method finds the single optimum.
    """
    ratings, met = np.zeros(len(won)), won + won.T
    while True:
        chance = 1 / (1 + np.exp(ratings[None] - ratings[:, None]))
        slope = won.sum(1) - (met * chance).sum(1) - ratings
        weight = met * chance * chance.T
        step = np.linalg.solve(np.diag(weight.sum(1) + 1) - weight, slope)
        # Shorter steps far from the optimum keep the method from overshooting.
        ratings = ratings + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-12:
            return ratings


def _season_ratings(table: pa.Table) -> pa.Table:
    winners, losers = table.column("winner").to_pylist(), table.column("loser").to_pylist()
    teams = sorted({*winners, *losers})
    place, won = {team: n for n, team in enumerate(teams)}, np.zeros((len(teams), len(teams)))
    np.add.at(won, ([place[w] for w in winners], [place[x] for x in losers]), table.column("n").to_numpy())
    matches = won.sum(0) + won.sum(1)
    return pa.table({"season": pa.array([table.column("season")[0].as_py()] * len(teams), pa.int32()), "team": teams,
                     "matches": pa.array(matches.astype(np.int64)), "win_chance": 1 / (1 + np.exp(-paired_ratings(won)))})


def team_strength(current: DataFrame) -> DataFrame:
    """Each team's chance against an average one after every season, from whom it beat and lost to so far.

    Results are counted by season, winner and loser first, so each season's fit reads no
    more rows than there are pairs of teams and seasons.
    """
    loser = F.when(F.col("winner") == F.col("team1"), F.col("team2")).when(F.col("winner") == F.col("team2"), F.col("team1"))
    results = current.where((F.col("season") != 0) & (F.col("team1") != F.col("team2"))).select("season", "winner", loser.alias("loser"))
    results = results.where(F.col("loser").isNotNull()).groupBy("season", "winner", "loser").agg(F.count(F.lit(1)).alias("n"))
    seasons = results.select(F.col("season").alias("until")).distinct()
    so_far = results.join(seasons, F.col("season") <= F.col("until")).groupBy(F.col("until").alias("season"), "winner", "loser").agg(F.sum("n").alias("n"))
    return so_far.groupBy("season").applyInArrow(_season_ratings, "season int, team string, matches long, win_chance double")


def run_values(deliveries: DataFrame) -> DataFrame:
    """Runs that each batter added and each bowler saved in first innings, against what the state of play promised.

    A state is the legal balls bowled and wickets fallen before a ball; it is worth the runs
    that innings bring from there on average.  A ball is worth its runs and what it makes of
    the state.
    """
    has_both = Window.partitionBy("match_id")
    legal = not_extra("wides", "noballs").cast("int")
    places = deliveries.where(F.col("inning").isin(1, 2)).groupBy("match_id", "inning", "over", "ball").agg(
        F.sum("total_runs").alias("runs"), F.sum(legal).alias("legal"), F.sum("is_wicket").alias("wickets"), F.count(F.lit(1)).alias("rows"))
    places = places.withColumn("last", F.max("inning").over(has_both)).where("inning = 1 AND last = 2")
    innings = Window.partitionBy("match_id")
    earlier = innings.orderBy("over", "ball").rowsBetween(Window.unboundedPreceding, -1)
    before = {c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("runs", "legal", "wickets")}
    places = places.select("match_id", "over", "ball", "rows", before["legal"].alias("bowled"), before["wickets"].alias("down"),
                           (F.sum("runs").over(innings) - before["runs"]).alias("to_come"))
    worth = places.groupBy("bowled", "down").agg((F.sum(F.col("to_come") * F.col("rows")) / F.sum("rows")).alias("worth"))
    balls = deliveries.where("inning = 1").join(places.select("match_id", "over", "ball", "bowled", "down"), ["match_id", "over", "ball"])
    # Balls of one player that do the same in the same state are added up before they meet the table of states.
    sides = F.inline(F.array(F.struct(F.lit("batting").alias("role"), F.col("batsman").alias("player")), F.struct(F.lit("bowling").alias("role"), F.col("bowler").alias("player"))))
    alike = balls.select(sides, "bowled", "down", (F.col("bowled") + legal).alias("then_bowled"), (F.col("down") + F.col("is_wicket")).alias("then_down"), "total_runs")
    alike = alike.where(F.col("player").isNotNull()).groupBy("role", "player", "bowled", "down", "then_bowled", "then_down").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("total_runs").alias("runs"))
    then = worth.select(F.col("bowled").alias("then_bowled"), F.col("down").alias("then_down"), F.col("worth").alias("then_worth"))
    gained = F.col("runs") + F.col("balls") * (F.coalesce(F.col("then_worth"), F.lit(0.0)) - F.col("worth"))
    return alike.join(worth, ["bowled", "down"]).join(then, ["then_bowled", "then_down"], "left").groupBy("role", "player").agg(
        F.sum("balls").alias("balls"), F.sum(F.when(F.col("role") == "batting", gained).otherwise(-gained)).alias("runs_added"))


def player_ratings(current: DataFrame, deliveries: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Runs per 100 balls to expect of every batsman, off every bowler and at every venue in average company.

    A ball's runs off the bat are the mean of all balls plus the effects of its batsman, bowler
    and venue.  The effects leave the smallest sum of squared errors plus ``penalty`` times their
    own squares, which draws names with few balls towards the average.

    Balls are added up by the pairs of names that met.  Conjugate gradients then solve for all
    effects; each step is one join of the pairs with the effects' table, kept as a checkpoint.
    """
    shared_root(current.sparkSession)
    faced = without_super_overs(deliveries).where(not_extra("wides") & F.col("batsman").isNotNull() & F.col("bowler").isNotNull())
    met = (faced.groupBy("match_id", "batsman", "bowler").agg(F.count(F.lit(1)).alias("balls"), F.sum("batsman_runs").alias("runs"))
           .join(current.select(F.col("id").alias("match_id"), "venue"), "match_id")
           .groupBy("batsman", "bowler", "venue").agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")).checkpoint())
    mean = met.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0
    names = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in ("batsman", "bowler", "venue")]
    pairs = F.array(*[F.struct(a.alias("of"), b.alias("other")) for a in names for b in names if a is not b])
    pairs = met.select(F.inline(pairs), "balls").groupBy("of", "other").agg(F.sum("balls").alias("together")).checkpoint()

    weight = F.col("balls") + F.lit(float(penalty))
    state = met.select(F.explode(F.array(*names)).alias("of"), "balls", "runs").groupBy("of").agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"))
    error = F.col("runs") - mean * F.col("balls")
    state = state.select("of", "balls", F.lit(0.0).alias("effect"), error.alias("error"), (error / weight).alias("step")).checkpoint()
    squares = F.sum(F.col("error") * F.col("error") / weight)
    size = state.agg(squares).first()[0] or 0.0
    enough = size * 1e-20
    while size > enough:
        # What a step changes in the sums of every name: through its own balls, and through those of the names it met.
        others = pairs.join(state.select(F.col("of").alias("other"), "step"), "other").groupBy("of").agg(F.sum(F.col("together") * F.col("step")).alias("others"))
        state = state.join(others, "of").withColumn("change", weight * F.col("step") + F.col("others")).drop("others").checkpoint(eager=False)
        length = size / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = state.select("of", "balls", (F.col("effect") + length * F.col("step")).alias("effect"),
                             (F.col("error") - length * F.col("change")).alias("error"), "step")
        before, size = size, state.agg(squares).first()[0]
        state = state.withColumn("step", F.col("error") / weight + size / before * F.col("step"))
    return state.select("of.kind", "of.name", "balls", (100 * (mean + F.col("effect"))).alias("rate"))

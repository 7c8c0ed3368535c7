"""Scorecards of every match, and the records they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.operators.players import NOT_BOWLER_RUNS, bowler_wicket, not_extra, regular_innings


def match_scorecards(deliveries: DataFrame) -> DataFrame:
    """One row per line of a card: batters with how they got out, bowlers by the scoring conventions, and extras.

    A ball adds to several lines, all in one pass over the balls.
    """
    innings = ["match_id", "inning"]
    none, no_text = F.lit(0), F.lit(None).cast("string")
    out = (F.col("dismissal_kind") != "retired hurt") & (F.col("player_dismissed") != "")
    charged = F.col("total_runs") - F.when(F.col("extras_type").isin(*NOT_BOWLER_RUNS), F.col("extra_runs")).otherwise(0)

    def line(card, player, runs, balls, wickets, kind=no_text, own=1):
        fields = {"card": card, "player": player, "runs": runs, "balls": balls, "wickets": wickets, "kind": kind, "own": F.lit(own)}
        return F.struct(*[c.alias(name) for name, c in fields.items()])

    added = regular_innings(deliveries).select(*innings, F.inline(F.array(
        line(F.lit("batting"), F.col("batsman"), F.col("batsman_runs"), not_extra("wides").cast("int"), none),
        # Who is out may not be the ball's batter; it has a line only if it batted.
        line(F.when(out, "batting"), F.col("player_dismissed"), none, none, none, F.col("dismissal_kind"), own=0),
        line(F.lit("bowling"), F.col("bowler"), charged, not_extra("wides", "noballs").cast("int"), bowler_wicket("official")),
        line(F.lit("extras"), no_text, F.col("extra_runs"), none, none),
    ))).where(F.col("card").isNotNull() & (F.col("player").isNotNull() | (F.col("card") == "extras")))
    sums = [F.sum(c).alias(c) for c in ("runs", "balls", "wickets", "own")]
    # Numbers are summed per kind first; the least text is taken over the few rows left.
    lines = added.groupBy(*innings, "card", "player", "kind").agg(*sums).groupBy(*innings, "card", "player").agg(*sums, F.min("kind").alias("kind"))
    return lines.where(F.col("own") > 0).select(
        *innings, "card", "player", "runs", F.when(F.col("card") != "extras", F.col("balls")).alias("balls"),
        F.when(F.col("card") == "bowling", F.col("wickets")).alias("wickets"),
        F.when(F.col("card") == "batting", F.coalesce("kind", F.lit("not out"))).alias("how_out"))


def record_book(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every innings that holds a record: highest and lowest total, highest score, most wickets.

    Matches without a winner and successful chases cannot be the lowest total.
    """
    innings = ["match_id", "inning"]
    sums = [F.sum(c).cast("long").alias(c) for c in ("runs", "wickets")]

    def share(side: str, name: str, runs: F.Column, wickets: F.Column) -> F.Column:
        return F.struct(F.lit(side).alias("side"), F.col(name).alias("name"), runs.alias("runs"), wickets.alias("wickets"))

    added = regular_innings(deliveries).select(*innings, F.inline(F.array(
        share("team", "batting_team", F.col("total_runs"), F.col("is_wicket")),
        share("batter", "batsman", F.col("batsman_runs"), F.lit(0)),
        share("bowler", "bowler", F.lit(0), bowler_wicket("official")),
    ))).groupBy(*innings, "side", "name").agg(*sums)
    team, bowler = F.col("side") == "team", F.col("side") == "bowler"
    # A total belongs to the whole innings, and to the least name if its balls name several teams.
    lines = added.groupBy(*innings, "side", F.when(~team, F.col("name")).alias("player")).agg(*sums, F.min("name").alias("holder"))
    records = current.select(F.col("id").alias("match_id"), "season", "winner")
    lines = lines.where(F.col("holder").isNotNull()).join(records, "match_id")
    chased = (F.col("inning") == 2) & F.coalesce(F.col("winner") == F.col("holder"), F.lit(False))
    highest = F.when(team, "highest_total").when(bowler, "most_wickets").otherwise("highest_score")
    claims = lines.select("holder", F.when(team, F.col("wickets")).alias("wickets"), "season", *innings, F.inline(F.array(
        F.struct(highest.alias("record"), F.when(bowler, F.col("wickets")).otherwise(F.col("runs")).alias("rank")),
        F.struct(F.when(team & F.col("winner").isNotNull() & ~chased, "lowest_total").alias("record"), (-F.col("runs")).alias("rank")),
    ))).where(F.col("record").isNotNull())
    best = claims.groupBy("record").agg(F.max("rank").alias("rank"))
    value = F.when(F.col("record") == "lowest_total", -F.col("rank")).otherwise(F.col("rank"))
    return claims.join(F.broadcast(best), ["record", "rank"]).select("record", "holder", value.alias("value"), "wickets", "season", *innings)

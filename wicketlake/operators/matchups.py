"""Figures that cut the balls by opponent, phase, dismissal or fielder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions import ratio, round_half_even
from wicketlake.operators.players import NOT_BOWLER_WICKETS, ball_seasons, not_extra, regular_innings

LEGAL = ("wides", "noballs")


def _per_over(runs: str, legal_balls: str) -> F.Column:
    return round_half_even(ratio(runs, F.col(legal_balls) / F.lit(6.0)), 2)


def batter_vs_bowler(deliveries: DataFrame, min_balls: int = 1) -> DataFrame:
    """Balls, runs and dismissals of every batter and bowler who shared ``min_balls`` balls."""
    out = (F.col("player_dismissed") == F.col("batsman")) & ~F.col("dismissal_kind").isin(*NOT_BOWLER_WICKETS)
    return (
        deliveries.where(F.col("batsman").isNotNull() & F.col("bowler").isNotNull())
        .groupBy("batsman", "bowler")
        .agg(F.count(F.lit(1)).alias("balls"), F.sum("batsman_runs").cast("long").alias("runs"), F.count_if(out).alias("dismissals"))
        .where(F.col("balls") >= min_balls)
    )


def bowler_economy_by_phase(deliveries: DataFrame) -> DataFrame:
    """Runs per over of each bowler in overs 1-6, 7-15 and 16-20."""
    over = F.col("over")
    phase = F.when(over.between(1, 6), "powerplay").when(over.between(7, 15), "middle").when(over.between(16, 20), "death")
    return (
        regular_innings(deliveries).where(F.col("bowler").isNotNull())
        .groupBy(F.col("bowler").alias("player"), phase.alias("phase")).agg(
            F.sum("total_runs").cast("long").alias("runs_conceded"), F.count_if(not_extra(*LEGAL)).alias("legal_balls"))
        .where(F.col("phase").isNotNull())
        .withColumn("economy_rate", _per_over("runs_conceded", "legal_balls"))
    )


def dismissal_breakdown(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Dismissals by season, kind and the player credited: the fielder of a run-out, else the bowler."""
    kind = F.col("dismissal_kind")
    player = F.when(kind == "run out", F.col("fielder")).when(~kind.isin(*NOT_BOWLER_WICKETS), F.col("bowler"))
    per_match = (
        deliveries.where(kind != "").groupBy("match_id", "dismissal_kind", F.nullif(player, F.lit("")).alias("player"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return ball_seasons(matches, per_match).groupBy("season", "dismissal_kind", "player").agg(F.sum("n").alias("dismissals"))


def fielding_stats(deliveries: DataFrame) -> DataFrame:
    """Catches, run-outs and stumpings per fielder, those made as a substitute apart."""
    kind = F.col("dismissal_kind")
    own = kind == "caught and bowled"
    named = F.regexp_extract("fielder", r"(?s)^sub \((.*)\)$", 1)
    substitute = ~own & F.col("fielder").rlike(r"(?s)^sub \(.*\)$")
    return (
        deliveries.where(kind.isin("caught", "caught and bowled", "run out", "stumped"))
        .groupBy(F.when(own, F.col("bowler")).when(substitute, named).otherwise(F.col("fielder")).alias("player"),
                 F.coalesce(substitute, F.lit(False)).alias("substitute"))
        .agg(F.count_if(kind.isin("caught", "caught and bowled")).alias("catches"), F.count_if(kind == "run out").alias("run_outs"),
             F.count_if(kind == "stumped").alias("stumpings"))
        .where(F.col("player") != "")
    )


def season_run_rate_trend(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs per over in first and second innings of every season."""
    per_match = regular_innings(deliveries).groupBy("match_id", "inning").agg(
        F.sum("total_runs").alias("r"), F.count_if(not_extra(*LEGAL)).alias("b"))
    return (
        ball_seasons(matches, per_match).groupBy("season", "inning")
        .agg(F.sum("r").cast("long").alias("runs"), F.sum("b").alias("legal_balls"))
        .withColumn("run_rate", _per_over("runs", "legal_balls"))
    )


def umpire_matches(current: DataFrame) -> DataFrame:
    """Matches that each umpire stood in, by season."""
    umpires = F.explode(F.array_distinct(F.array("umpire1", "umpire2"))).alias("umpire")
    return current.select(umpires, "season").where(F.col("umpire").isNotNull()).groupBy("umpire", "season").agg(
        F.count(F.lit(1)).alias("matches"))

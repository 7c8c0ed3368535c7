"""Innings-level relations derived from balls and match records.

Balls are always aggregated to innings or match grain before they meet the
match records, so joins see one row per innings instead of one per ball.
Running totals use windows partitioned by (match, innings), whose size is
bounded by the length of an innings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.operators.players import match_days, not_extra, regular_innings

BALL_COLUMNS = [
    "over", "ball", "batsman", "non_striker", "bowler", "is_super_over", "wide_runs", "bye_runs",
    "legbye_runs", "noball_runs", "penalty_runs", "batsman_runs", "extra_runs", "total_runs",
    "is_wicket", "player_dismissed", "dismissal_kind", "fielder", "extras_type", "match_id", "inning",
    "batting_team", "bowling_team", "ingested_at",
]
MATCH_CONTEXT = [
    "id", "season", "date", "city", "venue", "winner", "toss_winner", "toss_decision", "result",
    "result_margin",
]


def enrich_deliveries(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every ball with its match context; a ball repeats once per match record.

    Balls of a match without a record keep NULL context.  The join is on
    ``match_id``, whose groups are one match's balls, so it does not skew.
    """
    m = matches.select(*MATCH_CONTEXT)
    return deliveries.join(m, deliveries["match_id"] == m["id"], "left").select(
        *[deliveries[c] for c in BALL_COLUMNS], *[m[c] for c in MATCH_CONTEXT]
    )


def innings_totals(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs, wickets and balls per (match, innings, batting team), with season."""
    totals = deliveries.groupBy("match_id", "inning", "batting_team").agg(
        F.sum("total_runs").cast("long").alias("runs"),
        F.sum("is_wicket").cast("long").alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
    )
    seasons = match_days(matches).select(F.col("id").alias("match_id"), "season")
    return totals.join(seasons, "match_id", "left").select(
        "match_id", "inning", "batting_team", "season", "runs", "wickets", "balls"
    )


def batting_order(current: DataFrame) -> DataFrame:
    """Which side batted first: the toss winner if it chose exactly 'bat'."""
    valid = F.col("toss_winner").isNotNull() & (
        (F.col("toss_winner") == F.col("team1")) | (F.col("toss_winner") == F.col("team2"))
    )
    other = F.when(F.col("toss_winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    bats = F.coalesce(F.col("toss_decision") == "bat", F.lit(False))
    first = F.when(valid, F.when(bats, F.col("toss_winner")).otherwise(other))
    second = F.when(valid, F.when(bats, other).otherwise(F.col("toss_winner")))
    return current.select("id", first.alias("batting_first"), second.alias("fielding_first"))


def _innings_pivot(deliveries: DataFrame) -> DataFrame:
    """Per match: runs, wickets, legal balls and batting side of innings 1 and 2.

    Balls are summed per batting side first.  The least name is then taken over
    those few rows, since an aggregate that holds text has to sort its input.
    """
    batted = regular_innings(deliveries).groupBy("match_id", "inning", "batting_team").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_runs").alias("runs"),
        F.sum("is_wicket").alias("wickets"),
        F.count_if(not_extra("wides", "noballs")).alias("legal_balls"),
    )
    aggs = []
    for i in (1, 2):
        here = F.col("inning") == i
        aggs.append(F.min(F.when(here, F.col("batting_team"))).alias(f"bat_{i}"))
        aggs += [
            F.coalesce(F.sum(F.when(here, F.col(c))), F.lit(0)).cast("long").alias(f"{c}_{i}")
            for c in ("rows", "runs", "wickets", "legal_balls")
        ]
    return batted.groupBy("match_id").agg(*aggs)


def derive_results(deliveries: DataFrame) -> DataFrame:
    """Result and margin of each match implied by its innings totals."""
    p = _innings_pivot(deliveries).where((F.col("rows_1") > 0) & (F.col("rows_2") > 0))
    chased = F.col("runs_2") > F.col("runs_1")
    defended = F.col("runs_2") < F.col("runs_1")
    return p.select(
        "match_id", "runs_1", "runs_2", "wickets_2",
        F.when(chased, "wickets").when(defended, "runs").otherwise("tie").alias("result"),
        F.when(chased, 10 - F.col("wickets_2")).when(defended, F.col("runs_1") - F.col("runs_2"))
        .otherwise(0).cast("long").alias("margin"),
        F.when(chased, F.col("bat_2")).when(defended, F.col("bat_1")).alias("winner"),
    )


def result_agreement(current: DataFrame, derived: DataFrame) -> DataFrame:
    """Recorded result and winner against those implied by the balls."""
    rec = current.select(F.col("id").alias("match_id"), F.col("result").alias("recorded_result"),
                         F.col("winner").alias("recorded_winner"))
    der = derived.select("match_id", F.col("result").alias("derived_result"), F.col("winner").alias("derived_winner"))
    j = rec.join(der, "match_id")
    both_tie = (F.col("recorded_result") == "tie") & (F.col("derived_result") == "tie")
    agrees = (F.col("recorded_result") == F.col("derived_result")) & (
        both_tie | (F.col("recorded_winner") == F.col("derived_winner"))
    )
    return j.withColumn("agrees", F.coalesce(agrees, F.lit(False)))


def _positions(deliveries: DataFrame) -> DataFrame:
    """Balls summed per (match, innings, over, ball).

    The partial aggregate runs before the shuffle, so even a match id that
    carries a huge share of junk rows reaches the later windows as at most one
    row per ball position.
    """
    d = regular_innings(deliveries)
    return d.groupBy("match_id", "inning", "over", "ball").agg(
        F.sum("total_runs").cast("long").alias("runs"),
        F.sum("is_wicket").cast("long").alias("wickets"),
        F.count(F.lit(1)).alias("rows"),
    )


def innings_progress(deliveries: DataFrame) -> DataFrame:
    """Running score and wickets per ball position, and the chase target."""
    pos = _positions(deliveries)
    w = Window.partitionBy("match_id", "inning").orderBy("over", "ball").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_total = F.sum(F.when(F.col("inning") == 1, F.col("runs"))).over(Window.partitionBy("match_id"))
    pos = pos.withColumn("first_target", first_total + 1)
    pos = pos.withColumns({"runs_so_far": F.sum("runs").over(w), "wickets_so_far": F.sum("wickets").over(w)})
    target = F.when(F.col("inning") == 2, F.col("first_target")).cast("long")
    return pos.select(
        "match_id", "inning", "over", "ball", "runs_so_far", "wickets_so_far",
        target.alias("target"),
        F.coalesce(F.col("runs_so_far") >= target, F.lit(False)).alias("target_reached"),
    )


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Runs and balls of every stand; the stand number counts earlier wickets."""
    pos = _positions(deliveries)
    before = Window.partitionBy("match_id", "inning").orderBy("over", "ball").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pos = pos.withColumn("stand", F.coalesce(F.sum("wickets").over(before), F.lit(0)).cast("int"))
    return pos.groupBy("match_id", "inning", "stand").agg(
        F.sum("runs").cast("long").alias("runs"), F.sum("rows").cast("long").alias("balls")
    )


EXTRA_KINDS = ("wides", "noballs", "byes", "legbyes", "penalty")


def split_extras(deliveries: DataFrame) -> DataFrame:
    """Each ball's extra runs by kind, and whether its total adds up."""
    kinds = {
        k: F.when(F.coalesce(F.col("extras_type") == k, F.lit(False)), F.col("extra_runs")).otherwise(0).cast("int")
        for k in EXTRA_KINDS
    }
    consistent = F.coalesce(F.col("total_runs") == F.col("batsman_runs") + F.col("extra_runs"), F.lit(False))
    return deliveries.select(
        "match_id", "inning", "over", "ball", "batsman", "bowler",
        *[v.alias(k) for k, v in kinds.items()],
        consistent.alias("consistent"),
    )


def match_summary(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One scorecard line per current record, innings 1 and 2 side by side."""
    p = _innings_pivot(deliveries).withColumnRenamed("match_id", "id")
    card = current.select("id", "season", "date", "venue", "team1", "team2", "winner", "result").join(p, "id", "left")
    zero = {f"{c}_{i}": F.coalesce(F.col(f"{c}_{i}"), F.lit(0)).cast("long")
            for i in (1, 2) for c in ("runs", "wickets", "legal_balls")}
    card = card.withColumns(zero)
    return card.select(
        "id", "season", "date", "venue", "team1", "team2", "winner", "result",
        "bat_1", "runs_1", "wickets_1", "legal_balls_1", "bat_2", "runs_2", "wickets_2", "legal_balls_2",
    )

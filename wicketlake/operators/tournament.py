"""Competition-wide tables: points and standings, champions, records, grounds.

Points tables aggregate balls to (match, batting side, bowling side) before
they meet the match records, and unpivot each innings into a "for" and an
"against" row in one pass.  Rankings are windows over season-and-team rows,
never over balls or matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.functions import after_last_comma, first_in_order, ratio, round_half_even, short_code
from wicketlake.operators.players import not_extra, regular_innings, without_super_overs
from wicketlake.operators.teams import team_matches


def _check_rules(rules: str) -> None:
    if rules not in ("simple", "official"):
        raise ValueError(f"rules must be 'simple' or 'official', not {rules!r}")


def _for_against(per_innings: DataFrame, keys: list[str], runs: str, balls: str) -> DataFrame:
    """Sum runs and balls for and against each team over innings rows."""
    both = per_innings.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("batting_team").alias("team"), F.col(runs).alias("rf"), F.col(balls).alias("bf"),
                         F.lit(0).cast("long").alias("ra"), F.lit(0).cast("long").alias("ba")),
                F.struct(F.col("bowling_team").alias("team"), F.lit(0).cast("long").alias("rf"),
                         F.lit(0).cast("long").alias("bf"), F.col(runs).alias("ra"), F.col(balls).alias("ba")),
            )
        ),
    )
    return both.where(F.col("team").isNotNull()).groupBy(*keys, "team").agg(
        *[F.sum(c).alias(c) for c in ("rf", "bf", "ra", "ba")]
    )


def points_table(
    matches: DataFrame, deliveries: DataFrame | None, rules: str = "simple", by_season: bool = True,
    season: int | None = None,
) -> DataFrame:
    """Season points table (all seasons pooled when ``by_season`` is false).

    ``simple`` takes every cleaned record (a re-sent match counts once per
    record), two points a win, a no-result as a loss, and net run rate from
    every ball.  ``official`` takes one current record per match and leaves
    season 0 out, gives a no-result one point, leaves super overs and
    no-result matches out of the run rate, counts legal balls only, and
    counts an all-out innings as 20 full overs.

    ``season`` restricts the table to one season (``None`` or 0 mean all);
    the filter reaches the scan of the match records.  Without
    ``deliveries`` the net run rate is NULL.
    """
    _check_rules(rules)
    keys = ["season"] if by_season else []
    if season:
        matches = matches.where(F.col("season") == F.lit(int(season)))
    no_balls = deliveries is None
    if no_balls:
        deliveries = matches.sparkSession.createDataFrame(
            [], "match_id bigint, inning int, batting_team string, bowling_team string, total_runs int, "
            "is_wicket int, extras_type string, is_super_over int"
        )
    if rules == "official":
        matches = matches.where(F.col("season") != 0)
    t = team_matches(matches, per_record=True).where(F.col("team").isNotNull())
    base = t.groupBy(*keys, "team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if("won").alias("won"), F.count_if("no_result").alias("no_result")
    )
    if rules == "simple":
        per_side = deliveries.groupBy("match_id", "batting_team", "bowling_team").agg(
            F.sum("total_runs").cast("long").alias("runs"), F.count(F.lit(1)).alias("balls")
        )
        records = matches.select(F.col("id").alias("match_id"), "season")
    else:
        d = regular_innings(without_super_overs(deliveries))
        per_side = d.groupBy("match_id", "inning", "batting_team", "bowling_team").agg(
            F.sum("total_runs").cast("long").alias("runs"),
            F.count_if(not_extra("wides", "noballs")).alias("legal"),
            F.sum("is_wicket").alias("wkts"),
        )
        all_out = F.sum("wkts").over(Window.partitionBy("match_id", "inning")) >= 10
        per_side = per_side.withColumn("balls", F.when(all_out, F.lit(120)).otherwise(F.col("legal")).cast("long"))
        records = matches.where(F.col("winner").isNotNull()).select(F.col("id").alias("match_id"), "season")
    rates = _for_against(per_side.join(records, "match_id"), keys, "runs", "balls")
    table = base.join(rates, [*keys, "team"], "left")
    if rules == "simple":
        nrr = F.coalesce(ratio("rf", F.col("bf") / 6.0), F.lit(0.0)) - F.coalesce(ratio("ra", F.col("ba") / 6.0), F.lit(0.0))
        if no_balls:
            nrr = F.lit(None).cast("double")
        return table.select(
            *keys, "team", "played", "won", (F.col("played") - F.col("won")).alias("lost"),
            (2 * F.col("won")).alias("points"), round_half_even(nrr, 3).alias("nrr"),
        )
    nrr = ratio("rf", F.col("bf") / 6.0) - ratio("ra", F.col("ba") / 6.0)
    return table.select(
        *keys, "team", "played", "won",
        (F.col("played") - F.col("won") - F.col("no_result")).alias("lost"), "no_result",
        (2 * F.col("won") + F.col("no_result")).alias("points"), round_half_even(nrr, 3).alias("nrr"),
    )


def _season_rank(points: DataFrame) -> F.Column:
    w = Window.partitionBy("season").orderBy(F.col("points").desc(), F.col("nrr").desc(), F.col("team").asc())
    return F.row_number().over(w).cast("int")


def standings(points: DataFrame, matches: DataFrame, top: int = 10, qualify: int = 4) -> DataFrame:
    """Every season's table ranked, with no-results and a qualified flag."""
    ranked = points.withColumn("rank", _season_rank(points)).where(F.col("rank") <= top)
    nr = team_matches(matches, per_record=True).groupBy("season", "team").agg(F.count_if("no_result").alias("no_results"))
    return ranked.join(nr, ["season", "team"], "left").select(
        "season", "rank", "team", "played", "won", "lost",
        F.coalesce(F.col("no_results"), F.lit(0)).cast("long").alias("no_results"),
        "points", "nrr", (F.col("rank") <= qualify).alias("qualified"),
    )


def playoff_record(points: DataFrame, qualify: int = 4) -> DataFrame:
    """Seasons in the top ``qualify`` out of seasons played, per team."""
    p = points.where(F.col("season") != 0)
    ranked = p.withColumn("rank", _season_rank(p))
    rec = ranked.groupBy("team").agg(
        F.count(F.lit(1)).alias("seasons_played"), F.count_if(F.col("rank") <= qualify).alias("seasons_qualified")
    )
    return rec.withColumn("qualify_pct", round_half_even(ratio("seasons_qualified", "seasons_played") * 100, 1))


def season_champions(current: DataFrame) -> DataFrame:
    """Winner and loser of each season's last decided match by (date, id)."""
    decided = current.where(
        F.col("date").isNotNull() & (F.col("season") != 0)
        & ((F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2")))
    )
    final = decided.groupBy("season").agg(
        F.max(F.struct("date", "id", "winner", "team1", "team2")).alias("f")
    )
    return final.select(
        "season",
        F.col("f.id").alias("final_id"),
        F.col("f.date").alias("final_date"),
        F.col("f.winner").alias("champion"),
        F.when(F.col("f.winner") == F.col("f.team1"), F.col("f.team2")).otherwise(F.col("f.team1")).alias("runner_up"),
    )


def title_counts(champions: DataFrame, codes: DataFrame) -> DataFrame:
    """Titles per champion with its display code."""
    titles = champions.groupBy(F.col("champion").alias("team")).agg(F.count(F.lit(1)).alias("titles"))
    c = codes.groupBy("team").agg(F.min("code").alias("code"))
    return titles.join(c, "team", "left").select("team", short_code("team", "code").alias("code"), "titles")


def finals_record(champions: DataFrame) -> DataFrame:
    """Finals played, won and lost per team."""
    rows = champions.select(
        F.inline(F.array(
            F.struct(F.col("champion").alias("team"), F.lit(1).alias("w"), F.lit(0).alias("l")),
            F.struct(F.col("runner_up").alias("team"), F.lit(0).alias("w"), F.lit(1).alias("l")),
        ))
    )
    rec = rows.groupBy("team").agg(F.sum("w").cast("long").alias("finals_won"), F.sum("l").cast("long").alias("finals_lost"))
    return rec.select("team", (F.col("finals_won") + F.col("finals_lost")).alias("finals_played"), "finals_won", "finals_lost")


def season_finishes(champions: DataFrame, seasons: DataFrame) -> DataFrame:
    """Champion, runner-up, played or absent for every team and season.

    The grid crosses the distinct team list with the distinct season list, so
    it holds teams x seasons rows whatever the number of matches.
    """
    played = seasons.where(F.col("season") != 0).select("team", "season")
    teams = played.select("team").distinct()
    grid = teams.crossJoin(champions.select("season", "champion", "runner_up"))
    grid = grid.join(played.withColumn("played", F.lit(True)), ["team", "season"], "left")
    finish = (
        F.when(F.col("team") == F.col("champion"), "champion")
        .when(F.col("team") == F.col("runner_up"), "runner-up")
        .when(F.col("played"), "played")
        .otherwise("absent")
    )
    return grid.select("team", "season", finish.alias("finish"))


def season_report(current: DataFrame, champions: DataFrame, table: DataFrame, caps: DataFrame) -> DataFrame:
    """One line per season: matches, champion, runner-up, table topper, caps."""
    counts = current.where(F.col("season") != 0).groupBy("season").agg(F.count(F.lit(1)).alias("matches"))
    topper = table.where(F.col("rank") == 1).select("season", F.col("team").alias("table_topper"))
    return (
        counts.join(champions.select("season", "champion", "runner_up"), "season", "left")
        .join(topper, "season", "left")
        .join(caps, "season", "left")
        .select("season", "matches", "champion", "runner_up", "table_topper",
                "orange_player", "orange_runs", "purple_player", "purple_wickets")
    )


def overview(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Headline numbers of the competition in one row.

    Two global aggregates, one over records and one over balls, each a single
    row, are put side by side.
    """
    m = matches.select("season", F.posexplode(F.array("team1", "team2")).alias("pos", "team")).agg(
        F.count_if(F.col("pos") == 0).alias("matches"),
        F.countDistinct("season").alias("seasons"),
        F.min(F.when(F.col("season") != 0, F.col("season"))).alias("first_season"),
        F.max(F.when(F.col("season") != 0, F.col("season"))).alias("last_season"),
        F.countDistinct("team").alias("teams"),
    )
    d = deliveries.agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).cast("long").alias("runs"),
        F.coalesce(F.sum("is_wicket"), F.lit(0)).cast("long").alias("wickets"),
        F.count_if(F.col("batsman_runs") == 6).alias("sixes"),
        F.count_if(F.col("batsman_runs") == 4).alias("fours"),
    )
    return m.crossJoin(d)


def matches_per_season(matches: DataFrame) -> DataFrame:
    return matches.groupBy("season").agg(F.count(F.lit(1)).alias("matches"))


def toss_decisions(matches: DataFrame) -> DataFrame:
    """Count and share of each exact toss decision text."""
    known = matches.where(F.col("toss_decision").isNotNull())
    counts = known.groupBy("toss_decision").agg(F.count(F.lit(1)).alias("matches"))
    total = known.agg(F.count(F.lit(1)).alias("total"))
    return counts.crossJoin(total).select(
        "toss_decision", "matches", round_half_even(ratio("matches", "total") * 100, 1).alias("share")
    )


def toss_conversion(matches: DataFrame) -> DataFrame:
    """Share of all records won by the toss winner."""
    c = matches.agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.coalesce(F.col("winner") == F.col("toss_winner"), F.lit(False))).alias("toss_winner_won"),
    )
    return c.withColumn("pct", round_half_even(ratio("toss_winner_won", "matches") * 100, 1))


def result_breakdown(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("result").isNotNull()).groupBy("result").agg(F.count(F.lit(1)).alias("matches"))


def bat_first_vs_chase(matches: DataFrame) -> DataFrame:
    """Shares of decided records won batting first ('runs') and chasing."""
    c = matches.where(F.col("result").isin("runs", "wickets")).agg(
        F.count(F.lit(1)).alias("decided"),
        F.count_if(F.col("result") == "runs").alias("r"),
        F.count_if(F.col("result") == "wickets").alias("w"),
    )
    return c.select(
        "decided",
        round_half_even(ratio("r", "decided") * 100, 1).alias("bat_first_pct"),
        round_half_even(ratio("w", "decided") * 100, 1).alias("chase_pct"),
    )


def top_venues(matches: DataFrame, k: int = 10) -> DataFrame:
    counts = matches.where(F.col("venue").isNotNull()).groupBy("venue").agg(F.count(F.lit(1)).alias("matches"))
    order = [F.col("matches").desc(), F.col("venue").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "venue", "matches")


def venue_city(matches: DataFrame) -> DataFrame:
    v = matches.where(F.col("venue").isNotNull()).select("venue").distinct()
    return v.select("venue", after_last_comma("venue").alias("city"))


def _innings_one_two(deliveries: DataFrame) -> DataFrame:
    d = regular_innings(deliveries)
    first = F.col("inning") == 1
    return d.groupBy("match_id").agg(
        F.count_if(first).alias("first_rows"),
        F.sum(F.when(first, F.col("total_runs"))).cast("long").alias("first_runs"),
        F.sum("total_runs").cast("long").alias("runs"),
        F.count_if(not_extra("wides", "noballs")).alias("legal"),
    )


def venue_scoring(current: DataFrame, deliveries: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Mean first-innings score and runs per over at each ground, with a band label.

    Without ``bands`` the label is NULL.
    """
    per_match = _innings_one_two(deliveries).join(
        current.select(F.col("id").alias("match_id"), "venue"), "match_id"
    )
    has_first = F.col("first_rows") > 0
    v = per_match.groupBy("venue").agg(
        F.count_if(has_first).alias("first_innings"),
        F.avg(F.when(has_first, F.col("first_runs"))).alias("avg_first"),
        F.sum("runs").alias("runs"),
        F.sum("legal").alias("legal"),
    ).where(F.col("first_innings") > 0)
    v = v.select(
        "venue", "first_innings",
        round_half_even("avg_first", 2).alias("avg_first_innings"),
        round_half_even(ratio("runs", F.col("legal") / 6.0), 2).alias("runs_per_over"),
    )
    if bands is None:
        return v.withColumn("band", F.lit(None).cast("string"))
    b = bands.select("band", "low_score", "high_score")
    inside = (F.col("avg_first_innings") >= F.col("low_score")) & (
        F.col("high_score").isNull() | (F.col("avg_first_innings") < F.col("high_score"))
    )
    labelled = v.join(b, inside, "left")
    return labelled.groupBy("venue", "first_innings", "avg_first_innings", "runs_per_over").agg(
        F.max_by("band", "low_score").alias("band")
    )


def first_innings_totals(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs of every first innings, with the ground and season of its current record."""
    totals = deliveries.where(F.col("inning") == 1).groupBy("match_id").agg(F.sum("total_runs").cast("long").alias("total"))
    return totals.join(current.select(F.col("id").alias("match_id"), "venue", "season"), "match_id")


def season_summaries(totals: DataFrame, size: int = 2000) -> DataFrame:
    """A mergeable quantile sketch of the first-innings totals of every ground and season.

    ``size`` is the sketch's: at 2000 ranks are off by far less than 1%, however many
    sketches are merged, and fewer totals than that are kept exactly.
    """
    return totals.where((F.col("season") != 0) & F.col("total").isNotNull()).groupBy("venue", "season").agg(
        F.count(F.lit(1)).alias("innings"), F.kll_sketch_agg_bigint("total", size).alias("sketch"))


def venue_score_spans(summaries: DataFrame, size: int = 2000) -> DataFrame:
    """Low, usual and high first-innings total of every ground over every span of its seasons.

    Only :func:`season_summaries` is read, whose rows are bounded by grounds and seasons.
    """
    ends = summaries.select("venue", F.col("season").alias("last_season"))
    spans = summaries.select("venue", F.col("season").alias("first_season")).join(ends, "venue").where("first_season <= last_season")
    inside = spans.join(summaries, "venue").where("season BETWEEN first_season AND last_season")
    merged = inside.groupBy("venue", "first_season", "last_season").agg(
        F.sum("innings").alias("innings"), F.kll_merge_agg_bigint("sketch", size).alias("sketch"))
    ranks = {"p10_runs": 0.1, "median_runs": 0.5, "p90_runs": 0.9}
    return merged.select("venue", "first_season", "last_season", "innings",
                         *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(r)).alias(name) for name, r in ranks.items()])


def first_innings_quantiles(current: DataFrame, deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of first-innings totals per ground.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    busy ground is summarised map-side; rank error is at most n / accuracy.
    """
    per_match = first_innings_totals(current, deliveries)
    q = per_match.groupBy("venue").agg(
        F.count(F.lit(1)).alias("innings"),
        F.percentile_approx("total", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("venue", "innings", F.col("q")[0].alias("median_runs"), F.col("q")[1].alias("p90_runs"))


def innings_lines(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per innings with its sides, runs and wickets, and its match's season, winner and result."""
    # Balls are summed per pair of sides first; the least names are taken over the few rows left.
    pairs = regular_innings(deliveries).groupBy("match_id", "inning", "batting_team", "bowling_team").agg(
        F.sum("total_runs").alias("runs"), F.sum("is_wicket").alias("wickets")
    )
    inn = pairs.groupBy("match_id", "inning").agg(
        F.sum("runs").cast("long").alias("runs"),
        F.sum("wickets").cast("long").alias("wickets"),
        F.min("batting_team").alias("team"),
        F.min("bowling_team").alias("opponent"),
    )
    rec = current.select(F.col("id").alias("match_id"), "season", "winner", "result")
    return inn.join(rec, "match_id")


def score_records(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Highest and lowest innings per team, with wickets, opponent and season."""
    lines = innings_lines(current, deliveries).where(F.col("team").isNotNull())
    payload = ["runs", "wickets", "opponent", "season", "match_id"]
    won_chase = (F.col("inning") == 2) & F.coalesce(F.col("winner") == F.col("team"), F.lit(False))
    best = lines.groupBy("team").agg(
        first_in_order(payload, [-F.col("runs"), F.col("wickets"), F.col("match_id"), F.col("inning")]).alias("h"),
        first_in_order(payload, [F.col("runs"), -F.col("wickets"), F.col("match_id"), F.col("inning")],
                       F.col("winner").isNotNull() & ~won_chase).alias("l"),
    )
    return best.select(
        "team",
        *[F.col(f"h.{c}").alias(f"high_{c}") for c in payload],
        *[F.col(f"l.{c}").alias(f"low_{c}") for c in payload],
    )


def total_records(records: DataFrame) -> DataFrame:
    """The highest and the lowest innings of all teams in one row, from :func:`score_records`."""
    fields = ("runs", "wickets", "opponent", "season", "match_id")
    best = records.agg(
        first_in_order(["team", *[f"high_{c}" for c in fields]],
                       [-F.col("high_runs"), F.col("high_wickets"), F.col("high_match_id")]).alias("high"),
        # A team may lack a lowest innings; such teams come last.
        first_in_order(["team", *[f"low_{c}" for c in fields]],
                       [F.col("low_runs").isNull(), F.col("low_runs"), -F.col("low_wickets"), F.col("low_match_id")]).alias("low"),
    )
    return best.select(*[
        column for side in ("high", "low")
        for column in (F.col(f"{side}.team").alias(f"{side}_team"), *[F.col(f"{side}.{side}_{c}").alias(f"{side}_{c}") for c in fields])
    ])


def chase_records(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Highest successful chase and lowest total defended, in one aggregate."""
    lines = innings_lines(current, deliveries)
    wins = F.coalesce(F.col("winner") == F.col("team"), F.lit(False))
    chase = (F.col("inning") == 2) & (F.col("result") == "wickets") & wins
    defend = (F.col("inning") == 1) & (F.col("result") == "runs") & wins
    payload = [F.col(c) for c in ("runs", "team", "opponent", "season", "match_id")]
    best = lines.agg(
        F.min(F.when(chase, F.struct((-F.col("runs")).alias("k0"), F.col("match_id").alias("k1"), *payload))).alias("c"),
        F.min(F.when(defend, F.struct(F.col("runs").alias("k0"), F.col("match_id").alias("k1"), *payload))).alias("d"),
    )
    cols = ("runs", "team", "opponent", "season", "match_id")
    return best.select(
        *[F.col(f"c.{c}").alias(f"chase_{c}") for c in cols],
        *[F.col(f"d.{c}").alias(f"defend_{c}") for c in cols],
    )

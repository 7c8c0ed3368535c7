"""Batting and bowling figures per player.

Each figure is one grouped aggregate with conditional counts, so Spark does a
partial aggregate in every task before the shuffle; a prolific player's balls
are combined map-side and never gather in one task.  ``rules`` picks the
long-standing dashboard formulas (``"simple"``) or cricket's scoring conventions
(``"official"``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.functions import first_in_order, ratio, round_half_even

# Dismissals a bowler is not credited with under the scoring conventions.
NOT_BOWLER_WICKETS = ("run out", "retired hurt", "retired out", "obstructing the field")
# Extras not charged to the bowler under the scoring conventions.
NOT_BOWLER_RUNS = ("byes", "legbyes", "penalty")

BATTING_MEASURES = ("total_runs", "balls_faced", "fours", "sixes", "matches", "strike_rate", "average")


def _check_rules(rules: str) -> None:
    if rules not in ("simple", "official"):
        raise ValueError(f"rules must be 'simple' or 'official', not {rules!r}")


def not_extra(*kinds: str) -> F.Column:
    """True unless ``extras_type`` is one of ``kinds``; NULL counts as true."""
    return ~F.coalesce(F.col("extras_type").isin(*kinds), F.lit(False))


def regular_innings(deliveries: DataFrame) -> DataFrame:
    """Innings 1 and 2 only; super-over innings are left out."""
    return deliveries.where(F.col("inning").isin(1, 2))


def without_super_overs(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(~F.coalesce(F.col("is_super_over") == 1, F.lit(False)))


def batting_stats(deliveries: DataFrame, rules: str = "simple") -> DataFrame:
    """Career batting per player.

    ``simple``: every row of the batsman is a ball faced and the average is
    runs per match.  ``official``: super overs are left out, wides are not
    balls faced, and the average is runs per dismissal (NULL if never out).
    """
    _check_rules(rules)
    d = deliveries if rules == "simple" else without_super_overs(deliveries)
    balls = F.count(F.lit(1)) if rules == "simple" else F.count_if(not_extra("wides"))
    stats = (
        d.where(F.col("batsman").isNotNull())
        .groupBy(F.col("batsman").alias("player"))
        .agg(
            F.sum("batsman_runs").cast("long").alias("total_runs"),
            balls.alias("balls_faced"),
            F.count_if(F.col("batsman_runs") == 4).alias("fours"),
            F.count_if(F.col("batsman_runs") == 6).alias("sixes"),
            F.countDistinct("match_id").alias("matches"),
        )
    )
    strike_rate = round_half_even(ratio("total_runs", "balls_faced") * 100, 2)
    if rules == "simple":
        return stats.withColumns(
            {"strike_rate": strike_rate, "average": round_half_even(ratio("total_runs", "matches"), 2)}
        )
    outs = (
        d.where(F.col("dismissal_kind") != "retired hurt")
        .groupBy(F.col("player_dismissed").alias("player"))
        .agg(F.count(F.lit(1)).alias("dismissals"))
    )
    stats = stats.join(outs, "player", "left").withColumn(
        "dismissals", F.coalesce(F.col("dismissals"), F.lit(0)).cast("long")
    )
    return stats.select(
        "player", "total_runs", "balls_faced", "fours", "sixes", "matches", "dismissals",
        strike_rate.alias("strike_rate"),
        round_half_even(ratio("total_runs", "dismissals"), 2).alias("average"),
    )


def bowling_stats(deliveries: DataFrame, rules: str = "simple") -> DataFrame:
    """Career bowling per player.

    ``simple``: every run is conceded, every wicket ball credited, and
    ``overs_bowled`` is legal balls / 6.  ``official``: super overs are left
    out, byes, leg-byes and penalties are not charged, run-outs and
    retirements are not credited, and legal balls are reported as a count.
    """
    _check_rules(rules)
    d = deliveries if rules == "simple" else without_super_overs(deliveries)
    legal = F.count_if(not_extra("wides", "noballs"))
    if rules == "simple":
        runs = F.sum("total_runs")
        wickets = F.count_if(F.col("is_wicket") == 1)
    else:
        charged = F.col("total_runs") - F.when(
            F.col("extras_type").isin(*NOT_BOWLER_RUNS), F.col("extra_runs")
        ).otherwise(0)
        runs = F.sum(charged)
        wickets = F.count_if((F.col("is_wicket") == 1) & ~F.col("dismissal_kind").isin(*NOT_BOWLER_WICKETS))
    stats = (
        d.where(F.col("bowler").isNotNull())
        .groupBy(F.col("bowler").alias("player"))
        .agg(
            runs.cast("long").alias("runs_conceded"),
            legal.alias("legal_balls"),
            wickets.alias("wickets"),
            F.countDistinct("match_id").alias("matches"),
        )
    )
    overs = F.col("legal_balls") / F.lit(6.0)
    economy = round_half_even(ratio("runs_conceded", overs), 2)
    average = round_half_even(ratio("runs_conceded", "wickets"), 2)
    if rules == "simple":
        return stats.select(
            "player", "runs_conceded", overs.alias("overs_bowled"), "wickets", "matches",
            economy.alias("economy_rate"), average.alias("bowling_average"),
        )
    return stats.select(
        "player", "runs_conceded", "legal_balls", "wickets", "matches",
        economy.alias("economy_rate"), average.alias("bowling_average"),
    )


def _ranked_top(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based ``rank``.

    The limit runs as a per-task top-k followed by one merge of k rows per
    task, so no full sort happens; the rank is numbered on those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_batters(batting: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest run scorers, ties broken by name."""
    top = _ranked_top(batting, [F.col("total_runs").desc(), F.col("player").asc()], k)
    return top.select("rank", *batting.columns)


def top_bowlers(bowling: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading wicket takers among bowlers with a wicket."""
    top = _ranked_top(bowling.where(F.col("wickets") > 0), [F.col("wickets").desc(), F.col("player").asc()], k)
    return top.select("rank", *bowling.columns)


def batter_innings(deliveries: DataFrame) -> DataFrame:
    """One line per batter and innings: runs, balls, boundaries, out or not.

    Balls are summed per batting side before the least team name is taken, so
    that they are hashed instead of sorted.
    """
    d = regular_innings(deliveries)
    lines = (
        d.where(F.col("batsman").isNotNull())
        .groupBy("match_id", "inning", "batsman", "batting_team")
        .agg(
            F.sum("batsman_runs").alias("runs"),
            F.count_if(not_extra("wides")).alias("balls"),
            F.count_if(F.col("batsman_runs") == 4).alias("fours"),
            F.count_if(F.col("batsman_runs") == 6).alias("sixes"),
        )
        .groupBy("match_id", "inning", "batsman")
        .agg(
            F.min("batting_team").alias("batting_team"),
            *[F.sum(c).cast("long").alias(c) for c in ("runs", "balls", "fours", "sixes")],
        )
    )
    outs = (
        d.where((F.col("dismissal_kind") != "retired hurt") & (F.col("player_dismissed") != ""))
        .select("match_id", "inning", F.col("player_dismissed").alias("batsman"))
        .distinct()
        .withColumn("out", F.lit(True))
    )
    return lines.join(outs, ["match_id", "inning", "batsman"], "left").select(
        "match_id", "inning", "batsman", "batting_team", "runs", "balls", "fours", "sixes",
        F.coalesce(F.col("out"), F.lit(False)).alias("out"),
    )


def match_days(matches: DataFrame) -> DataFrame:
    """Per match id: the greatest date and greatest season among its records."""
    return matches.groupBy("id").agg(F.max("date").alias("match_date"), F.max("season").alias("season"))


def batting_milestones(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fifties, hundreds and best score per batter, with the latest team.

    The latest innings is ordered by match date (a missing date ranks lowest),
    then match id, then inning; ``max_by`` over that key is a plain aggregate,
    so a player's innings never need to meet in one window partition.
    """
    innings = (
        regular_innings(deliveries)
        .where(F.col("batsman").isNotNull())
        .groupBy("match_id", "inning", "batsman", "batting_team")
        .agg(F.sum("batsman_runs").alias("score"))
        .groupBy("match_id", "inning", "batsman")
        .agg(F.sum("score").cast("long").alias("score"), F.min("batting_team").alias("team"))
    )
    days = match_days(matches).select(F.col("id").alias("match_id"), "match_date")
    innings = innings.join(days, "match_id", "left")
    latest_key = F.struct(
        F.col("match_date").isNotNull(), F.coalesce(F.col("match_date"), F.lit("0001-01-01").cast("date")),
        F.col("match_id"), F.col("inning"),
    )
    return innings.groupBy(F.col("batsman").alias("player")).agg(
        F.count(F.lit(1)).alias("innings"),
        F.count_if(F.col("score").between(50, 99)).alias("fifties"),
        F.count_if(F.col("score") >= 100).alias("hundreds"),
        F.max("score").alias("best"),
        F.max_by("team", latest_key).alias("team"),
    )


def bowler_wicket(rules: str) -> F.Column:
    """What a ball adds to its bowler's wickets; ``official`` leaves out those no bowler is credited with."""
    _check_rules(rules)
    if rules == "simple":
        return F.col("is_wicket")
    return ((F.col("is_wicket") == 1) & ~F.col("dismissal_kind").isin(*NOT_BOWLER_WICKETS)).cast("int")


def tallies(deliveries: DataFrame, rules: str = "simple") -> DataFrame:
    """Two rows a ball: the batter's runs (``bats``) and the bowler's wickets as ``n``, with player and team.

    Both sides come from one pass over the balls.
    """
    return deliveries.select("match_id", F.inline(F.array(
        F.struct(F.lit(True).alias("bats"), F.col("batting_team").alias("team"), F.col("batsman").alias("player"), F.col("batsman_runs").alias("n")),
        F.struct(F.lit(False).alias("bats"), F.col("bowling_team").alias("team"), F.col("bowler").alias("player"), bowler_wicket(rules).alias("n")),
    )))


def bowler_wickets(rules: str) -> F.Column:
    """Wickets of a group of balls; ``official`` leaves out those no bowler is credited with."""
    _check_rules(rules)
    if rules == "simple":
        return F.sum("is_wicket").cast("long")
    return F.count_if((F.col("is_wicket") == 1) & ~F.col("dismissal_kind").isin(*NOT_BOWLER_WICKETS))


def bowling_hauls(deliveries: DataFrame, rules: str = "simple") -> DataFrame:
    """Four-wicket and five-plus-wicket innings per bowler, and the best haul."""
    spells = (
        regular_innings(deliveries)
        .where(F.col("bowler").isNotNull())
        .groupBy("match_id", "inning", "bowler")
        .agg(bowler_wickets(rules).alias("wickets"))
    )
    return spells.groupBy(F.col("bowler").alias("player")).agg(
        F.count_if(F.col("wickets") == 4).alias("four_wicket_hauls"),
        F.count_if(F.col("wickets") >= 5).alias("five_wicket_hauls"),
        F.max("wickets").alias("best_wickets"),
    )


def player_profile(
    batting: DataFrame, milestones: DataFrame, bowling: DataFrame, hauls: DataFrame, player: str
) -> DataFrame:
    """One player's card; the filter on the name reaches every scan."""
    def pick(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.where(F.col("player") == F.lit(player)).select("player", *cols)

    parts = [
        pick(batting, ["total_runs", "balls_faced", "strike_rate", "average"]),
        pick(milestones, ["fifties", "hundreds", "best"]),
        pick(bowling, ["wickets", "economy_rate", "bowling_average"]),
        pick(hauls, ["four_wicket_hauls", "five_wicket_hauls"]),
    ]
    card = parts[0]
    for part in parts[1:]:
        card = card.join(part, "player", "full_outer")
    return card


def ball_seasons(matches: DataFrame, per_match: DataFrame) -> DataFrame:
    """Attach each match's season (greatest over its records) to match-grain rows.

    Rows of matches without a record are left out.  Callers aggregate balls to
    match grain first, so this join never sees single balls.
    """
    seasons = match_days(matches).select(F.col("id").alias("match_id"), "season")
    return per_match.join(seasons, "match_id", "inner")


def player_seasons(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs per batter and season; a season without balls has no row."""
    per_match = (
        deliveries.where(F.col("batsman").isNotNull())
        .groupBy("match_id", F.col("batsman").alias("player"))
        .agg(F.sum("batsman_runs").alias("runs"))
    )
    return (
        ball_seasons(matches, per_match)
        .groupBy("player", "season")
        .agg(F.sum("runs").cast("long").alias("runs"))
    )


def batting_correlation(batting: DataFrame) -> DataFrame:
    """Pearson r for every ordered pair of the seven batting measures.

    Each player row is unpivoted into its 28 unordered measure pairs, and one
    grouped aggregate computes the co-moments per pair over the players where
    both values are present; r is NULL for fewer than two such players or a
    constant measure, 1 on the diagonal otherwise, and mirrored across it.
    """
    m = BATTING_MEASURES
    pairs = [(x, y) for i, x in enumerate(m) for y in m[i:]]
    unpivoted = batting.select(F.inline(F.array(*[
        F.struct(F.lit(x).alias("a"), F.lit(y).alias("b"), F.col(x).cast("double").alias("u"), F.col(y).cast("double").alias("v"))
        for x, y in pairs
    ])))
    mom = unpivoted.groupBy("a", "b").agg(
        F.regr_count("v", "u").alias("n"), F.regr_sxy("v", "u").alias("sxy"),
        F.regr_sxx("v", "u").alias("sxx"), F.regr_syy("v", "u").alias("syy"),
    )
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(defined, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(F.col("a") == F.col("b"), F.when(defined, F.lit(1.0))).otherwise(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    both = mom.select("a", "b", r.alias("r"))
    mirrored = both.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "r")
    return both.unionByName(mirrored).select(F.col("a").alias("x"), F.col("b").alias("y"), "r")


def season_caps(matches: DataFrame, deliveries: DataFrame, rules: str = "simple") -> DataFrame:
    """Each season's top run scorer and top wicket taker, ties to the least name.

    A season whose balls name no batter or no bowler has NULL in their columns.
    """
    deliveries = deliveries if rules == "simple" else without_super_overs(deliveries)
    per_match = tallies(deliveries, rules).groupBy("match_id", "bats", "player").agg(F.sum("n").alias("n"))
    totals = ball_seasons(matches, per_match).where(F.col("season") != 0).groupBy("season", "bats", "player").agg(F.sum("n").cast("long").alias("n"))

    def leader(side: F.Column) -> F.Column:
        return first_in_order(["player", "n"], [-F.col("n"), F.col("player")], side & F.col("player").isNotNull())

    best = totals.groupBy("season").agg(leader(F.col("bats")).alias("orange"), leader(~F.col("bats")).alias("purple"))
    return best.select(
        "season", F.col("orange.player").alias("orange_player"), F.col("orange.n").alias("orange_runs"),
        F.col("purple.player").alias("purple_player"), F.col("purple.n").alias("purple_wickets"),
    )


def team_leaders(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each team's top scorer, top wicket taker and best individual season."""
    keys = ["bats", "team", "player"]
    per_match = tallies(deliveries).where(F.col("team").isNotNull()).groupBy("match_id", *keys).agg(F.sum("n").alias("n"))
    # Balls of a match without a record have no season, but count for careers.
    seasons = match_days(matches).select(F.col("id").alias("match_id"), "season")
    by_season = per_match.join(seasons, "match_id", "left").groupBy(*keys, "season").agg(F.sum("n").cast("long").alias("n"))
    careers = by_season.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("total"),
        first_in_order(["season", "n"], [-F.col("n"), F.col("season")], F.col("season").isNotNull()).alias("best"),
    ).select(*keys, "total", "best.season", "best.n")
    bats, named = F.col("bats"), F.col("player").isNotNull()
    career_order = [-F.col("total"), F.col("player")]
    leaders = careers.groupBy("team").agg(
        first_in_order(["player", "total"], career_order, bats & named).alias("scorer"),
        first_in_order(["player", "total"], career_order, ~bats & named).alias("taker"),
        first_in_order(["player", "season", "n"], [-F.col("n"), F.col("player"), F.col("season")],
                       bats & named & F.col("season").isNotNull()).alias("best"),
    )
    return leaders.select(
        "team", F.col("scorer.player").alias("top_scorer"), F.col("scorer.total").alias("top_scorer_runs"),
        F.col("taker.player").alias("top_wicket_taker"), F.col("taker.total").alias("top_wickets"),
        F.col("best.player").alias("best_season_player"), F.col("best.season").alias("best_season"),
        F.col("best.n").alias("best_season_runs"),
    )


def distinct_batters_approx(matches: DataFrame, deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct batters per season with balls (0 when none has a name).

    Balls shrink to distinct (match, batter) pairs with a map-side partial
    aggregate, the pairs meet the match seasons on ``match_id``, and a
    HyperLogLog++ sketch per season is merged from per-task partial sketches,
    so no exact distinct count per season is ever gathered in one task.
    """
    pairs = deliveries.select("match_id", "batsman").distinct()
    named = F.when(F.col("batsman").isNotNull(), F.col("batsman"))
    return (
        ball_seasons(matches, pairs)
        .groupBy("season")
        .agg(F.approx_count_distinct(named, rsd).cast("double").alias("approx_batters"))
    )

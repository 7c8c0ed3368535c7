"""Team records built on one unpivot of the match records.

``team_matches`` turns each record into one row per side, which replaces
every per-team loop by a grouped aggregate.  Grids of team pairs are built
only over the distinct team list, whose size is the number of teams, never
the number of matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.functions import first_in_order, ratio, round_half_even


def sides(matches: DataFrame, per_record: bool = False) -> DataFrame:
    """Two rows per record, ``team`` and ``opponent`` swapped, with all columns.

    With ``per_record`` a record naming one team twice gives a single row, so
    counts of "records where the team is team1 or team2" count it once.
    """
    one = F.struct(F.col("team1").alias("team"), F.col("team2").alias("opponent"))
    two = F.struct(F.col("team2").alias("team"), F.col("team1").alias("opponent"))
    both = F.array(one, two)
    return matches.select("*", F.inline(F.array_distinct(both) if per_record else both))


def _is(c: str, other: str) -> F.Column:
    return F.coalesce(F.col(c) == F.col(other), F.lit(False))


def team_matches(matches: DataFrame, per_record: bool = False) -> DataFrame:
    """One row per record and side with won, won_toss and no_result flags.

    ``per_record`` is as in :func:`sides`.
    """
    return sides(matches, per_record).select(
        "id", "team", "opponent", "season", "date", "venue",
        _is("winner", "team").alias("won"),
        _is("toss_winner", "team").alias("won_toss"),
        F.col("winner").isNull().alias("no_result"),
    )


def team_stats(matches: DataFrame) -> DataFrame:
    """Played, wins, losses (a no-result is a loss), win % and toss record."""
    t = team_matches(matches, per_record=True).where(F.col("team").isNotNull())
    stats = t.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if("won").alias("wins"),
        F.count_if("won_toss").alias("toss_wins"),
        F.count_if(F.col("won_toss") & F.col("won")).alias("toss_and_match_wins"),
    )
    return stats.select(
        "team", "matches_played", "wins",
        (F.col("matches_played") - F.col("wins")).alias("losses"),
        round_half_even(ratio("wins", "matches_played") * 100, 2).alias("win_pct"),
        "toss_wins", "toss_and_match_wins",
    )


def top_teams(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` teams with the best win %, ties to more wins, then name."""
    order = [F.col("win_pct").desc(), F.col("wins").desc(), F.col("team").asc()]
    top = stats.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select("rank", *stats.columns)


def team_seasons(matches: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Played and won per team and season it played in.

    With ``fill_gaps`` a team also gets 0/0 rows for the seasons it missed
    between its first and last season (season 0, an unreadable date, is not
    part of that range); the range is expanded per team from two numbers.
    """
    seasons = (
        team_matches(matches)
        .where(F.col("team").isNotNull())
        .groupBy("team", "season")
        .agg(F.count(F.lit(1)).alias("played"), F.count_if("won").alias("won"))
    )
    if not fill_gaps:
        return seasons
    span = seasons.where(F.col("season") != 0).groupBy("team").agg(
        F.min("season").alias("lo"), F.max("season").alias("hi")
    )
    every = span.select("team", F.explode(F.sequence("lo", "hi")).alias("season"))
    filled = every.join(seasons, ["team", "season"], "left").fillna(0, ["played", "won"])
    return filled.unionByName(seasons.where(F.col("season") == 0))


def team_list(matches: DataFrame) -> DataFrame:
    t = team_matches(matches)
    return t.where(F.col("team").isNotNull()).select("team").distinct()


def _met(matches: DataFrame) -> DataFrame:
    pairs = team_matches(matches).where(F.col("team") != F.col("opponent"))
    return pairs.groupBy("team", "opponent").agg(F.count(F.lit(1)).alias("played"), F.count_if("won").alias("won"))


def _with_rates(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "team", "opponent", "played", "won",
        (F.col("played") - F.col("won")).alias("lost"),
        F.coalesce(round_half_even(ratio("won", "played") * 100, 1), F.lit(0.0)).alias("win_pct"),
    )


def met_opponents(matches: DataFrame) -> DataFrame:
    """The rows of :func:`head_to_head` for pairs that met, without building the grid."""
    return _with_rates(_met(matches))


def head_to_head(matches: DataFrame, decided_only: bool = False) -> DataFrame:
    """Every ordered pair of different teams, zeros for pairs that never met.

    The pair grid is the distinct team list crossed with itself, so its size
    is bounded by the number of teams squared; match counts are aggregated
    before they meet the grid.  With ``decided_only`` records without a
    winner are left out of the counts.
    """
    teams = team_list(matches)
    if decided_only:
        matches = matches.where(F.col("winner").isNotNull())
    grid = teams.crossJoin(teams.select(F.col("team").alias("opponent"))).where(
        F.col("team") != F.col("opponent")
    )
    return _with_rates(grid.join(_met(matches), ["team", "opponent"], "left").fillna(0, ["played", "won"]))


def toss_impact(current: DataFrame) -> DataFrame:
    """How each team's toss results line up with its match results."""
    s = sides(current, per_record=True).where(F.col("team").isNotNull())
    counts = s.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(_is("toss_winner", "team") & _is("winner", "team")).alias("toss_and_match"),
        F.count_if(_is("toss_winner", "team") & _is("winner", "opponent")).alias("toss_only"),
        F.count_if(_is("toss_winner", "opponent") & _is("winner", "team")).alias("match_only"),
    )
    pct = {f"{c}_pct": round_half_even(ratio(c, "played") * 100, 1) for c in ("toss_and_match", "toss_only", "match_only")}
    return counts.withColumns(pct)


def rivalries(h2h: DataFrame) -> DataFrame:
    """Best, worst and most played opponent of each team, and level rivalries."""
    met = h2h.where(F.col("played") > 0)
    agg = met.groupBy("team").agg(
        first_in_order(["opponent"], [-F.col("win_pct"), -F.col("played"), F.col("opponent")]).alias("best"),
        first_in_order(["opponent"], [F.col("win_pct"), -F.col("played"), F.col("opponent")]).alias("worst"),
        first_in_order(["opponent"], [-F.col("played"), F.col("opponent")]).alias("most"),
        F.count_if(F.col("won") == F.col("lost")).alias("level_rivalries"),
    )
    return agg.select(
        "team",
        F.col("best.opponent").alias("best_opponent"),
        F.col("worst.opponent").alias("worst_opponent"),
        F.col("most.opponent").alias("most_played_opponent"),
        "level_rivalries",
    )


def season_extremes(seasons: DataFrame) -> DataFrame:
    """Each team's best and worst season by wins, ties to the earlier season."""
    agg = seasons.where(F.col("season") != 0).groupBy("team").agg(
        first_in_order(["season", "won"], [-F.col("won"), F.col("season")]).alias("best"),
        first_in_order(["season", "won"], [F.col("won"), F.col("season")]).alias("worst"),
    )
    return agg.select(
        "team",
        F.col("best.season").alias("best_season"), F.col("best.won").alias("best_wins"),
        F.col("worst.season").alias("worst_season"), F.col("worst.won").alias("worst_wins"),
    )


def _islands(df: DataFrame, part: list[str], order: list[str], kind: str) -> DataFrame:
    """Tag rows with the id of their run of equal ``kind`` (gaps and islands)."""
    w_all = Window.partitionBy(*part).orderBy(*order)
    w_kind = Window.partitionBy(*part, kind).orderBy(*order)
    return df.withColumn("__pos", F.row_number().over(w_all)).withColumn(
        "__grp", F.col("__pos") - F.row_number().over(w_kind)
    )


def streaks(current: DataFrame) -> DataFrame:
    """Longest winning and losing runs per team, in (date, id) order.

    A team's matches are never sorted in one task.  Runs are first found
    within each (team, day); each day then shrinks to at most three segments:
    its first run, a separator when the day holds more than one run, and its
    last run.  Runs crossing days are joined by a second gaps-and-islands pass
    over those segments, whose number per team is bounded by its match days,
    not by its matches.
    """
    decided = current.where(
        F.col("date").isNotNull() & ((F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2")))
    )
    games = sides(decided, per_record=True).where(F.col("team").isNotNull()).select(
        "team", "date", "id", (F.col("winner") == F.col("team")).cast("int").alias("kind")
    )
    games = _islands(games, ["team", "date"], ["id"], "kind")
    runs = games.groupBy("team", "date", "kind", "__grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("__pos").alias("first"), F.max("__pos").alias("last")
    )
    days = runs.groupBy("team", "date").agg(
        F.sum("len").alias("n"),
        F.max(F.when(F.col("kind") == 1, F.col("len"))).alias("max_win"),
        F.max(F.when(F.col("kind") == 0, F.col("len"))).alias("max_loss"),
        F.min_by(F.struct("kind", "len"), "first").alias("head"),
        F.max_by(F.struct("kind", "len"), "last").alias("tail"),
    )
    pure = F.col("head.len") == F.col("n")
    segments = days.select(
        "team", "date",
        F.inline(
            F.when(pure, F.array(F.struct(F.lit(0).alias("seq"), F.col("head.kind").alias("kind"), F.col("n").alias("len"))))
            .otherwise(F.array(
                F.struct(F.lit(0).alias("seq"), F.col("head.kind").alias("kind"), F.col("head.len").alias("len")),
                F.struct(F.lit(1).alias("seq"), F.lit(-1).alias("kind"), F.lit(0).cast("long").alias("len")),
                F.struct(F.lit(2).alias("seq"), F.col("tail.kind").alias("kind"), F.col("tail.len").alias("len")),
            ))
        ),
    )
    joined = _islands(segments, ["team"], ["date", "seq"], "kind")
    crossing = joined.where(F.col("kind") >= 0).groupBy("team", "kind", "__grp").agg(F.sum("len").alias("len"))
    longest = crossing.groupBy("team").agg(
        F.max(F.when(F.col("kind") == 1, F.col("len"))).alias("cw"),
        F.max(F.when(F.col("kind") == 0, F.col("len"))).alias("cl"),
    )
    inner = days.groupBy("team").agg(F.max("max_win").alias("iw"), F.max("max_loss").alias("il"))
    return longest.join(inner, "team").select(
        "team",
        F.coalesce(F.greatest("cw", "iw"), F.lit(0)).cast("long").alias("longest_win_streak"),
        F.coalesce(F.greatest("cl", "il"), F.lit(0)).cast("long").alias("longest_loss_streak"),
    )


def home_record(current: DataFrame) -> DataFrame:
    """Win % at home and away; home is the ground a team played at most.

    Matches are counted once per team and ground; home and away both follow
    from that small table.  Matches at an unnamed ground count as away.
    """
    grounds = sides(current, per_record=True).where(F.col("team").isNotNull()).groupBy("team", "venue").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(_is("winner", "team")).alias("won")
    )
    rec = grounds.groupBy("team").agg(
        first_in_order(["venue", "played", "won"], [-F.col("played"), F.col("venue")]).alias("home"),
        F.sum("played").alias("played"), F.sum("won").alias("won"),
    )
    named = F.col("home.venue").isNotNull()
    rec = rec.select(
        "team", "played", "won", F.col("home.venue").alias("home_venue"),
        F.when(named, F.col("home.played")).otherwise(0).alias("home_played"),
        F.when(named, F.col("home.won")).otherwise(0).alias("home_won"),
    )
    rec = rec.withColumns({f"away_{c}": F.col(c) - F.col(f"home_{c}") for c in ("played", "won")})
    return rec.select(
        "team", "home_venue", "home_played", "home_won",
        round_half_even(ratio("home_won", "home_played") * 100, 1).alias("home_win_pct"),
        "away_played", "away_won",
        round_half_even(ratio("away_won", "away_played") * 100, 1).alias("away_win_pct"),
    )


def apply_overrides(stats: DataFrame, overrides: DataFrame) -> DataFrame:
    """A curated win % wins where present; the computed one is the fallback."""
    o = overrides.where(F.col("team").isNotNull()).groupBy("team").agg(F.max("win_pct").alias("curated"))
    return stats.join(o, "team", "left").select(
        "team",
        F.coalesce(F.col("curated"), F.col("win_pct")).alias("win_pct"),
        F.when(F.col("curated").isNotNull(), F.lit("curated")).otherwise(F.lit("computed")).alias("source"),
    )


def team_summary(stats: DataFrame, champions: DataFrame, team: str) -> DataFrame:
    """One team's headline card with its title count."""
    titles = champions.where(F.col("champion") == F.lit(team)).agg(F.count(F.lit(1)).alias("titles"))
    card = stats.where(F.col("team") == F.lit(team))
    return card.crossJoin(titles).select(
        "team",
        F.col("matches_played").alias("played"),
        F.col("wins").alias("won"),
        F.col("losses").alias("lost"),
        round_half_even(ratio("wins", "matches_played") * 100, 1).alias("win_pct"),
        "titles",
    )

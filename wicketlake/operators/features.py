"""Training rows, win-rate tables and the ten model features.

Rate tables are small (one row per team, ground-and-team or team pair), so
joining them to match rows lets Spark broadcast them by measured size.  The
leak-free variant never looks at a row's own day: it aggregates rows to
(key, day) and takes running sums over earlier days, so each window holds one
row per match day of a key, not one per match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.functions import ratio

FEATURE_COLUMNS = [
    "team1_win_rate", "team2_win_rate", "venue_team1_win_rate", "venue_team2_win_rate",
    "h2h_team1_win_rate", "is_toss_winner_team1", "is_toss_decision_bat",
]
CODED_COLUMNS = ["team1", "team2", "venue"]
DEFAULT_RATE = 0.5


def training_rows(matches: DataFrame) -> DataFrame:
    """Records a winner model can learn from, with ``target`` = team 1 won."""
    ok = (
        F.col("winner").isNotNull() & F.col("team1").isNotNull() & F.col("team2").isNotNull()
        & F.col("venue").isNotNull() & ((F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2")))
    )
    return matches.where(ok).select(
        "id", "date", "team1", "team2", "venue", "toss_winner", "toss_decision", "winner",
        F.when(F.col("winner") == F.col("team1"), 1).otherwise(0).cast("int").alias("target"),
    )


def _team_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per team (and ``keys``): wins, rows as team 1 and rows as team 2."""
    sides = rows.select(
        *keys,
        F.inline(F.array(
            F.struct(F.col("team1").alias("team"), F.lit(0).alias("w"), F.lit(1).alias("n1"), F.lit(0).alias("n2")),
            F.struct(F.col("team2").alias("team"), F.lit(0).alias("w"), F.lit(0).alias("n1"), F.lit(1).alias("n2")),
            F.struct(F.col("winner").alias("team"), F.lit(1).alias("w"), F.lit(0).alias("n1"), F.lit(0).alias("n2")),
        )),
    )
    return sides.where(F.col("team").isNotNull()).groupBy(*keys, "team").agg(
        F.sum("w").alias("wins"), F.sum("n1").alias("n1"), F.sum("n2").alias("n2")
    )


def _team_rate(wins: Column, n1: Column, n2: Column) -> Column:
    return F.when((wins > 0) & (n1 > 0) & (n2 > 0), wins / (n1 + n2)).otherwise(F.lit(DEFAULT_RATE))


def team_win_rates(rows: DataFrame) -> DataFrame:
    """Wins / matches per team; 0.5 without wins or when seen on one side only."""
    c = _team_counts(rows, [])
    return c.select("team", _team_rate(F.col("wins"), F.col("n1"), F.col("n2")).alias("win_rate"))


def _venue_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    sides = rows.select(
        *keys, "venue",
        F.inline(F.array(
            F.struct(F.col("team1").alias("team"), (F.col("winner") == F.col("team1")).alias("won")),
            F.struct(F.col("team2").alias("team"), (F.col("winner") == F.col("team2")).alias("won")),
        )),
    )
    return sides.groupBy(*keys, "venue", "team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(F.coalesce(F.col("won"), F.lit(False))).alias("wins")
    )


def venue_rate_lookup(rows: DataFrame) -> DataFrame:
    """(venue, team, win_rate) for pairs that met, teams limited to team-1 names."""
    firsts = rows.select(F.col("team1").alias("team")).distinct()
    c = _venue_counts(rows, []).join(firsts, "team", "left_semi")
    return c.select("venue", "team", ratio("wins", "played").alias("win_rate"))


def venue_win_rates(rows: DataFrame) -> DataFrame:
    """Win rate for every ground x team-1 name, 0.5 where the team never played there.

    The grid is the distinct ground list crossed with the distinct team list,
    so its size is grounds x teams whatever the number of matches.
    """
    venues = rows.select("venue").distinct()
    firsts = rows.select(F.col("team1").alias("team")).distinct()
    grid = venues.crossJoin(firsts)
    c = _venue_counts(rows, [])
    return grid.join(c, ["venue", "team"], "left").select(
        "venue", "team", F.coalesce(ratio("wins", "played"), F.lit(DEFAULT_RATE)).alias("win_rate")
    )


def _pair_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Meetings per unordered pair (a0 < b0) and the wins of each side."""
    a0, b0 = F.least("team1", "team2"), F.greatest("team1", "team2")
    p = rows.select(*keys, a0.alias("a0"), b0.alias("b0"), "winner")
    return p.groupBy(*keys, "a0", "b0").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("winner") == F.col("a0")).alias("wins_a0"),
        F.count_if(F.col("winner") == F.col("b0")).alias("wins_b0"),
    )


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.inline(F.array(
            F.struct(F.col("a0").alias("team_a"), F.col("b0").alias("team_b"), "meetings", F.col("wins_a0").alias("wins")),
            F.struct(F.col("b0").alias("team_a"), F.col("a0").alias("team_b"), "meetings", F.col("wins_b0").alias("wins")),
        ))
    ).where(F.col("team_a") != F.col("team_b"))


def h2h_rate_lookup(rows: DataFrame) -> DataFrame:
    """(team_a, team_b, win_rate) for pairs that met, team_a a team-1 name, team_b a team-2 name."""
    firsts = rows.select(F.col("team1").alias("team_a")).distinct()
    seconds = rows.select(F.col("team2").alias("team_b")).distinct()
    o = _ordered_pairs(_pair_counts(rows, [])).join(firsts, "team_a", "left_semi").join(seconds, "team_b", "left_semi")
    return o.select("team_a", "team_b", ratio("wins", "meetings").alias("win_rate"))


def h2h_win_rates(rows: DataFrame) -> DataFrame:
    """Win rate for every team-1 name against every other team-2 name.

    The grid crosses two distinct team lists, so it is bounded by teams squared.
    """
    firsts = rows.select(F.col("team1").alias("team_a")).distinct()
    seconds = rows.select(F.col("team2").alias("team_b")).distinct()
    grid = firsts.crossJoin(seconds).where(F.col("team_a") != F.col("team_b"))
    o = _ordered_pairs(_pair_counts(rows, []))
    return grid.join(o, ["team_a", "team_b"], "left").select(
        "team_a", "team_b", F.coalesce(ratio("wins", "meetings"), F.lit(DEFAULT_RATE)).alias("win_rate")
    )


def toss_features(rows: DataFrame) -> list[Column]:
    return [
        F.when(F.coalesce(F.col("toss_winner") == F.col("team1"), F.lit(False)), 1).otherwise(0).cast("int").alias("is_toss_winner_team1"),
        F.when(F.coalesce(F.col("toss_decision") == "bat", F.lit(False)), 1).otherwise(0).cast("int").alias("is_toss_decision_bat"),
    ]


def features_from_rates(
    rows: DataFrame, team_rates: DataFrame, venue_rates: DataFrame, h2h_rates: DataFrame, keep: list[str]
) -> DataFrame:
    """Look the five rates of each row up in rate tables; 0.5 when absent."""
    t1 = team_rates.select(F.col("team").alias("team1"), F.col("win_rate").alias("team1_win_rate"))
    t2 = team_rates.select(F.col("team").alias("team2"), F.col("win_rate").alias("team2_win_rate"))
    v1 = venue_rates.select("venue", F.col("team").alias("team1"), F.col("win_rate").alias("venue_team1_win_rate"))
    v2 = venue_rates.select("venue", F.col("team").alias("team2"), F.col("win_rate").alias("venue_team2_win_rate"))
    h = h2h_rates.select(F.col("team_a").alias("team1"), F.col("team_b").alias("team2"), F.col("win_rate").alias("h2h_team1_win_rate"))
    f = (
        rows.join(t1, "team1", "left").join(t2, "team2", "left")
        .join(v1, ["venue", "team1"], "left").join(v2, ["venue", "team2"], "left")
        .join(h, ["team1", "team2"], "left")
    )
    rates = {c: F.coalesce(F.col(c), F.lit(DEFAULT_RATE)).alias(c) for c in FEATURE_COLUMNS[:5]}
    return f.select(*keep, *rates.values(), *toss_features(f))


def match_features(rows: DataFrame) -> DataFrame:
    """The ten features of every training row from rates over all rows.

    The rates include the row's own result, as the simple dashboard rates do; use
    :func:`match_features_prior` for features that only look back.
    """
    return features_from_rates(
        rows, team_win_rates(rows), venue_rate_lookup(rows), h2h_rate_lookup(rows),
        ["id", "target", "team1", "team2", "venue"],
    )


def _before(df: DataFrame, part: list[str], cols: list[str]) -> DataFrame:
    """Running sums of ``cols`` over strictly earlier days within ``part``."""
    w = Window.partitionBy(*part).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return df.select(*part, "date", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"p_{c}") for c in cols])


def match_features_prior(rows: DataFrame, with_date: bool = False) -> DataFrame:
    """Leak-free features: each row's rates use only rows of earlier days.

    Rows without a date are left out and are history for no one.  With
    ``with_date`` the row's date is kept as a last column.
    """
    r = rows.where(F.col("date").isNotNull())
    team_days = _before(_team_counts(r, ["date"]), ["team"], ["wins", "n1", "n2"])
    venue_days = _before(_venue_counts(r, ["date"]), ["venue", "team"], ["played", "wins"])
    pair_days = _before(_pair_counts(r, ["date"]), ["a0", "b0"], ["meetings", "wins_a0", "wins_b0"])
    first1 = r.groupBy(F.col("team1").alias("t")).agg(F.min("date").alias("since1"))
    first2 = r.groupBy(F.col("team2").alias("t")).agg(F.min("date").alias("since2"))

    def team_rate(side: str) -> DataFrame:
        t = team_days.select(
            F.col("team").alias(side), "date",
            _team_rate(F.col("p_wins"), F.col("p_n1"), F.col("p_n2")).alias(f"{side}_win_rate"),
        )
        return t

    def venue_rate(side: str) -> DataFrame:
        return venue_days.select(
            "venue", F.col("team").alias(side), "date", F.col("p_played").alias(f"vp_{side}"),
            F.col("p_wins").alias(f"vw_{side}"),
        )

    f = (
        r.join(team_rate("team1"), ["team1", "date"], "left")
        .join(team_rate("team2"), ["team2", "date"], "left")
        .join(venue_rate("team1"), ["venue", "team1", "date"], "left")
        .join(venue_rate("team2"), ["venue", "team2", "date"], "left")
        .join(first1.select(F.col("t").alias("team1"), F.col("since1").alias("t1_since1")), "team1", "left")
        .join(first1.select(F.col("t").alias("team2"), F.col("since1").alias("t2_since1")), "team2", "left")
        .join(first2.select(F.col("t").alias("team2"), F.col("since2").alias("t2_since2")), "team2", "left")
        .withColumn("a0", F.least("team1", "team2")).withColumn("b0", F.greatest("team1", "team2"))
        .join(pair_days, ["a0", "b0", "date"], "left")
    )

    def venue_feature(side: str) -> Column:
        seen_first = F.coalesce(F.col(f"t{side[-1]}_since1") < F.col("date"), F.lit(False))
        rate = F.when((F.col(f"vp_{side}") > 0) & seen_first, F.col(f"vw_{side}") / F.col(f"vp_{side}"))
        return F.coalesce(rate, F.lit(DEFAULT_RATE))

    wins1 = F.when(F.col("team1") == F.col("a0"), F.col("p_wins_a0")).otherwise(F.col("p_wins_b0"))
    h2h_ok = (
        (F.col("p_meetings") > 0) & (F.col("team1") != F.col("team2"))
        & F.coalesce(F.col("t1_since1") < F.col("date"), F.lit(False))
        & F.coalesce(F.col("t2_since2") < F.col("date"), F.lit(False))
    )
    return f.select(
        "id", "target", "team1", "team2", "venue",
        F.coalesce(F.col("team1_win_rate"), F.lit(DEFAULT_RATE)).alias("team1_win_rate"),
        F.coalesce(F.col("team2_win_rate"), F.lit(DEFAULT_RATE)).alias("team2_win_rate"),
        venue_feature("team1").alias("venue_team1_win_rate"),
        venue_feature("team2").alias("venue_team2_win_rate"),
        F.coalesce(F.when(h2h_ok, wins1 / F.col("p_meetings")), F.lit(DEFAULT_RATE)).alias("h2h_team1_win_rate"),
        *toss_features(f),
        *(["date"] if with_date else []),
    )


def encode_labels(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """0-based codes of each column's distinct values in code-point order.

    The window is partitioned by column name and sees only distinct values,
    so its size is the vocabulary of one column.
    """
    columns = columns or CODED_COLUMNS
    values = rows.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    ).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return values.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``<column>_code`` for each coded column; an unseen value takes 0."""
    for c in columns or CODED_COLUMNS:
        side = codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        df = df.join(side, c, "left").withColumn(f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.lit(0)))
    return df


def split_rows(rows: DataFrame, test_fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """'test' or 'train' per row as a fixed function of (id, seed)."""
    bits = F.xxhash64(F.col("id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    return rows.select("id", F.when(u < test_fraction, "test").otherwise("train").alias("split"))

"""Operators without a SQL statement, checked against plain Python over the same rows."""

import itertools
import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wicketlake.operators import features, players, quality, teams
from wicketlake.sources import Feeds


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Feeds(spark, odd_dir)


def longest_runs(outcomes):
    best = {True: 0, False: 0}
    for k, g in itertools.groupby(outcomes):
        best[k] = max(best[k], len(list(g)))
    return best[True], best[False]


def brute_streaks(cur: pd.DataFrame) -> dict:
    ok = cur[cur["date"].notna() & ((cur["winner"] == cur["team1"]) | (cur["winner"] == cur["team2"]))]
    games = defaultdict(list)
    for r in ok.itertuples():
        for t in (r.team1, r.team2):
            games[t].append((r.date, r.id, r.winner == t))
    return {t: longest_runs([w for _, _, w in sorted(g)]) for t, g in games.items()}


def test_streaks_match_sequential_scan(odd):
    cur = odd.current.select("id", "date", "team1", "team2", "winner").toPandas()
    want = brute_streaks(cur)
    got = {r["team"]: (r["longest_win_streak"], r["longest_loss_streak"]) for r in teams.streaks(odd.current).collect()}
    assert got == want


def test_streaks_on_same_day_matches(spark):
    # Made-up records: several matches of one team on one day, ordered by id.
    import datetime
    d1, d2 = datetime.date(2020, 1, 1), datetime.date(2020, 1, 2)
    rows = [(1, d1, "A", "B", "A"), (2, d1, "A", "B", "A"), (3, d1, "A", "C", "C"), (4, d1, "A", "C", "A"),
            (5, d2, "A", "B", "A"), (6, d2, "A", "B", "A"), (7, d2, "B", "A", "B"), (8, None, "A", "B", "B"),
            (9, d2, "C", "A", None)]
    df = spark.createDataFrame(rows, "id bigint, date date, team1 string, team2 string, winner string")
    got = {r["team"]: (r["longest_win_streak"], r["longest_loss_streak"]) for r in teams.streaks(df).collect()}
    assert got == brute_streaks(df.toPandas())
    assert got["A"] == (3, 1)


def test_batting_correlation_matches_pandas(odd):
    stats = players.batting_stats(odd.deliveries)
    pdf = stats.toPandas()
    got = {(r["x"], r["y"]): r["r"] for r in players.batting_correlation(stats).collect()}
    assert len(got) == 49
    for x, y in itertools.product(players.BATTING_MEASURES, repeat=2):
        if x == y:
            col = pdf[x].dropna().astype(float)
            want = 1.0 if len(col) >= 2 and col.nunique() > 1 else float("nan")
        else:
            both = pdf[[x, y]].dropna().astype(float)
            want = both[x].corr(both[y]) if len(both) >= 2 else float("nan")
        if math.isnan(want):
            assert got[(x, y)] is None
        else:
            assert got[(x, y)] == pytest.approx(want, abs=1e-9)


def test_profile_matches_pandas(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/cricket_matches.parquet")
    pdf = pd.read_parquet(f"{odd_dir}/cricket_matches.parquet")
    got = {r["column_name"]: (r["data_type"], r["rows"], r["nulls"]) for r in quality.profile(raw, "cricket_matches").collect()}
    assert got["id"][0] == "bigint" and got["ingested_at"][0] == "timestamp" and got["season"][0] == "int"
    for c in pdf.columns:
        assert got[c][1:] == (len(pdf), int(pdf[c].isna().sum()))


def test_distinct_batters_within_tolerance(odd):
    got = {r["season"]: r["approx_batters"] for r in players.distinct_batters_approx(odd.matches, odd.deliveries).collect()}
    seasons = odd.matches.groupBy("id").agg(F.max("season").alias("season"))
    exact = (odd.deliveries.join(seasons, odd.deliveries.match_id == seasons.id)
             .where(F.col("batsman").isNotNull()).groupBy("season").agg(F.countDistinct("batsman").alias("n")))
    want = {r["season"]: r["n"] for r in exact.collect()}
    assert set(got) == set(want)
    assert all(abs(got[s] - want[s]) <= 0.05 * want[s] for s in want)


def test_first_innings_quantiles_rank_error(odd):
    from wicketlake.operators import tournament
    got = {r["venue"]: r for r in tournament.first_innings_quantiles(odd.current, odd.deliveries).collect()}
    totals = (odd.deliveries.where("inning = 1").groupBy("match_id").agg(F.sum("total_runs").alias("t"))
              .join(odd.current.select(F.col("id").alias("match_id"), "venue"), "match_id").toPandas())
    for venue, g in totals.groupby("venue"):
        vals = sorted(g["t"])
        n = len(vals)
        assert got[venue]["innings"] == n
        for q, col in ((0.5, "median_runs"), (0.9, "p90_runs")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[venue][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def brute_prior_features(rows: pd.DataFrame) -> dict:
    out = {}
    rows = rows[rows["date"].notna()]
    for r in rows.itertuples():
        h = rows[rows["date"] < r.date]

        def team_rate(t):
            w, n1, n2 = (h["winner"] == t).sum(), (h["team1"] == t).sum(), (h["team2"] == t).sum()
            return w / (n1 + n2) if w > 0 and n1 > 0 and n2 > 0 else 0.5

        def venue_rate(t):
            if t not in set(h["team1"]):
                return 0.5
            at = h[(h["venue"] == r.venue) & ((h["team1"] == t) | (h["team2"] == t))]
            return (at["winner"] == t).sum() / len(at) if len(at) else 0.5

        def h2h(a, b):
            if a == b or a not in set(h["team1"]) or b not in set(h["team2"]):
                return 0.5
            met = h[((h["team1"] == a) & (h["team2"] == b)) | ((h["team1"] == b) & (h["team2"] == a))]
            return (met["winner"] == a).sum() / len(met) if len(met) else 0.5

        out[r.id] = (team_rate(r.team1), team_rate(r.team2), venue_rate(r.team1), venue_rate(r.team2), h2h(r.team1, r.team2))
    return out


def test_prior_features_match_brute_force(odd):
    rows = features.training_rows(odd.current)
    want = brute_prior_features(rows.toPandas())
    cols = ["team1_win_rate", "team2_win_rate", "venue_team1_win_rate", "venue_team2_win_rate", "h2h_team1_win_rate"]
    got = {r["id"]: tuple(r[c] for c in cols) for r in features.match_features_prior(rows).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_prior_features_ignore_later_results(spark, odd):
    rows = features.training_rows(odd.current)
    last = rows.orderBy(F.col("date").desc_nulls_last(), "id").first()
    flipped = rows.withColumn(
        "winner", F.when(F.col("id") == last["id"], F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))).otherwise(F.col("winner"))
    ).withColumn("target", F.when(F.col("winner") == F.col("team1"), 1).otherwise(0))
    keep = F.col("id") != last["id"]
    before = sorted(tuple(r) for r in features.match_features_prior(rows).where(keep).collect())
    after = sorted(tuple(r) for r in features.match_features_prior(flipped).where(keep).collect())
    assert before == after


def test_split_share_within_bound(odd):
    s = features.split_rows(features.training_rows(odd.matches))
    n = s.count()
    share = s.where("split = 'test'").count() / n
    assert abs(share - 0.05) <= 4 * math.sqrt(0.0475 / n)
    again = {r["id"]: r["split"] for r in features.split_rows(features.training_rows(odd.matches)).collect()}
    assert again == {r["id"]: r["split"] for r in s.collect()}

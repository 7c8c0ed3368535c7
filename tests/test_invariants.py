"""Laws that hold whatever the data: counts balance, pairs mirror, repeats change nothing."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wicketlake.operators import cleaning, players, teams, tournament
from wicketlake.sources import Feeds


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Feeds(spark, odd_dir, reuse_cleaned=False)


def test_matches_played_sum_to_two_per_record(odd):
    played = teams.team_stats(odd.matches).agg(F.sum("matches_played")).first()[0]
    assert played == 2 * odd.matches.count()


def test_head_to_head_mirrors(odd):
    h = teams.head_to_head(odd.matches)
    other = h.select(F.col("team").alias("opponent"), F.col("opponent").alias("team"),
                     F.col("played").alias("p2"), F.col("won").alias("w2"))
    j = h.join(other, ["team", "opponent"])
    assert j.count() == h.count()
    assert j.where((F.col("played") != F.col("p2")) | (F.col("won") + F.col("w2") > F.col("played"))).count() == 0


def test_runs_for_equal_runs_against(odd):
    per_side = odd.deliveries.groupBy("match_id", "batting_team", "bowling_team").agg(
        F.sum("total_runs").cast("long").alias("runs"), F.count(F.lit(1)).alias("balls"))
    fa = tournament._for_against(per_side, [], "runs", "balls").agg(
        F.sum("rf"), F.sum("ra"), F.sum("bf"), F.sum("ba")).first()
    assert fa[0] == fa[1] and fa[2] == fa[3]


def test_repeated_and_reshuffled_input_gives_same_results(spark, odd):
    raw_m, raw_d, aliases = odd.raw_matches, odd.raw_deliveries, odd.aliases
    noisy_m = raw_m.unionByName(raw_m.sample(fraction=0.3, seed=1)).repartition(7)
    noisy_d = raw_d.unionByName(raw_d.sample(fraction=0.3, seed=2)).repartition(11)
    m1, d1 = cleaning.clean_matches(raw_m, aliases), cleaning.clean_deliveries(raw_d, aliases)
    m2, d2 = cleaning.clean_matches(noisy_m, aliases), cleaning.clean_deliveries(noisy_d, aliases)
    assert spark_rows(players.batting_stats(d1)) == spark_rows(players.batting_stats(d2))
    assert spark_rows(teams.team_stats(m1)) == spark_rows(teams.team_stats(m2))
    assert spark_rows(tournament.points_table(m1, d1)) == spark_rows(tournament.points_table(m2, d2))
    assert spark_rows(teams.streaks(cleaning.resolve_latest(m1)[0])) == spark_rows(teams.streaks(cleaning.resolve_latest(m2)[0]))


def test_points_add_up(odd):
    p = tournament.points_table(odd.matches, odd.deliveries)
    assert p.where((F.col("won") + F.col("lost") != F.col("played")) | (F.col("points") != 2 * F.col("won"))).count() == 0
    o = tournament.points_table(odd.current, odd.deliveries, rules="official")
    bad = (F.col("won") + F.col("lost") + F.col("no_result") != F.col("played")) | (
        F.col("points") != 2 * F.col("won") + F.col("no_result"))
    assert o.where(bad).count() == 0

"""Optional arguments of the operators."""

from pyspark.sql import functions as F

from golden import raw_feeds
from wicketlake.functions import percent_text, thousands
from wicketlake.operators import cleaning, teams, tournament
from wicketlake.sources import Feeds


def test_display_formats(spark):
    df = spark.createDataFrame([(1029829, 57.654)], "n long, p double")
    row = df.select(thousands("n").alias("a"), percent_text("p", 1).alias("b")).first()
    assert (row["a"], row["b"]) == ("1,029,829", "57.7%")


def test_points_for_one_season_and_without_balls(spark):
    m, d, a = raw_feeds(spark)
    matches, balls = cleaning.clean_matches(m, a), cleaning.clean_deliveries(d, a)
    one = tournament.points_table(matches, balls, season=2019).collect()
    assert {r["season"] for r in one} == {2019} and len(one) == 3
    bare = tournament.points_table(matches, None).collect()
    assert all(r["nrr"] is None for r in bare) and len(bare) == 5
    every = tournament.points_table(matches, balls, season=0).count()
    assert every == tournament.points_table(matches, balls).count()


def test_team_seasons_fill_gaps(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    plain = teams.team_seasons(f.matches)
    filled = teams.team_seasons(f.matches, fill_gaps=True)
    assert filled.join(plain, ["team", "season"], "left_anti").where((F.col("played") != 0) | (F.col("won") != 0)).count() == 0
    assert plain.join(filled, ["team", "season"], "left_anti").count() == 0
    span = plain.where("season != 0").groupBy("team").agg((F.max("season") - F.min("season") + 1).alias("n"))
    got = filled.where("season != 0").groupBy("team").agg(F.count(F.lit(1)).alias("m"))
    assert span.join(got, "team").where(F.col("n") != F.col("m")).count() == 0


def test_head_to_head_decided_only(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    all_rows = {(r["team"], r["opponent"]): r for r in teams.head_to_head(f.matches).collect()}
    decided = {(r["team"], r["opponent"]): r for r in teams.head_to_head(f.matches, decided_only=True).collect()}
    assert set(all_rows) == set(decided)
    assert all(decided[k]["played"] <= all_rows[k]["played"] and decided[k]["won"] == all_rows[k]["won"] for k in decided)


def test_venue_scoring_without_bands(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    assert tournament.venue_scoring(f.current, f.deliveries).where(F.col("band").isNotNull()).count() == 0

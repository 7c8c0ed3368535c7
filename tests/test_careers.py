"""Careers updated load by load equal a full rebuild, with late balls and repeated updates."""

from pyspark.sql import functions as F

from compare import spark_rows
from wicketlake.operators import careers, players
from wicketlake.sources import Feeds
from wicketlake.sources.tables import complete_versions


def test_updates_equal_a_rebuild_after_each_load(spark, small_dir, scratch):
    balls = Feeds(spark, small_dir).deliveries.withColumn("day", F.to_date("ingested_at")).cache()
    days = [r.day for r in balls.select("day").distinct().orderBy("day").collect()]
    for upto in (days[len(days) // 3], days[len(days) // 3], days[-2], days[-1], days[-1]):  # some updates bring nothing new
        careers.apply_loads(spark, balls.where(F.col("day") <= upto).drop("day"), scratch)
    assert len(complete_versions(spark, scratch)) == 3
    updates = careers.career_updates(spark, scratch).cache()
    sides = balls.select("day", F.explode(F.array("batsman", "bowler")).alias("player")).where("player IS NOT NULL").distinct()
    assert updates.count() == sides.count()
    bat, bowl = ["total_runs", "balls_faced", "strike_rate", "average"], ["runs_conceded", "overs_bowled", "wickets", "economy_rate", "bowling_average"]
    for day in (days[0], days[len(days) // 3 + 1], days[-1]):
        landed = balls.where(F.col("day") <= day)
        rebuilt = players.batting_stats(landed).select("player", *bat).join(players.bowling_stats(landed).select("player", *bowl), "player", "full")
        own = updates.where(F.col("load_date") == day)
        assert spark_rows(own.select("player", *bat, *bowl)) == spark_rows(rebuilt.join(own.select("player"), "player", "left_semi"))


def test_an_update_reads_only_balls_that_landed_later(spark, small_dir, scratch, monkeypatch):
    balls = Feeds(spark, small_dir).deliveries
    careers.apply_loads(spark, balls, scratch)
    seen, added = [], careers._added
    monkeypatch.setattr(careers, "_added", lambda new, known: seen.append(new.count()) or added(new, known))
    late = balls.limit(5).withColumn("ingested_at", F.expr("timestamp '2040-01-01 08:00:00'"))
    careers.apply_loads(spark, balls.unionByName(late), scratch)
    assert seen == [5]


def test_no_balls_give_no_careers(spark, small_dir, scratch):
    careers.apply_loads(spark, Feeds(spark, small_dir).deliveries.limit(0), scratch)
    assert careers.career_updates(spark, scratch).count() == 0


def test_an_update_reads_each_ball_once(spark, small_dir, scratch):
    balls, read = Feeds(spark, small_dir).deliveries.limit(300).localCheckpoint(), spark.sparkContext.accumulator(0)
    seen = F.udf(lambda landed: read.add(1) or landed, "timestamp").asNondeterministic()
    careers.apply_loads(spark, balls.withColumn("ingested_at", seen("ingested_at")), scratch)
    assert read.value == balls.count()

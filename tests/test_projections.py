"""Chances and totals learned from earlier seasons: error bounds, and no look ahead."""

from compare import spark_rows
from pyspark.sql import functions as F

from golden import raw_feeds
from wicketlake.operators import cleaning, projections
from wicketlake.sources import Feeds


def test_chase_probability_beats_the_share_of_won_chases(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.1")
    found = projections.chase_win_probability(f.matches, f.deliveries)
    right = F.col("won").cast("int")
    r = found.agg(F.count("*").alias("n"), F.avg(right).alias("w"), F.avg((F.col("win_probability") - right) ** 2).alias("error"),
                  F.min("win_probability").alias("least"), F.max("win_probability").alias("most")).first()
    assert r.n > 1000 and r.error <= 0.9 * r.w * (1 - r.w) and 0 <= r.least and r.most <= 1


def test_projected_totals_are_near_and_ranges_hold(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.1")
    found = projections.projected_totals(f.matches, f.deliveries)
    inside = F.col("total").between(F.col("low"), F.col("high")).cast("int")
    r = found.agg(F.avg((F.col("projected_total") - F.col("total")) ** 2).alias("error"), F.var_pop("total").alias("spread"), F.avg(inside).alias("inside"),
                  F.count_if((F.col("runs") > F.col("low")) | (F.col("low") > F.col("high")) | (F.col("runs") > F.col("projected_total"))).alias("broken")).first()
    assert r.error <= 0.6 * r.spread and 0.7 <= r.inside <= 0.9 and r.broken == 0


def test_later_matches_change_nothing(spark, small_dir):
    f = Feeds(spark, small_dir)
    matches, deliveries = f.matches.cache(), f.deliveries.cache()
    past = matches.where("season < 2018")
    for job in (projections.chase_win_probability, projections.projected_totals):
        whole = job(matches, deliveries).where("season < 2018")
        assert spark_rows(whole) == spark_rows(job(past, deliveries)) and whole.count() > 0


def test_state_of_a_chase(spark):
    m, d, a = raw_feeds(spark)
    matches, balls = cleaning.clean_matches(m, a), cleaning.clean_deliveries(d, a)
    states = {(r.match_id, r.inning): r for r in projections.over_states(matches, balls).collect()}
    r = states[(1, 2)]
    assert (r.runs, r.wickets, r.balls_left, r.total, r.first_total, r.season) == (8, 0, 117, 8, 11, 2019)
    # The only season is the earliest one.
    assert projections.chase_win_probability(matches, balls).count() == 0

"""Upserting match records: order-free, idempotent, conflicts quarantined."""

import datetime
import random

from pyspark.sql import functions as F

from wicketlake.operators.cleaning import CLEAN_MATCH_COLUMNS, merge_match_updates, resolve_latest

T0 = datetime.datetime(2020, 4, 1, tzinfo=datetime.timezone.utc)
SCHEMA = ("id bigint, season int, city string, date date, team1 string, team2 string, toss_winner string, "
          "toss_decision string, result string, dl_applied int, winner string, result_margin double, eliminator string, "
          "method string, umpire1 string, umpire2 string, venue string, ingested_at timestamp, match_result_type string")


def record(i, hours, winner, venue="Ground A, Town"):
    return (i, 2020, "Town", datetime.date(2020, 4, 1), "Alpha", "Beta", "Alpha", "bat", "runs" if winner else None, 0,
            winner, 5.0 if winner else 0.0, "N", None, "U1", "U2", venue, T0 + datetime.timedelta(hours=hours),
            "runs" if winner else "Unknown")


# Landings made up for the test: a provisional record replaced by a final one,
# a re-sent identical record, and an id whose latest landing holds two
# different records.
RECORDS = [
    record(1, 1, None), record(1, 5, "Alpha"),
    record(2, 2, "Beta"), record(2, 2, "Beta"),
    record(3, 3, "Alpha"), record(3, 3, "Beta"),
    record(4, 1, "Beta"), record(4, 9, "Alpha", venue="Ground B, City"),
]


def as_set(df):
    return sorted(tuple(r) for r in df.select(*CLEAN_MATCH_COLUMNS).collect())


def test_latest_landing_wins_and_ties_are_quarantined(spark):
    cur, quar = resolve_latest(spark.createDataFrame(RECORDS, SCHEMA))
    got = {r["id"]: r["winner"] for r in cur.collect()}
    assert got == {1: "Alpha", 2: "Beta", 4: "Alpha"}
    assert sorted(r["id"] for r in quar.collect()) == [3, 3]


def test_batch_by_batch_equals_all_at_once_and_reapply_is_a_no_op(spark):
    all_cur, all_quar = resolve_latest(spark.createDataFrame(RECORDS, SCHEMA))
    for seed in range(3):
        rows = RECORDS[:]
        random.Random(seed).shuffle(rows)
        batches = [rows[0:3], rows[3:5], rows[5:]]
        empty = spark.createDataFrame([], SCHEMA)
        cur, quar = empty, empty
        for b in batches:
            cur, quar = merge_match_updates(cur, quar, spark.createDataFrame(b, SCHEMA))
            cur, quar = spark.createDataFrame(cur.collect(), SCHEMA), spark.createDataFrame(quar.collect(), SCHEMA)
        assert as_set(cur) == as_set(all_cur) and as_set(quar) == as_set(all_quar)
        again_cur, again_quar = merge_match_updates(cur, quar, spark.createDataFrame(batches[1], SCHEMA))
        assert as_set(again_cur) == as_set(cur) and as_set(again_quar) == as_set(quar)


def test_merge_job_on_real_tables_has_one_row_per_id(spark, odd_dir):
    from wicketlake.plans import jobs

    cur = jobs.merge_match_updates(spark, odd_dir)
    assert cur.groupBy("id").count().where(F.col("count") > 1).count() == 0
    again = jobs.merge_match_updates(spark, odd_dir)
    assert as_set(again) == as_set(cur)


def test_records_that_reach_the_feed_late_are_merged(spark, odd_dir, tmp_path):
    from wicketlake.plans import jobs

    raw = spark.read.parquet(f"{odd_dir}/cricket_matches.parquet")
    middle = raw.selectExpr("percentile_approx(ingested_at, 0.5) m").first()["m"]
    for name in ("now", "once"):
        spark.read.parquet(f"{odd_dir}/team_aliases.parquet").write.parquet(f"{tmp_path}/{name}/team_aliases.parquet")
    raw.where(F.col("ingested_at") >= middle).write.parquet(f"{tmp_path}/now/cricket_matches.parquet")
    jobs.merge_match_updates(spark, f"{tmp_path}/now")
    raw.where(F.col("ingested_at") < middle).write.mode("append").parquet(f"{tmp_path}/now/cricket_matches.parquet")
    raw.write.parquet(f"{tmp_path}/once/cricket_matches.parquet")
    assert as_set(jobs.merge_match_updates(spark, f"{tmp_path}/now")) == as_set(jobs.merge_match_updates(spark, f"{tmp_path}/once"))

"""Live jobs: the final tables equal the batch results, across batches and a restart."""

import os
import types

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wicketlake.operators import cleaning, players
from wicketlake.sources import Feeds
from wicketlake.streaming import live


def land(table: pa.Table, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name + ".parquet"))


def split_with_repeats(table: pa.Table) -> list[pa.Table]:
    """Three landings of one feed; the last repeats some rows of the first."""
    n = table.num_rows
    a, b = n // 3, 2 * n // 3
    first, second, third = table.slice(0, a), table.slice(a, b - a), table.slice(b)
    return [first, second, pa.concat_tables([third, first.slice(0, min(50, a))])]


def run(start, spark, landing, aliases, out, ckpt, **options):
    q = start(spark, landing, aliases, out, ckpt, trigger={"availableNow": True}, max_files_per_trigger=1, **options)
    q.awaitTermination()
    assert q.exception() is None


def rows(df, cols):
    return spark_rows(df.select(*cols))


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Feeds(spark, odd_dir)


@pytest.mark.parametrize("kind", ["ingest", "tally", "innings", "tally_compacted"])
def test_ball_streams_survive_restart(spark, odd, odd_dir, scratch, kind):
    parts = split_with_repeats(pq.read_table(os.path.join(odd_dir, "deliveries.parquet")))
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    start = {"ingest": live.start_delivery_ingest, "tally": live.start_run_tally, "innings": live.start_innings_scores,
             "tally_compacted": live.start_run_tally}[kind]
    # Compacting after every second batch puts a base in the middle of the log.
    options = {"compact_every": 2} if kind == "tally_compacted" else {}
    land(parts[0], landing, "part-0")
    run(start, spark, landing, odd.aliases, out, ckpt, **options)
    land(parts[1], landing, "part-1")
    land(parts[2], landing, "part-2")
    run(start, spark, landing, odd.aliases, out, ckpt, **options)
    batch = odd.deliveries
    if kind == "ingest":
        got, want = live.read_ingested(spark, out), batch
        cols = batch.columns
    elif kind.startswith("tally"):
        got = live.run_tally(spark, out)
        want = batch.where(F.col("batsman").isNotNull()).groupBy(F.col("batsman").alias("player")).agg(
            F.sum("batsman_runs").cast("long").alias("runs"), F.count(F.lit(1)).alias("balls"))
        cols = ["player", "runs", "balls"]
    else:
        got = live.innings_scores(spark, out)
        want = batch.groupBy("match_id", "inning").agg(
            F.min("batting_team").alias("batting_team"), F.sum("total_runs").cast("long").alias("runs"),
            F.sum("is_wicket").cast("long").alias("wickets"),
            F.count_if(players.not_extra("wides", "noballs")).alias("legal_balls"),
            F.max("ingested_at").alias("last_ball_at"))
        cols = want.columns
    assert rows(got, cols) == rows(want, cols)


def test_points_stream_replaces_provisional_records(spark, odd, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "cricket_matches.parquet"))
    # Land records in reverse landing-time order, so later landings often come first.
    order = pa.compute.sort_indices(table, sort_keys=[("ingested_at", "descending")])
    parts = split_with_repeats(table.take(order))
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    land(parts[0], landing, "part-0")
    run(live.start_points_table, spark, landing, odd.aliases, out, ckpt, compact_every=2)
    land(parts[1], landing, "part-1")
    land(parts[2], landing, "part-2")
    run(live.start_points_table, spark, landing, odd.aliases, out, ckpt, compact_every=2)
    current, _ = cleaning.resolve_latest(odd.matches)
    cols = ["season", "team", "played", "won", "no_result", "points"]
    assert rows(live.points_table(spark, out), cols) == rows(live.season_points(current), cols)


def test_later_records_take_the_old_result_back():
    state = types.SimpleNamespace(exists=False, get=None)

    def update(value):
        state.exists, state.get = True, value

    state.update = update
    columns = ["id", "landed", "hash", "season", "team1", "team2", "winner"]

    def changes(*rows):
        out = live._replace_record((1,), iter([pd.DataFrame(rows, columns=columns)]), state)
        return [r for frame in out for r in frame.itertuples(index=False, name=None)]

    assert changes((1, 10, 7, 2020, "A", "B", None)) == [(2020, "A", 1, 0, 1), (2020, "B", 1, 0, 1)]
    assert changes((1, 10, 7, 2020, "A", "B", None), (1, 5, 6, 2020, "A", "B", "B")) == []  # a repeat and an older one
    assert changes((1, 20, 8, 2020, "A", "B", "A")) == [(2020, "A", -1, 0, -1), (2020, "B", -1, 0, -1), (2020, "A", 1, 1, 0), (2020, "B", 1, 0, 0)]
    assert changes((1, 20, 9, 2020, "A", "B", "B")) == [(2020, "A", -1, -1, 0), (2020, "B", -1, 0, 0)]  # two records of one moment
    assert changes((1, 30, 4, 2021, "A", "A", "A")) == [(2021, "A", 1, 1, 0)]


def test_live_tables_can_share_the_ingest_stream(spark, odd, odd_dir, scratch):
    parts = split_with_repeats(pq.read_table(os.path.join(odd_dir, "deliveries.parquet")))
    landing = os.path.join(scratch, "landing")
    cleaned, tally = os.path.join(scratch, "cleaned"), os.path.join(scratch, "tally")
    for i, part in enumerate(parts):
        land(part, landing, f"part-{i}")
        run(live.start_delivery_ingest, spark, landing, odd.aliases, cleaned, os.path.join(scratch, "ck1"))
        q = live.start_run_tally(spark, cleaned, None, tally, os.path.join(scratch, "ck2"),
                                 trigger={"availableNow": True}, max_files_per_trigger=2)
        q.awaitTermination()
        assert q.exception() is None
    want = odd.deliveries.where(F.col("batsman").isNotNull()).groupBy(F.col("batsman").alias("player")).agg(
        F.sum("batsman_runs").cast("long").alias("runs"), F.count(F.lit(1)).alias("balls"))
    cols = ["player", "runs", "balls"]
    assert rows(live.run_tally(spark, tally), cols) == rows(want, cols)


def test_readers_skip_an_attempt_that_never_finished(spark, scratch):
    from wicketlake.streaming import changelog

    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "player string, runs int")
    changelog.append_batch(rows, scratch, 0)
    # Made-up leftovers of a crash, with an id that sorts first.
    rows.limit(1).selectExpr("*", "0L batch_id", "'0' attempt").write.mode("append").partitionBy("batch_id").parquet(f"{scratch}/log")
    assert changelog.committed(spark, scratch).count() == 3

"""Every job with a DuckDB statement of its result agrees with it."""

import pytest

from compare import diff, duck, duck_rows, spark_rows
from wicketlake.plans import jobs
from wicketlake.plans.sql import result_statements

STATEMENTS = result_statements()


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement_on_odd_tables(spark, odd_dir, odd_con, name):
    df = getattr(jobs, name)(spark, odd_dir)
    got = spark_rows(df)
    want = duck_rows(odd_con, STATEMENTS[name], df.columns)
    assert got == want, diff(got, want)


SAME_TEAM_JOBS = ["team_stats", "points_table", "points_table_official", "standings", "toss_impact", "home_record",
                  "streaks", "team_seasons", "head_to_head", "live_points_table", "all_time_points"]


@pytest.fixture(scope="module")
def same_team_dir(odd_dir):
    """The odd tables plus made-up records that name one team on both sides."""
    import datetime
    import os
    import shutil
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="wicketlake-same-team-")
    for name in os.listdir(odd_dir):
        if name.endswith(".parquet") and name != "cricket_matches.parquet":
            shutil.copy(os.path.join(odd_dir, name), folder)
    matches = pq.read_table(os.path.join(odd_dir, "cricket_matches.parquet"))
    first = matches.slice(0, 1).to_pylist()[0]
    extra = []
    for i, winner in enumerate([first["team1"], None]):
        row = dict(first)
        row.update(id=9_000_000_000 + i, team2=first["team1"], toss_winner=first["team1"], winner=winner,
                   date="2015-04-1" + str(i), ingested_at=datetime.datetime(2015, 5, 1, tzinfo=datetime.timezone.utc))
        extra.append(row)
    table = pa.concat_tables([matches, pa.Table.from_pylist(extra, schema=matches.schema)])
    pq.write_table(table, os.path.join(folder, "cricket_matches.parquet"))
    return folder


def test_late_balls_do_not_depend_on_session_time_zone(spark, odd_dir, odd_con):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = jobs.late_arrivals(spark, odd_dir)
        got = spark_rows(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == duck_rows(odd_con, STATEMENTS["late_arrivals"], df.columns)

"""Plan properties: no Python on the data path, filters and columns reach the scans."""

import pytest

from wicketlake.operators import cards, cleaning, players
from wicketlake.plans import jobs
from wicketlake.sources import Feeds
from wicketlake.sources.schemas import FEEDS, LOOKUPS

BATCH_JOBS = [
    "batting_stats", "bowling_stats", "team_stats", "points_table", "points_table_official", "standings",
    "streaks", "innings_progress", "partnerships", "match_features_prior", "season_report", "head_to_head",
    "batting_milestones", "late_arrivals", "venue_scoring", "first_innings_quantiles", "batting_correlation",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_workers_in_batch_plans(spark, odd_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, odd_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_player_filter_and_columns_reach_the_scan(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    jobs.ingest_deliveries(spark, odd_dir)
    stats = players.batting_stats(Feeds(spark, odd_dir).deliveries).where("player = 'Someone'")
    plan = plan_of(stats)
    assert "PushedFilters: [IsNotNull(batsman), EqualTo(batsman,Someone)]" in plan
    assert "ReadSchema: struct<batsman:string,batsman_runs:int,match_id:bigint>" in plan
    assert f.deliveries is not None


BALL_SUMS = [
    "derive_results", "match_summary", "result_agreement", "batter_innings", "batting_milestones", "score_records",
    "chase_records",
]


@pytest.mark.parametrize("name", BALL_SUMS)
def test_balls_are_summed_without_sorting(spark, odd_dir, name):
    jobs.ingest_deliveries(spark, odd_dir)
    lines = plan_of(getattr(jobs, name)(spark, odd_dir)).splitlines()
    scans = [n for n, line in enumerate(lines) if "FileScan" in line and "_runs#" in line]
    assert scans
    for scan in scans:
        # The nearest aggregate above a scan is the one that reads its rows.
        assert "HashAggregate" in next(line for line in reversed(lines[:scan]) if "Aggregate" in line)


def test_current_records_take_one_shuffle(spark, odd_dir):
    jobs.ingest_matches(spark, odd_dir)
    assert plan_of(Feeds(spark, odd_dir).current).count("Exchange") == 1


def test_rivalries_build_no_grid_of_teams(spark, odd_dir):
    plan = plan_of(jobs.rivalries(spark, odd_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_home_record_reads_matches_once(spark, odd_dir):
    jobs.ingest_matches(spark, odd_dir)
    assert plan_of(jobs.home_record(spark, odd_dir)).count("FileScan") == 1


def test_ball_windows_are_partitioned_by_innings(spark, odd_dir):
    plan = plan_of(jobs.innings_progress(spark, odd_dir))
    assert "SinglePartition" not in plan and "Window" in plan


@pytest.fixture()
def landed_dir(spark, scratch):
    """Empty feeds that no ingest has cleaned yet."""
    for schema in (FEEDS["cricket_matches"], FEEDS["deliveries"], LOOKUPS["team_aliases"]):
        spark.createDataFrame([], schema.struct).write.parquet(f"{scratch}/{schema.name}.parquet")
    return scratch


# Jobs over balls that are not cleaned yet, with the times they read them.
BALL_PASSES = {
    "record_book": 2,
    "team_leaders": 1,
    "season_report": 2,
    "match_scorecards": 1,
    "season_caps": 1,
    "season_caps_official": 1,
    "score_records": 1,
    "player_seasons": 1,
    "points_table": 1,
    "result_agreement": 1,
    "innings_totals": 1,
    "standings": 1,
    "playoff_record": 1,
    "match_summary": 1,
    "season_run_rate_trend": 1,
    "split_extras": 1,
    "overview": 1,
    "player_profile": 4,
    "innings_progress": 1,
    "partnerships": 1,
}


@pytest.mark.parametrize("name", BALL_PASSES)
def test_landed_balls_are_shuffled_without_unused_columns(spark, landed_dir, name):
    job = {"match_scorecards": lambda *at: cards.match_scorecards(Feeds(*at).deliveries)}.get(name) or getattr(jobs, name)
    lines = plan_of(job(spark, landed_dir)).splitlines()
    assert sum("FileScan" in line and "non_striker" in line for line in lines) == BALL_PASSES[name]
    assert not any("Exchange" in line and "non_striker" in line for line in lines)


def test_rows_that_differ_in_an_unused_column_or_by_a_null_are_no_repeats(spark):
    rows = [(1, 1, 0, "A", None), (1, 1, 0, None, "A"), (1, 1, 0, "A", "A"), (1, 1, 0, "A", "A"), (1, 1, 0, None, None)]
    balls = spark.createDataFrame(rows, "match_id long, inning int, over int, bowler string, fielder string")
    assert cleaning.drop_repeats(balls, "match_id", "inning", "over").select("match_id").count() == 4

import pytest

from golden import raw_feeds
from wicketlake.operators import cleaning, features, players, teams, tournament


@pytest.fixture(scope="module")
def feeds(spark):
    m, d, a = raw_feeds(spark)
    return cleaning.clean_matches(m, a), cleaning.clean_deliveries(d, a)


def by_key(df, key="player"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_cleaning_keeps_distinct_rows_and_parses(feeds):
    m, d = feeds
    assert m.count() == 4 and d.count() == 11
    rows = by_key(m, "id")
    assert rows[4]["season"] == 0 and rows[4]["date"] is None
    assert rows[2]["city"] == "Unknown"
    assert rows[3]["winner"] is None and rows[3]["result_margin"] == 0.0 and rows[3]["match_result_type"] == "Unknown"
    assert rows[1]["team1"] == "Harbour Herons" and rows[3]["team2"] == "Quarry Badgers"


def test_batting_stats(feeds):
    got = by_key(players.batting_stats(feeds[1]))
    assert got["D1"] == dict(player="D1", total_runs=14, balls_faced=6, fours=2, sixes=1, matches=2, strike_rate=233.33, average=7.0)
    assert got["M1"] == dict(player="M1", total_runs=8, balls_faced=4, fours=0, sixes=1, matches=2, strike_rate=200.0, average=4.0)
    assert got["M2"] == dict(player="M2", total_runs=1, balls_faced=1, fours=0, sixes=0, matches=1, strike_rate=100.0, average=1.0)


def test_bowling_stats(feeds):
    got = by_key(players.bowling_stats(feeds[1]))
    assert got["D9"]["runs_conceded"] == 10 and got["D9"]["overs_bowled"] == pytest.approx(5 / 6)
    assert (got["D9"]["wickets"], got["D9"]["economy_rate"], got["D9"]["bowling_average"]) == (1, 12.0, 10.0)
    assert (got["M8"]["runs_conceded"], got["M8"]["economy_rate"], got["M8"]["bowling_average"]) == (5, 30.0, None)
    assert (got["M9"]["runs_conceded"], got["M9"]["wickets"], got["M9"]["economy_rate"]) == (11, 1, 22.0)


def test_official_rules_drop_run_outs_and_byes(feeds):
    got = by_key(players.bowling_stats(feeds[1], rules="official"))
    assert got["M9"]["wickets"] == 0 and got["D9"]["runs_conceded"] == 9
    bat = by_key(players.batting_stats(feeds[1], rules="official"))
    assert bat["D1"]["balls_faced"] == 5 and bat["D1"]["dismissals"] == 1 and bat["D1"]["average"] == 14.0
    assert bat["M2"]["average"] is None


def test_team_stats(feeds):
    got = by_key(teams.team_stats(feeds[0]), "team")
    assert got["Harbour Herons"] == dict(team="Harbour Herons", matches_played=2, wins=2, losses=0, win_pct=100.0, toss_wins=1, toss_and_match_wins=1)
    assert got["Riverside Owls"] == dict(team="Riverside Owls", matches_played=4, wins=1, losses=3, win_pct=25.0, toss_wins=3, toss_and_match_wins=1)
    assert got["Quarry Badgers"] == dict(team="Quarry Badgers", matches_played=2, wins=0, losses=2, win_pct=0.0, toss_wins=0, toss_and_match_wins=0)


def test_points_table_2019(feeds):
    pts = tournament.points_table(*feeds).where("season = 2019")
    got = {r["team"]: (r["played"], r["won"], r["lost"], r["points"], r["nrr"]) for r in pts.collect()}
    assert got == {"Harbour Herons": (2, 2, 0, 4, 4.0), "Quarry Badgers": (1, 0, 1, 0, 0.0), "Riverside Owls": (3, 0, 3, 0, -4.0)}


def test_team_win_rates_default_for_winless(feeds):
    rows = features.training_rows(feeds[0])
    got = {r["team"]: r["win_rate"] for r in features.team_win_rates(rows).collect()}
    assert got["Harbour Herons"] == 1.0 and got["Riverside Owls"] == pytest.approx(1 / 3) and got["Quarry Badgers"] == 0.5


def test_derived_results_on_fixture(feeds):
    from wicketlake.operators import innings
    got = {r["match_id"]: (r["result"], r["margin"], r["winner"]) for r in innings.derive_results(feeds[1]).collect()}
    assert got == {1: ("runs", 3, "Harbour Herons"), 2: ("wickets", 10, "Harbour Herons")}


def test_total_records(spark):
    # Invented teams; the second has no lowest innings.
    sides = ("runs", "wickets", "opponent", "season", "match_id")
    columns = ["team string"] + [f"{s}_{c} {'string' if c == 'opponent' else 'long'}" for s in ("high", "low") for c in sides]
    rows = [
        ("Herons", 210, 5, "Otters", 2019, 7, 90, 10, "Larks", 2020, 9),
        ("Otters", 231, 6, "Herons", 2019, 8, None, None, None, None, None),
        ("Larks", 231, 4, "Herons", 2021, 12, 90, 8, "Herons", 2018, 2),
    ]
    found = tournament.total_records(spark.createDataFrame(rows, ", ".join(columns))).collect()
    assert [tuple(r) for r in found] == [("Larks", 231, 4, "Herons", 2021, 12, "Herons", 90, 10, "Larks", 2020, 9)]

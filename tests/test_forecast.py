"""Season forecast against every possible result of a small, made-up league."""

from itertools import product

import pytest

from wicketlake.operators.forecast import season_forecast

FIXTURES = [("A", "B", 0.7), ("A", "B", 0.7), ("C", "D", 0.2), ("E", "A", 0.5), ("F", "B", 0.9), ("D", "E", 0.6), ("C", "F", 0.35),
            ("B", "C", 0.5), ("D", "A", 0.1), ("E", "F", 0.8)]


def enumerated(fixtures, places):
    teams = sorted({t for a, b, _ in fixtures for t in (a, b)})
    chance = dict.fromkeys(teams, 0.0)
    for wins in product((0, 1), repeat=len(fixtures)):
        weight, points = 1.0, dict.fromkeys(teams, 0)
        for (a, b, p), won in zip(fixtures, wins):
            weight *= p if won else 1 - p
            points[a if won else b] += 2
        for t in teams:
            if sum(points[o] > points[t] for o in teams) < places:
                chance[t] += weight
    return chance


@pytest.mark.parametrize("places", [1, 4])
def test_forecast_matches_all_results(spark, places):
    got = {r.team: r for r in season_forecast(spark.createDataFrame(FIXTURES, "team1 string, team2 string, p_team1 double"), places).collect()}
    assert {t: r.playoff_chance for t, r in got.items()} == pytest.approx(enumerated(FIXTURES, places), abs=0.02)
    assert sum(r.expected_points for r in got.values()) == pytest.approx(2 * len(FIXTURES))
    assert got["A"].fixtures == 4 and got["A"].expected_points == pytest.approx(2 * (0.7 + 0.7 + 0.5 + 0.9))


def test_fewer_teams_than_places_and_no_fixtures(spark):
    few = spark.createDataFrame(FIXTURES[:1], "team1 string, team2 string, p_team1 double")
    assert [r.playoff_chance for r in season_forecast(few).collect()] == [1.0, 1.0]
    assert season_forecast(few.limit(0)).count() == 0

"""Playoff race against every possible end of small, made-up seasons."""

import datetime
import random
from itertools import product

from wicketlake.operators.playoffs import playoff_race

SCHEMA = "season int, date date, team1 string, team2 string, winner string"


def by_enumeration(matches, places):
    """Fate of every team after every day, from all ways in which the later matches can end."""
    teams, found = sorted({t for m in matches for t in m[2:4]}), {}
    for day in {m[1] for m in matches}:
        points, later = dict.fromkeys(teams, 0), [m for m in matches if m[1] > day]
        for _, date, a, b, winner in matches:
            if date <= day:
                points[a] += 2 if winner == a else 0 if winner == b else 1
                points[b] += 2 if winner == b else 0 if winner == a else 1
        level, above = {t: set() for t in teams}, {t: set() for t in teams}
        for ends in product((0, 1, 2), repeat=len(later)):
            final = dict(points)
            for (_, _, a, b, _), gained in zip(later, ends):
                final[a] += gained
                final[b] += 2 - gained
            for t in teams:
                level[t].add(sum(final[o] >= final[t] for o in teams if o != t) < places)
                above[t].add(sum(final[o] > final[t] for o in teams if o != t) >= places)
        for t in teams:
            fate = "qualified" if level[t] == {True} else "eliminated" if above[t] == {True} else "open"
            found[matches[0][0], day, t] = (sum(t in m[2:4] for m in matches if m[1] <= day), points[t], sum(t in m[2:4] for m in later), fate)
    return found


def made_up_season(season, teams, days, rnd):
    matches = []
    for day in range(days):
        for _ in range(rnd.randint(1, 2)):
            a, b = rnd.sample(teams, 2)
            strong = min(a, b)
            matches.append((season, datetime.date(season, 4, 1 + day), a, b, rnd.choice([strong, strong, a, b, None, "Guests"])))
    return matches


def test_fates_match_all_possible_ends(spark):
    rnd = random.Random(11)
    seasons = [made_up_season(2001 + i, list("ABCDEFG")[:4 + i % 4], 5, rnd) for i in range(24)]
    rows = [m for matches in seasons for m in matches]
    odd = [(0, None, "A", "B", "A"), (2001, datetime.date(2001, 4, 1), "A", "A", "A")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    for places in (1, 2, 4):
        expected = {k: v for matches in seasons for k, v in by_enumeration(matches, places).items()}
        got = playoff_race(table, places).collect()
        assert {(r.season, r.date, r.team): (r.played, r.points, r.to_play, r.fate) for r in got} == expected and len(got) == len(expected)
        assert {v[3] for v in expected.values()} == {"qualified", "eliminated", "open"} or places == 4


def test_rivals_that_meet_each_other_settle_the_race(spark):
    """B and C trail A by a win with one match left, against each other, so only one of them can draw level."""
    day = lambda n: datetime.date(2005, 5, n)
    rows = [(2005, day(1), "A", "D", "A"), (2005, day(2), "B", "C", "B")]
    fates = {r.team: r.fate for r in playoff_race(spark.createDataFrame(rows, SCHEMA), 2).where("date = '2005-05-01'").collect()}
    assert fates == {"A": "qualified", "B": "open", "C": "open", "D": "eliminated"}


def test_no_matches(spark):
    assert playoff_race(spark.createDataFrame([], SCHEMA)).count() == 0

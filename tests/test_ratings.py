"""Ratings, scorecards, records and ground summaries against plain Python over the same rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from golden import raw_feeds
from wicketlake.operators import cards, cleaning, ratings, tournament
from wicketlake.sources import Feeds


def planted_results(spark, seasons=3, n=1500):
    """Made-up results of teams whose true ratings are known."""
    rnd, true = random.Random(6), {"Ash": 1.2, "Birch": 0.4, "Cedar": 0.0, "Elm": -0.5, "Fir": -1.1}
    rows = []
    for i in range(n):
        a, b = rnd.sample(list(true), 2)
        rows.append((2001 + i % seasons, a, b, a if rnd.random() < 1 / (1 + math.exp(true[b] - true[a])) else b))
    rows += [(2002, "Ash", "Ash", "Ash"), (2002, "Ash", "Fir", None), (2002, "Ash", "Fir", "Elm"), (0, "Fir", "Ash", "Fir")]
    return true, spark.createDataFrame(rows, "season int, team1 string, team2 string, winner string")


def test_planted_strengths_are_recovered(spark):
    true, results = planted_results(spark)
    got = {(r.season, r.team): r for r in ratings.team_strength(results).collect()}
    assert len(got) == 15 and sum(got[2003, t].matches for t in true) == 3000
    for team, rating in true.items():
        assert got[2003, team].win_chance == pytest.approx(1 / (1 + math.exp(-rating)), abs=0.05)
    assert sum(math.log(got[2002, t].win_chance / (1 - got[2002, t].win_chance)) for t in true) == pytest.approx(0, abs=1e-8)
    early = {(r.season, r.team): r for r in ratings.team_strength(results.where("season < 2003")).collect()}
    assert all(got[k].win_chance == pytest.approx(r.win_chance, abs=1e-12) for k, r in early.items())


def test_no_other_ratings_are_likelier():
    won = np.array([[0, 5, 9], [0, 0, 2], [1, 0, 0]], float)
    best = ratings.paired_ratings(won)
    value = lambda r: sum(won[i, j] * -math.log1p(math.exp(r[j] - r[i])) for i in range(3) for j in range(3)) - (r ** 2).sum() / 2
    assert all(value(best) > value(best + step) for step in np.vstack([np.eye(3), -np.eye(3)]) * 1e-3)


def test_run_values_match_plain_python(spark, small_dir):
    balls = Feeds(spark, small_dir).deliveries
    rows = balls.where("inning IN (1, 2)").collect()
    second = {r.match_id for r in rows if r.inning == 2}
    innings = defaultdict(list)
    for r in rows:
        if r.inning == 1 and r.match_id in second:
            innings[r.match_id].append(r)
    legal = lambda r: r.extras_type not in ("wides", "noballs")
    seen, states = defaultdict(list), []
    for own in innings.values():
        for r in own:
            earlier = [x for x in own if (x.over, x.ball) < (r.over, r.ball)]
            state = (sum(map(legal, earlier)), sum(x.is_wicket for x in earlier))
            seen[state].append(sum(x.total_runs for x in own) - sum(x.total_runs for x in earlier))
            states.append((r, state))
    worth = {s: sum(v) / len(v) for s, v in seen.items()}
    added, count = Counter(), Counter()
    for r, (bowled, down) in states:
        value = r.total_runs + worth.get((bowled + legal(r), down + r.is_wicket), 0) - worth[bowled, down]
        for role, player, sign in (("batting", r.batsman, 1), ("bowling", r.bowler, -1)):
            if player is not None:
                added[role, player] += sign * value
                count[role, player] += 1
    got = {(r["role"], r["player"]): r for r in ratings.run_values(balls).collect()}
    assert {k: r["balls"] for k, r in got.items()} == dict(count)
    assert {k: r["runs_added"] for k, r in got.items()} == pytest.approx(dict(added), abs=1e-6)


def test_scorecard_by_hand(spark):
    m, d, a = raw_feeds(spark)
    card = {(r["match_id"], r["inning"], r["card"], r["player"]): (r["runs"], r["balls"], r["wickets"], r["how_out"])
            for r in cards.match_scorecards(cleaning.clean_deliveries(d, a)).collect()}
    assert card[1, 1, "batting", "D1"] == (10, 3, None, "run out") and card[1, 2, "batting", "M1"] == (6, 2, None, "not out")
    assert card[1, 1, "bowling", "M9"] == (11, 3, 0, None) and card[1, 2, "bowling", "D9"] == (7, 3, 0, None)
    assert card[1, 1, "extras", None] == (1, None, None, None) and card[2, 1, "batting", "M1"] == (2, 2, None, "bowled")


def test_record_book_by_hand(spark):
    m, d, a = raw_feeds(spark)
    current = cleaning.resolve_latest(cleaning.clean_matches(m, a))[0]
    book = defaultdict(list)
    for r in cards.record_book(current, cleaning.clean_deliveries(d, a)).collect():
        book[r.record].append((r.holder, r.value, r.wickets, r.match_id, r.inning, r.season))
    assert book == {
        "highest_total": [("Harbour Herons", 11, 1, 1, 1, 2019)], "lowest_total": [("Riverside Owls", 2, 1, 2, 1, 2019)],
        "highest_score": [("D1", 10, None, 1, 1, 2019)], "most_wickets": [("D9", 1, None, 2, 1, 2019)]}


def test_merged_summaries_keep_the_rank_bound(spark):
    rnd = random.Random(2)
    rows = [(f"Ground {i % 2}", 2010 + i % 5, int(rnd.gauss(160, 30))) for i in range(40_000)] + [("Hill", 2012, 90), ("Hill", 2014, 120), ("Hill", 0, 5)]
    totals = spark.createDataFrame(rows, "venue string, season int, total long")
    spans = tournament.venue_score_spans(tournament.season_summaries(totals)).collect()
    assert len(spans) == 2 * 15 + 3
    for r in spans:
        own = sorted(t for v, s, t in rows if v == r.venue and r.first_season <= s <= r.last_season)
        assert r.innings == len(own)
        for value, share in ((r.p10_runs, 0.1), (r.median_runs, 0.5), (r.p90_runs, 0.9)):
            rank, slack = math.ceil(share * len(own)), max(1, 0.01 * len(own))
            assert own.index(value) + 1 - slack <= rank <= len(own) - own[::-1].index(value) + slack


def test_player_ratings_solve_the_penalised_squares(spark):
    """Made-up balls; the same sum is minimised by a dense solver."""
    rnd = random.Random(4)
    grounds = {i: f"Ground {i % 3}" for i in range(12)}
    rows = [(rnd.randrange(13), f"P{int(rnd.random() ** 2 * 9)}", f"P{5 + int(rnd.random() * 6)}", rnd.choice([0, 0, 1, 1, 2, 4, 6]),
             rnd.choice([None, None, "wides", "legbyes"]), int(rnd.random() < 0.1)) for _ in range(3000)]
    rows += [(1, None, "P5", 4, None, 0), (1, "P1", None, 4, None, 0), (2, "Once", "P5", 6, None, 0)]
    balls = spark.createDataFrame(rows, "match_id long, batsman string, bowler string, batsman_runs int, extras_type string, is_super_over int")
    current = spark.createDataFrame(list(grounds.items()), "id long, venue string")
    used = [(("batsman", b), ("bowler", w), ("venue", grounds[m]), runs) for m, b, w, runs, extra, late in rows
            if m in grounds and b and w and extra != "wides" and not late]
    names = sorted({n for *ball, _ in used for n in ball})
    x, y = np.zeros((len(used), len(names))), np.array([ball[3] for ball in used], float)
    for i, (*ball, _) in enumerate(used):
        x[i, [names.index(n) for n in ball]] = 1
    for penalty in (100.0, 3.0):
        effects = np.linalg.solve(x.T @ x + penalty * np.eye(len(names)), x.T @ (y - y.mean()))
        got = {(r.kind, r.name): r for r in ratings.player_ratings(current, balls, penalty).collect()}
        assert {n: r.rate for n, r in got.items()} == pytest.approx(dict(zip(names, 100 * (y.mean() + effects))), abs=1e-6)
        assert {n: r.balls for n, r in got.items()} == dict(zip(names, x.sum(0)))
    assert ratings.player_ratings(current, balls.limit(0)).count() == 0

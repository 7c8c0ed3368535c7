"""Which teams are sure of a playoff place, or out of reach of one, before a season ends.

A match deals out two points: both to one side, or one to each.  Whether the matches
left can end in a certain table is a question of passing points between teams that
still meet, so no combination of results is ever listed.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.operators.forecast import PLAYOFF_PLACES

#: Tasks that seasons are dealt to.
SEASON_TASKS = 64


def overfull(games: np.ndarray, room: np.ndarray) -> tuple[int, list[int]]:
    """How many points are left over if teams may take no more than ``room``, however their ``games``
    with each other end, and a small set of teams that have too many between them.

    Each game starts as a point for both sides.  A team with too many passes points on, by
    way of others if need be, to one that has room.
    """
    excess, crowd = 0, []
    held = games.copy()
    total = held.sum(1)
    for team in range(len(room)):
        while total[team] > room[team]:
            giver, reached, taker = {team: team}, [team], None
            for a in reached:
                if total[a] < room[a]:
                    taker = a
                    break
                for b in np.flatnonzero(held[a]).tolist():
                    if b not in giver:
                        giver[b] = a
                        reached.append(b)
            if taker is None:
                excess += int(total[team] - room[team])
                crowd = min(crowd or reached, reached, key=len)
                break
            steps, b = [], taker
            while b != team:
                steps.append((giver[b], b))
                b = giver[b]
            moved = min(total[team] - room[team], room[taker] - total[taker], *(held[s] for s in steps))
            for a, b in steps:
                held[a, b] -= moved
                held[b, a] += moved
            total[team] -= moved
            total[taker] += moved
    return excess, crowd


def is_qualified(team: int, points: np.ndarray, left: np.ndarray, places: int) -> bool:
    """Whether fewer than ``places`` others can end with at least the points of ``team``, even if it wins nothing more.

    ``left`` counts the matches that each pair still plays.
    """
    others = np.arange(len(points)) != team
    level = others & (points >= points[team])
    missing = places - level.sum()
    # Points that a team may still drop and yet draw level; it drops none against ``team`` or against those level already.
    spare = points + 2 * left.sum(1) - points[team]
    chasing = [c for c in np.argsort(-spare, kind="stable").tolist() if others[c] and not level[c] and spare[c] >= 0]

    def can_add(chosen: list[int], start: int) -> bool:
        if len(chosen) >= missing:
            return True
        for at in range(start, len(chasing)):
            more = [*chosen, chasing[at]]
            if not overfull(left[np.ix_(more, more)], spare[more])[0] and can_add(more, at + 1):
                return True
        return False

    return not can_add([], 0)


def is_eliminated(team: int, points: np.ndarray, left: np.ndarray, places: int) -> bool:
    """Whether at least ``places`` others end with more points than ``team``, even if it wins all its matches."""
    room = points[team] + 2 * left[team].sum() - points
    tried = set()

    def can_hold(held: frozenset[int], above: int) -> bool:
        """Whether all of ``held`` but ``above`` teams can stay at or below the points of ``team``."""
        if held in tried:
            return False
        tried.add(held)
        rows = np.array(sorted(held), int)
        games = left[np.ix_(rows, rows)]
        excess, crowd = overfull(games, room[rows])
        # A team that may end above takes at most all points of its games, which bounds what leaving teams out can mend.
        relief = 2 * games.sum(1) - room[rows]
        if excess > np.sort(relief)[::-1][:above].clip(0).sum():
            return False
        # One of the teams that have too many between them has to end above.
        return not excess or any(can_hold(held - {int(rows[x])}, above - 1) for x in sorted(crowd, key=lambda x: -relief[x]))

    return not can_hold(frozenset(range(len(points))) - {team}, places - 1)


def _season_race(places: int):
    """All match days of one season."""

    def run(table: pa.Table) -> pa.Table:
        season = table.column("season")[0].as_py()
        teams = sorted({*table.column("team1").to_pylist(), *table.column("team2").to_pylist()})
        days = sorted(set(table.column("date").to_pylist()))
        place, day = {t: n for n, t in enumerate(teams)}, {d: n for n, d in enumerate(days)}
        points, met = np.zeros((len(days), len(teams)), np.int64), np.zeros((len(days), len(teams), len(teams)), np.int64)
        for row in table.to_pylist():
            d, a, b = day[row["date"]], place[row["team1"]], place[row["team2"]]
            points[d, a] += row["points1"] * row["n"]
            points[d, b] += (2 - row["points1"]) * row["n"]
            met[d, a, b] += row["n"]
            met[d, b, a] += row["n"]
        points, met = points.cumsum(0), met.cumsum(0)
        left = met[-1] - met
        fate = np.full(points.shape, "open", object)
        for t in range(len(teams)):
            # What is settled on one day stays so, hence the first such day is found by halving.
            for name, settled in (("qualified", is_qualified), ("eliminated", is_eliminated)):
                fate[bisect_left(range(len(days)), True, key=lambda d: settled(t, points[d], left[d], places)):, t] = name
        return pa.table({
            "season": pa.array([season] * fate.size, pa.int32()), "date": pa.array(np.repeat(np.array(days, "datetime64[D]"), len(teams))),
            "team": teams * len(days), "played": met.sum(2).ravel(), "points": points.ravel(), "to_play": left.sum(2).ravel(),
            "fate": pa.array(fate.ravel(), pa.string())})

    return run


def playoff_race(current: DataFrame, places: int = PLAYOFF_PLACES) -> DataFrame:
    """Every team's points after each match day of its season, and whether a playoff place is certain or out of reach.

    A win gives 2 points, a match without a winner 1 to each side.  ``fate`` is 'qualified' if fewer
    than ``places`` other teams can still draw level, 'eliminated' if that many are sure to end above,
    and 'open' otherwise.  Matches are counted by day and pair of teams first, so a season's
    task reads no more rows than there are such pairs.
    """
    points = F.when(F.col("winner") == F.col("team1"), 2).when(F.col("winner") == F.col("team2"), 0).otherwise(1)
    results = current.where((F.col("season") != 0) & (F.col("team1") != F.col("team2")))
    counted = results.groupBy("season", "date", "team1", "team2", points.alias("points1")).agg(F.count(F.lit(1)).alias("n"))
    # Seasons are few rows but much work; a set number of tasks keeps Spark from merging them into one.
    return counted.repartition(SEASON_TASKS, "season").groupBy("season").applyInArrow(
        _season_race(places), "season int, date date, team string, played long, points long, to_play long, fate string")

"""Declared schemas of the raw feeds.

Raw tables are read by column name and cast to these types.  Columns marked
required must be present; optional ones are added as NULL when a feed lacks
them, and unknown extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


class MissingColumnError(ValueError):
    """A raw table lacks a column the cleaning rules need."""


@dataclass(frozen=True)
class FeedSchema:
    name: str
    fields: tuple[tuple[str, T.DataType, bool], ...]  # (column, type, required)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t, _ in self.fields])

    @property
    def columns(self) -> list[str]:
        return [c for c, _, _ in self.fields]

    @property
    def required(self) -> list[str]:
        return [c for c, _, req in self.fields if req]


_S, _I, _L, _TS, _D = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.DateType()

RAW_MATCHES = FeedSchema(
    "cricket_matches",
    (
        ("id", _L, True),
        ("season", _I, True),
        ("city", _S, False),
        ("date", _S, True),
        ("team1", _S, True),
        ("team2", _S, True),
        ("toss_winner", _S, True),
        ("toss_decision", _S, True),
        ("result", _S, True),
        ("dl_applied", _I, False),
        ("winner", _S, True),
        ("result_margin", _S, True),
        ("eliminator", _S, False),
        ("method", _S, False),
        ("umpire1", _S, False),
        ("umpire2", _S, False),
        ("venue", _S, True),
        ("ingested_at", _TS, True),
    ),
)

RAW_DELIVERIES = FeedSchema(
    "deliveries",
    (
        ("over", _I, True),
        ("ball", _I, True),
        ("batsman", _S, True),
        ("non_striker", _S, False),
        ("bowler", _S, True),
        ("is_super_over", _I, False),
        ("wide_runs", _I, False),
        ("bye_runs", _I, False),
        ("legbye_runs", _I, False),
        ("noball_runs", _I, False),
        ("penalty_runs", _I, False),
        ("batsman_runs", _S, True),
        ("extra_runs", _S, True),
        ("total_runs", _S, True),
        ("is_wicket", _S, True),
        ("player_dismissed", _S, False),
        ("dismissal_kind", _S, False),
        ("fielder", _S, False),
        ("extras_type", _S, False),
        ("match_id", _L, True),
        ("inning", _I, True),
        ("batting_team", _S, True),
        ("bowling_team", _S, True),
        ("ingested_at", _TS, True),
    ),
)

FIXTURES = FeedSchema(
    "upcoming_fixtures",
    (
        ("fixture_id", _L, True),
        ("scheduled_date", _D, True),
        ("team1", _S, True),
        ("team2", _S, True),
        ("toss_winner", _S, False),
        ("toss_decision", _S, False),
        ("venue", _S, True),
    ),
)

TEAM_ALIASES = FeedSchema("team_aliases", (("old_name", _S, True), ("new_name", _S, True)))
TEAM_CODES = FeedSchema("team_codes", (("team", _S, True), ("code", _S, True)))
VENUE_BANDS = FeedSchema(
    "venue_bands",
    (("band", _S, True), ("low_score", T.DoubleType(), True), ("high_score", T.DoubleType(), False)),
)
TEAM_OVERRIDES = FeedSchema("team_overrides", (("team", _S, True), ("win_pct", T.DoubleType(), False)))

LOOKUPS = {s.name: s for s in (TEAM_ALIASES, TEAM_CODES, VENUE_BANDS, TEAM_OVERRIDES)}
FEEDS = {s.name: s for s in (RAW_MATCHES, RAW_DELIVERIES, FIXTURES)}

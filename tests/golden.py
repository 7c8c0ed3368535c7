"""A small dirty pair of feeds built by hand, with expected results worked out by hand.

The teams, grounds and players are made up for the tests.  The rows hold an
exact repeat, former team names, junk numbers, an unreadable date, a
no-result, a tie, extras of several kinds, a run-out, a wicketless bowler, a
winless team and a match without balls.  Missing-value tokens of the landed
text are given as NULL, as a CSV loader that knows them would.
"""

import datetime

from pyspark.sql import functions as F

from wicketlake.sources.feeds import _conform
from wicketlake.sources.schemas import RAW_DELIVERIES, RAW_MATCHES, TEAM_ALIASES

LANDED = datetime.datetime(2019, 5, 1, 12, 0, tzinfo=datetime.timezone.utc)

ALIASES = [
    ("Harbour Lanterns", "Harbour Herons"),
    ("Quarry Foxes", "Quarry Otters"),
    ("Quarry Otters", "Quarry Badgers"),
    ("Old Mill Drummers", "Quarry Badgers"),
    ("Saltmarsh Bells", "Saltmarsh Kites"),
]

MATCH_COLS = "id long, season int, city string, date string, team1 string, team2 string, toss_winner string, toss_decision string, result string, winner string, result_margin string, venue string"
MATCHES = [
    (1, 2019, "Delhi", "2019-04-01", "Harbour Lanterns", "Riverside Owls", "Riverside Owls", "field", "runs", "Harbour Lanterns", "3", "North Ground, Delhi"),
    (1, 2019, "Delhi", "2019-04-01", "Harbour Lanterns", "Riverside Owls", "Riverside Owls", "field", "runs", "Harbour Lanterns", "3", "North Ground, Delhi"),
    (2, 2019, None, "2019-04-05", "Riverside Owls", "Harbour Herons", "Harbour Herons", "field", "wickets", "Harbour Herons", "10", "West Ground, Mumbai"),
    (3, 2019, "Mumbai", "2019-04-09", "Riverside Owls", "Old Mill Drummers", "Riverside Owls", "bat", None, None, "NA", "West Ground, Mumbai"),
    (4, 2020, "Mohali", "not-a-date", "Quarry Badgers", "Riverside Owls", "Riverside Owls", "bat", "tie", "Riverside Owls", "0", "Hill Ground"),
]

BALL_COLS = "match_id long, inning int, batting_team string, bowling_team string, over int, ball int, batsman string, non_striker string, bowler string, batsman_runs string, extra_runs string, total_runs string, extras_type string, is_wicket string, player_dismissed string, dismissal_kind string, fielder string"
DD, MI, DC = "Harbour Lanterns", "Riverside Owls", "Harbour Herons"
BALLS = [
    (1, 1, DD, MI, 1, 1, "D1", "D2", "M9", "4", "0", "4", None, "0", None, None, None),
    (1, 1, DD, MI, 1, 1, "D1", "D2", "M9", "4", "0", "4", None, "0", None, None, None),
    (1, 1, DD, MI, 1, 2, "D1", "D2", "M9", "0", "1", "1", "wides", "0", None, None, None),
    (1, 1, DD, MI, 1, 3, "D1", "D2", "M9", "6", "0", "6", None, "0", None, None, None),
    (1, 1, DD, MI, 1, 4, "D1", "D2", "M9", "0", "0", "0", None, "1", "D1", "run out", "M2"),
    (1, 2, MI, DD, 1, 1, "M1", "M2", "D9", "6", "0", "6", None, "0", None, None, None),
    (1, 2, MI, DD, 1, 2, "M1", "M2", "D9", "0", "1", "1", "legbyes", "0", None, None, None),
    (1, 2, MI, DD, 1, 3, "M2", "M1", "D9", "1", "0", "1", None, "0", None, None, None),
    (2, 1, MI, DC, 1, 1, "M1", "M2", "D9", "2", "0", "2", None, "0", None, None, None),
    (2, 1, MI, DC, 1, 2, "M1", "M2", "D9", "x", "0", "x", None, "1", "M1", "bowled", None),
    (2, 2, DC, MI, 1, 1, "D1", "D2", "M8", "0", "1", "1", "noballs", "0", None, None, None),
    (2, 2, DC, MI, 1, 2, "D1", "D2", "M8", "4", "0", "4", None, "0", None, None, None),
]


def raw_feeds(spark):
    m = spark.createDataFrame(MATCHES, MATCH_COLS).withColumn("ingested_at", F.lit(LANDED))
    d = spark.createDataFrame(BALLS, BALL_COLS).withColumn("ingested_at", F.lit(LANDED))
    a = spark.createDataFrame(ALIASES, "old_name string, new_name string")
    return _conform(m, RAW_MATCHES), _conform(d, RAW_DELIVERIES), _conform(a, TEAM_ALIASES)

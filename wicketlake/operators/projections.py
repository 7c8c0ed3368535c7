"""What earlier seasons say about an innings in progress.

The state of an innings after each over is looked up in a table of states.  The
table holds sums for each season, so a window over seasons gives what was known
before any of them.  States seen seldom lean on the coarser states around them.
The table is bounded by seasons and states, not by matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.operators.players import ball_seasons, not_extra, regular_innings

LEGAL_BALLS = 120
WICKETS = 10
#: A coarser state counts as much as so many innings in the finer one.
PRIOR_INNINGS = 15


def over_states(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs, wickets and balls left after each over of innings 1 and 2 of matches that have both.

    ``total`` is the whole innings and ``first_total`` the whole first innings.  Matches
    without a season are left out.
    """
    overs = regular_innings(deliveries).groupBy("match_id", "inning", "over").agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).cast("long").alias("r"),
        F.coalesce(F.sum("is_wicket"), F.lit(0)).cast("long").alias("w"), F.count_if(not_extra("wides", "noballs")).alias("legal"))
    match, innings = Window.partitionBy("match_id"), Window.partitionBy("match_id", "inning")
    so_far = innings.orderBy("over").rowsBetween(Window.unboundedPreceding, 0)
    states = overs.select(
        "match_id", "inning", "over", F.sum("r").over(so_far).alias("runs"), F.sum("w").over(so_far).alias("wickets"),
        F.greatest(LEGAL_BALLS - F.sum("legal").over(so_far), F.lit(0)).alias("balls_left"), F.sum("r").over(innings).alias("total"),
        F.sum(F.when(F.col("inning") == 1, F.col("r"))).over(match).alias("first_total"), F.max("inning").over(match).alias("last_inning"))
    return ball_seasons(matches, states.where("first_total IS NOT NULL AND last_inning = 2").drop("last_inning")).where("season != 0")


def known_before(rows: DataFrame, state: dict[str, Column], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with the smoothed means of ``sums`` over earlier seasons; the earliest season is left out.

    ``state`` lists what describes a state, the most telling part first: each prefix of it is
    a coarser state.
    """
    rows, parts = rows.withColumns(state), list(state)
    table = rows.groupBy("season", *parts).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c.cast("double")).alias(f"sum_{name}") for name, c in sums.items()])
    means: dict[str, Column] = {}
    for depth in range(len(parts) + 1):
        before = Window.partitionBy(*parts[:depth]).orderBy("season").rangeBetween(Window.unboundedPreceding, -1)
        n = F.coalesce(F.sum("n").over(before), F.lit(0))
        total = {name: F.coalesce(F.sum(f"sum_{name}").over(before), F.lit(0.0)) for name in sums}
        means = {name: (total[name] + PRIOR_INNINGS * means[name]) / (n + PRIOR_INNINGS) if means else F.try_divide(total[name], n) for name in sums}
        table = table.withColumns({f"{name}_{depth}": mean for name, mean in means.items()})
        means = {name: F.col(f"{name}_{depth}") for name in sums}
    known = table.select("season", *parts, *[mean.alias(name) for name, mean in means.items()]).where(F.col(next(iter(sums))).isNotNull())
    return rows.join(known, ["season", *parts])


def chase_win_probability(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Chance that each chase succeeds, after every over of it, learned from earlier seasons.

    A chase is described by the runs it needs per ball, the overs left and the wickets
    left.  Once the target is reached the chance is 1.
    """
    chase = over_states(matches, deliveries).where("inning = 2").select(
        "match_id", "over", "season", F.greatest(F.col("first_total") + 1 - F.col("runs"), F.lit(0)).alias("runs_needed"), "balls_left",
        F.greatest(WICKETS - F.col("wickets"), F.lit(0)).alias("wickets_left"), (F.col("total") > F.col("first_total")).alias("won"))
    state = {
        "pace": F.least(F.floor(6 * F.col("runs_needed") / F.greatest("balls_left", F.lit(1))), F.lit(20)),
        "overs_left": F.ceil(F.col("balls_left") / 18),
        "batters": F.ceil(F.col("wickets_left") / 3),
    }
    known = known_before(chase, state, {"chance": F.col("won").cast("int")})
    return known.select("match_id", "over", "season", "runs_needed", "balls_left", "wickets_left", "won",
                        F.when(F.col("runs_needed") == 0, 1.0).otherwise(F.col("chance")).alias("win_probability"))


def projected_totals(matches: DataFrame, deliveries: DataFrame, spread: float = 1.2816) -> DataFrame:
    """The first-innings total to expect after every over, with a range for four innings in five.

    The runs still to come are learned from earlier seasons by overs left and wickets down.
    The range is ``spread`` standard deviations wide on either side.
    """
    first = over_states(matches, deliveries).where("inning = 1").withColumn("more", F.col("total") - F.col("runs"))
    known = known_before(first, {"overs_left": F.ceil(F.col("balls_left") / 6), "down": F.least("wickets", F.lit(WICKETS))},
                         {"mean": F.col("more"), "square": F.col("more") * F.col("more")})
    away = spread * F.sqrt(F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    return known.select("match_id", "over", "season", "runs", "wickets", "balls_left", "total", (F.col("runs") + F.col("mean")).alias("projected_total"),
                        (F.col("runs") + F.greatest(F.col("mean") - away, F.lit(0.0))).alias("low"), (F.col("runs") + F.col("mean") + away).alias("high"))

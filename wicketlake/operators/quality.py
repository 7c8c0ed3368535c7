"""Data-quality reports over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions import utc_day


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Stored type, row count and NULL count of every column, in one scan."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
    )
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("rows"),
            F.col(f"__n{i}").alias("nulls"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.inline(F.array(*rows)))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`profile` of several tables, stacked."""
    parts = [profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_values(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct seasons, teams (``team1``), players and venues as (kind, value)."""
    def kind(df: DataFrame, name: str, value: F.Column) -> DataFrame:
        return df.select(F.lit(name).alias("kind"), value.alias("value"))

    parts = [
        kind(matches, "season", F.col("season").cast("string")),
        kind(matches, "team", F.col("team1")),
        kind(deliveries, "player", F.col("batsman")),
        kind(deliveries, "player", F.col("bowler")),
        kind(matches, "venue", F.col("venue")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    keep = F.col("value").isNotNull() & ((F.col("kind") != "player") | (F.col("value") != ""))
    return out.where(keep).distinct()


def orphan_report(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Match ids present in only one of the two feeds, with raw row counts."""
    balls = raw_deliveries.groupBy("match_id").agg(F.count(F.lit(1)).alias("balls"))
    recs = raw_matches.groupBy(F.col("id").alias("match_id")).agg(F.count(F.lit(1)).alias("records"))
    j = balls.join(recs, "match_id", "full_outer").where(F.col("balls").isNull() | F.col("records").isNull())
    return j.where(F.col("match_id").isNotNull()).select(
        "match_id",
        F.when(F.col("records").isNull(), "no_match_record").otherwise("no_deliveries").alias("issue"),
        F.coalesce(F.col("balls"), F.lit(0)).cast("long").alias("balls"),
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
    )


def late_arrivals(raw_deliveries: DataFrame, current: DataFrame, days: int = 2) -> DataFrame:
    """Balls that landed ``days`` or more days after their match day (UTC).

    The cut-off is midnight UTC, so balls are first summarised per match and
    landing day; only those day rows meet the match records.
    """
    per_day = raw_deliveries.groupBy("match_id", utc_day("ingested_at").alias("landed")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")
    )
    dates = current.where(F.col("date").isNotNull()).select(F.col("id").alias("match_id"), "date")
    late = per_day.join(dates, "match_id").where(F.col("landed") >= F.date_add("date", days))
    return late.groupBy("match_id").agg(
        F.sum("n").cast("long").alias("late_balls"),
        F.min("first").alias("first_late_at"),
        F.max("last").alias("last_late_at"),
    )

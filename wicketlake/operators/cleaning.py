"""Cleaning the landed feeds and keeping one current record per match.

Cleaning follows a fixed order: exact repeats of raw rows are dropped first,
then text is parsed and team names are recoded.  The recode is a left join
with the alias lookup, so Spark broadcasts the lookup when its measured size
allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions import iso_date, lenient_decimal, lenient_int

MATCH_TEAM_COLUMNS = ("team1", "team2", "toss_winner", "winner")
DELIVERY_TEAM_COLUMNS = ("batting_team", "bowling_team")

CLEAN_MATCH_COLUMNS = [
    "id", "season", "city", "date", "team1", "team2", "toss_winner", "toss_decision", "result",
    "dl_applied", "winner", "result_margin", "eliminator", "method", "umpire1", "umpire2", "venue",
    "ingested_at", "match_result_type",
]

CLEAN_DELIVERY_COLUMNS = [
    "over", "ball", "batsman", "non_striker", "bowler", "is_super_over", "wide_runs", "bye_runs",
    "legbye_runs", "noball_runs", "penalty_runs", "batsman_runs", "extra_runs", "total_runs",
    "is_wicket", "player_dismissed", "dismissal_kind", "fielder", "extras_type", "match_id",
    "inning", "batting_team", "bowling_team", "ingested_at",
]


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One ``(old_name, new_name)`` row per old name."""
    return (
        aliases.where(F.col("old_name").isNotNull())
        .groupBy("old_name")
        .agg(F.min("new_name").alias("new_name"))
    )


def normalize_teams(df: DataFrame, columns: tuple[str, ...] | list[str], aliases: DataFrame) -> DataFrame:
    """Replace names in ``columns`` that equal an old name by its new name.

    Matching is exact and takes one step: a new name that is itself an old
    name is not mapped again, and NULL stays NULL.  Column order is kept.
    """
    lookup = alias_lookup(aliases)
    for c in columns:
        old, new = f"__old_{c}", f"__new_{c}"
        side = lookup.select(F.col("old_name").alias(old), F.col("new_name").alias(new))
        df = df.join(side, df[c] == side[old], "left").withColumn(c, F.coalesce(F.col(new), F.col(c)))
        df = df.drop(old, new)
    return df


def row_hash(columns: list[str], salt: str | None = None) -> F.Column:
    """A 64-bit hash of the values and NULL flags of ``columns``."""
    parts = [F.lit(salt)] if salt else []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def drop_repeats(raw: DataFrame, *keys: str) -> DataFrame:
    """``raw`` without exact repeats, known by ``keys`` and two hashes instead of the whole row.

    The hashes are of 64 bits and cover every column together with its NULL
    flag (so values moving between columns do not collide).  Two rows are
    taken as repeats when they share the keys and both hashes: different rows
    collide only with probability about 2**-128 within one key.  A batch query
    thus shuffles only the columns it uses; a stream's state holds the keys and
    hashes, and without a watermark a repeat is caught however late it lands.
    """
    tagged = raw.withColumns({"__h1": row_hash(raw.columns), "__h2": row_hash(raw.columns, salt="second")})
    if not raw.isStreaming:
        tagged = tagged.repartition(*keys)
    return tagged.dropDuplicates([*keys, "__h1", "__h2"]).drop("__h1", "__h2")


def clean_matches(raw: DataFrame, aliases: DataFrame, dedup: bool = True) -> DataFrame:
    """Cleaned match records.

    Exact repeats count once; ``date`` becomes a real ``yyyy-MM-dd`` day or
    NULL; ``season`` is overwritten by the year of ``date`` (0 without one);
    ``result_margin`` becomes a number (0 when unreadable); the four team
    columns are recoded; ``match_result_type`` is ``result`` or 'Unknown';
    a NULL ``city`` becomes 'Unknown'.  ``dedup=False`` is for callers that
    have already dropped repeats, such as a stream.
    """
    df = raw.dropDuplicates() if dedup else raw
    df = df.withColumns(
        {
            "date": iso_date("date"),
            "result_margin": lenient_decimal("result_margin", 0.0),
            "city": F.coalesce(F.col("city"), F.lit("Unknown")),
            "match_result_type": F.coalesce(F.col("result"), F.lit("Unknown")),
        }
    ).withColumn("season", F.coalesce(F.year("date"), F.lit(0)).cast("int"))
    df = normalize_teams(df, MATCH_TEAM_COLUMNS, aliases)
    return df.select(*CLEAN_MATCH_COLUMNS)


def clean_deliveries(raw: DataFrame, aliases: DataFrame, dedup: bool = True) -> DataFrame:
    """Cleaned balls.

    Exact repeats count once; the four run and wicket columns become ints
    (0 when unreadable; ``total_runs`` is not recomputed); NULL dismissal
    columns become ''; both team columns are recoded; ``extras_type`` keeps
    NULL.  ``dedup=False`` is for callers that have already dropped repeats.

    The balls of an over stay together, so that sums over them shrink before
    the next shuffle; a match id with a huge share of the rows is still spread.
    """
    df = drop_repeats(raw, "match_id", "inning", "over") if dedup else raw
    df = df.withColumns(
        {c: lenient_int(c) for c in ("batsman_runs", "extra_runs", "total_runs", "is_wicket")}
        | {c: F.coalesce(F.col(c), F.lit("")) for c in ("player_dismissed", "dismissal_kind", "fielder")}
    )
    df = normalize_teams(df, DELIVERY_TEAM_COLUMNS, aliases)
    return df.select(*CLEAN_DELIVERY_COLUMNS)


def resolve_latest(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned records into (current, quarantine).

    Per id the records with the greatest ``ingested_at`` are kept; equal
    records count once.  An id whose latest landing holds one record goes to
    ``current``; one with several different records goes to ``quarantine``.
    Records without an id or a landing time are left out.

    One aggregate per id holds the least and the greatest of its latest
    records, which differ when the landing is in conflict.  An id that landed
    very many times is thus reduced map-side, and current records take a
    single shuffle.
    """
    landed = records.where(F.col("id").isNotNull() & F.col("ingested_at").isNotNull())
    record = F.struct(*records.columns).alias("record")
    latest = landed.groupBy("id").agg(
        F.min(F.struct((-F.unix_micros("ingested_at")).alias("newest_first"), record)).alias("least"),
        F.max(F.struct("ingested_at", record)).alias("greatest"),
    )
    agrees = F.col("least.record") == F.col("greatest.record")
    current = latest.where(agrees).select(*[F.col(f"greatest.record.{c}").alias(c) for c in records.columns])
    conflicts = latest.where(~agrees).select(F.col("id").alias("__id"), F.col("greatest.ingested_at").alias("__latest"))
    quarantine = records.join(
        conflicts, (F.col("id") == F.col("__id")) & (F.col("ingested_at") == F.col("__latest")), "left_semi"
    ).dropDuplicates()
    return current, quarantine


def merge_match_updates(
    current: DataFrame, quarantine: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of cleaned records into the current table.

    The state is the current table plus the quarantined ties, so merging is
    order-free and re-applying a merged batch changes nothing.  Only ids that
    the batch touches are re-resolved; the rest of the state passes through.
    """
    state = current.unionByName(quarantine)
    touched = batch.select("id").distinct()
    untouched = state.join(touched, "id", "left_anti")
    changed = state.join(touched, "id", "left_semi").unionByName(batch)
    new_current, new_quarantine = resolve_latest(changed)
    cols = current.columns
    untouched_current = untouched.join(quarantine.select("id").distinct(), "id", "left_anti")
    untouched_quarantine = untouched.join(quarantine.select("id").distinct(), "id", "left_semi")
    return (
        untouched_current.select(*cols).unionByName(new_current),
        untouched_quarantine.select(*cols).unionByName(new_quarantine),
    )


def team_name_report(raw_matches: DataFrame, raw_deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct raw team name in the feeds with the name it maps to."""
    names = [raw_matches.select(F.col(c).alias("raw_name")) for c in MATCH_TEAM_COLUMNS]
    names += [raw_deliveries.select(F.col(c).alias("raw_name")) for c in DELIVERY_TEAM_COLUMNS]
    distinct = names[0]
    for other in names[1:]:
        distinct = distinct.unionByName(other)
    distinct = distinct.where(F.col("raw_name").isNotNull()).distinct()
    lookup = alias_lookup(aliases)
    return distinct.join(lookup, distinct["raw_name"] == lookup["old_name"], "left").select(
        "raw_name",
        F.coalesce(F.col("new_name"), F.col("raw_name")).alias("team"),
        F.col("new_name").isNotNull().alias("aliased"),
    )

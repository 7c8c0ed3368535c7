"""Live tables kept current while the feeds stream in.

All jobs read the landed files as a stream with the declared raw schema and
clean every micro-batch with the same operators as the batch jobs.  Exact
repeats are removed by streaming deduplication, whose state lives in the
checkpoint, so a repeat is dropped even when it lands in another batch or
after a restart.  No watermark is set: late rows, even months late, are
always counted.  Progress is saved in ``checkpoint`` and a restarted query
resumes from it; ``foreachBatch`` sinks write through an idempotent change
log, so a replayed batch is never counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from wicketlake.operators.cleaning import CLEAN_MATCH_COLUMNS, clean_deliveries, clean_matches, drop_repeats, row_hash
from wicketlake.operators.players import not_extra
from wicketlake.operators.teams import team_matches
from wicketlake.sources.feeds import _conform
from wicketlake.sources.schemas import RAW_DELIVERIES, RAW_MATCHES, FeedSchema
from wicketlake.sources.tables import is_file
from wicketlake.streaming import changelog


def read_feed_stream(spark: SparkSession, path: str, schema: FeedSchema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed files under ``path`` as a stream of raw rows.

    ``path`` is a landing folder, or one file, which is then watched by name
    inside its folder.
    """
    reader = spark.readStream.schema(schema.struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return _conform(reader.parquet(path), schema)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ---------------------------------------------------------------- cleaned balls

def start_delivery_ingest(
    spark: SparkSession, source: str, aliases: DataFrame, table: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append cleaned, de-duplicated balls to the Parquet table at ``table``.

    The file sink commits each batch in its own metadata log, which together
    with the checkpoint gives exactly-once output across restarts.
    """
    raw = read_feed_stream(spark, source, RAW_DELIVERIES, max_files_per_trigger)
    cleaned = clean_deliveries(drop_repeats(raw, "match_id"), aliases, dedup=False)
    writer = cleaned.writeStream.format("parquet").option("path", table).outputMode("append")
    return _start(writer, checkpoint, trigger)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned balls written so far (only committed batches)."""
    return spark.read.parquet(table)


CLEAN_BALL_SCHEMA = (
    "over int, ball int, batsman string, non_striker string, bowler string, is_super_over int, wide_runs int, "
    "bye_runs int, legbye_runs int, noball_runs int, penalty_runs int, batsman_runs int, extra_runs int, "
    "total_runs int, is_wicket int, player_dismissed string, dismissal_kind string, fielder string, "
    "extras_type string, match_id bigint, inning int, batting_team string, bowling_team string, "
    "ingested_at timestamp"
)


def _ball_stream(
    spark: SparkSession, source: str, aliases: DataFrame | None, max_files_per_trigger: int | None
) -> DataFrame:
    """Cleaned balls as a stream.

    With ``aliases`` the source is a landing folder of raw balls, which this
    stream de-duplicates and cleans itself.  With ``aliases=None`` the source
    is the table written by :func:`start_delivery_ingest`: its commit log lists
    only committed files and its rows are already de-duplicated, so several
    live tables can share one de-duplication state instead of keeping one each.
    """
    if aliases is not None:
        raw = read_feed_stream(spark, source, RAW_DELIVERIES, max_files_per_trigger)
        return clean_deliveries(drop_repeats(raw, "match_id"), aliases, dedup=False)
    reader = spark.readStream.schema(CLEAN_BALL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


# ---------------------------------------------------------------- aggregates

RUN_TALLY_SCHEMA = "player string, runs bigint, balls bigint"
INNINGS_SCHEMA = (
    "match_id bigint, inning int, batting_team string, runs bigint, wickets bigint, "
    "legal_balls bigint, last_ball_at timestamp"
)


COMPACT_EVERY = 10


def _start_aggregate(
    agg: DataFrame, table: str, checkpoint: str, trigger: dict | None, keys: list[str], compact_every: int
) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, table, batch_id)
        if (batch_id + 1) % compact_every == 0:
            changelog.compact(batch.sparkSession, table, keys=keys)

    writer = agg.writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, trigger)


def start_run_tally(
    spark: SparkSession, source: str, aliases: DataFrame | None, table: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep every batter's runs and balls current; each batch writes changed batters.

    ``source`` and ``aliases`` are as in :func:`_ball_stream`.
    """
    balls = _ball_stream(spark, source, aliases, max_files_per_trigger)
    tally = balls.where(F.col("batsman").isNotNull()).groupBy(F.col("batsman").alias("player")).agg(
        F.sum("batsman_runs").cast("long").alias("runs"), F.count(F.lit(1)).alias("balls")
    )
    return _start_aggregate(tally, table, checkpoint, trigger, ["player"], compact_every)


def run_tally(spark: SparkSession, table: str) -> DataFrame:
    return changelog.latest_by_key(spark, table, ["player"], RUN_TALLY_SCHEMA)


def start_innings_scores(
    spark: SparkSession, source: str, aliases: DataFrame | None, table: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Live scoreboard of every innings; each batch writes the innings it changed.

    ``source`` and ``aliases`` are as in :func:`_ball_stream`.
    """
    balls = _ball_stream(spark, source, aliases, max_files_per_trigger)
    board = balls.groupBy("match_id", "inning").agg(
        F.min("batting_team").alias("batting_team"),
        F.sum("total_runs").cast("long").alias("runs"),
        F.sum("is_wicket").cast("long").alias("wickets"),
        F.count_if(not_extra("wides", "noballs")).alias("legal_balls"),
        F.max("ingested_at").alias("last_ball_at"),
    )
    return _start_aggregate(board, table, checkpoint, trigger, ["match_id", "inning"], compact_every)


def innings_scores(spark: SparkSession, table: str) -> DataFrame:
    return changelog.latest_by_key(spark, table, ["match_id", "inning"], INNINGS_SCHEMA)


# ---------------------------------------------------------------- live standings

POINTS_SCHEMA = "season int, team string, played bigint, won bigint, no_result bigint, points bigint"
def season_points(current: DataFrame) -> DataFrame:
    """Played, won, no-results and points (2 a win, 1 a no-result) per season and team."""
    t = team_matches(current.where(F.col("season") != 0), per_record=True).where(F.col("team").isNotNull())
    agg = t.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if("won").alias("won"), F.count_if("no_result").alias("no_result")
    )
    return agg.withColumn("points", 2 * F.col("won") + F.col("no_result"))


_RECORD = "landed bigint, hash bigint, season int, team1 string, team2 string, winner string"


def _shares(record: tuple, sign: int) -> list[tuple]:
    """What a match's current record adds to the standings; nothing if records conflict."""
    _, _, season, team1, team2, winner, conflict = record
    if conflict or not season:
        return []
    teams = [t for t in dict.fromkeys((team1, team2)) if t is not None]
    return [(season, t, sign, sign * (winner == t), sign * (winner is None)) for t in teams]


def _replace_record(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest record of one match; take back what the one before it added, and add what it adds."""
    old = now = tuple(state.get) if state.exists else None
    for batch in batches:
        for landed, digest, season, *names in batch.drop(columns="id").itertuples(index=False, name=None):
            if now is None or landed > now[0]:
                now = (int(landed), int(digest), int(season), *(None if pd.isna(n) else n for n in names), False)
            elif landed == now[0] and digest != now[1]:
                now = (*now[:-1], True)
    if now != old:
        state.update(now)
        yield pd.DataFrame((_shares(old, -1) if old else []) + _shares(now, 1), columns=["season", "team", "played", "won", "no_result"])


def start_points_table(
    spark: SparkSession, source: str, aliases: DataFrame, table: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep season standings current as match records stream in.

    The stream's state holds the latest record of each match id and whether another
    record landed at the same moment.  A later record takes the old result back and adds
    the new one, so a batch reads its own records only, and writes one row of changes for
    each team and season it touches.  Repeats of a record change nothing.
    """
    records = clean_matches(read_feed_stream(spark, source, RAW_MATCHES, max_files_per_trigger), aliases, dedup=False)
    records = records.select("id", F.coalesce(F.unix_micros("ingested_at"), F.lit(-1)).alias("landed"), row_hash(CLEAN_MATCH_COLUMNS).alias("hash"),
                             F.coalesce("season", F.lit(0)).alias("season"), "team1", "team2", "winner")
    changes = records.groupBy("id").applyInPandasWithState(
        _replace_record, "season int, team string, played bigint, won bigint, no_result bigint", f"{_RECORD}, conflict boolean", "update", "NoTimeout")

    def sink(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("season", "team").agg(*[F.sum(c).alias(c) for c in ("played", "won", "no_result")])
        changelog.append_batch(added, table, batch_id)
        if (batch_id + 1) % compact_every == 0:
            changelog.compact(spark, table, sums_by=["season", "team"])

    return _start(changes.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def points_table(spark: SparkSession, table: str) -> DataFrame:
    """Standings as of the last batch."""
    sums = changelog.totals(spark, table, ["season", "team"], POINTS_SCHEMA.rsplit(",", 1)[0])
    return sums.withColumn("points", 2 * F.col("won") + F.col("no_result"))

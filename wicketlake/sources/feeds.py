"""Reading the feeds by column name with a declared schema.

Parquet and CSV are both accepted.  CSV is read as text with a header and
cast to the declared types, so the two formats give the same DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.sources.schemas import FEEDS, LOOKUPS, FeedSchema, MissingColumnError


def _conform(df: DataFrame, schema: FeedSchema) -> DataFrame:
    present = set(df.columns)
    missing = [c for c in schema.required if c not in present]
    if missing:
        raise MissingColumnError(f"{schema.name} lacks required column(s): {', '.join(missing)}")
    cols = []
    for name, dtype, _ in schema.fields:
        if name in present:
            c = F.col(name)
            if df.schema[name].dataType != dtype:
                c = c.try_cast(dtype)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_stored(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A raw table as it is stored; ``fmt`` as in :func:`read_raw`."""
    if (fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")) == "csv":
        return spark.read.csv(
            path, header=True, escape='"', multiLine=True,
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, path: str, schema: FeedSchema, fmt: str | None = None) -> DataFrame:
    """Read one raw table by column name and cast it to ``schema``.

    ``fmt`` is ``"parquet"`` or ``"csv"``; by default it follows the path's
    extension and falls back to Parquet.  A missing required column raises
    :class:`MissingColumnError` before any data is read.  CSV keeps leading
    and trailing spaces but, like most CSV readers, reads empty text as NULL.
    """
    return _conform(read_stored(spark, path, fmt), schema)


def read_lookup(spark: SparkSession, path: str, name: str, fmt: str | None = None) -> DataFrame:
    return read_raw(spark, path, LOOKUPS[name], fmt)


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """``<name>.parquet`` or ``<name>.csv`` in ``data_dir``, whichever exists (Parquet first)."""
    from wicketlake.sources.tables import exists

    base = data_dir.rstrip("/")
    for ext in (".parquet", ".csv"):
        candidate = f"{base}/{name}{ext}"
        if exists(spark, candidate):
            return candidate
    return f"{base}/{name}.parquet"


CLEANED_INPUTS = {"matches": ("cricket_matches", "team_aliases"), "deliveries": ("deliveries", "team_aliases")}
# Bumped whenever the cleaning rules change, so stored tables of older rules are not reused.
CLEANING_RULES = "1"


class Feeds:
    """The tables of one data folder, raw and cleaned, built lazily.

    Nothing is read until a property is used, and every property is a lazy
    DataFrame, so a job only scans the tables and columns it needs.

    Cleaning drops exact repeats, which needs every raw column, so a job that
    cleans the raw feed has to scan them all.  The ingest jobs therefore write
    the cleaned tables once, keyed by a fingerprint of their raw inputs; with
    ``reuse_cleaned`` (the default) a job reads that stored table when it
    exists for the current inputs, and its scans then read only the columns
    it uses.  Otherwise it cleans the raw feed itself, with the same result.
    """

    def __init__(self, spark: SparkSession, data_dir: str, reuse_cleaned: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.reuse_cleaned = reuse_cleaned

    def cleaned_root(self, name: str) -> str:
        """Where the cleaned ``name`` table of the current raw inputs is stored."""
        from wicketlake.sources.tables import input_fingerprint, workspace

        key = input_fingerprint(self.spark, [self.path(t) for t in CLEANED_INPUTS[name]])
        return workspace(self.spark, self.data_dir, "cleaned", f"{name}-r{CLEANING_RULES}", key)

    def _stored(self, name: str) -> DataFrame | None:
        from wicketlake.sources.tables import latest_version

        if not self.reuse_cleaned:
            return None
        path = latest_version(self.spark, self.cleaned_root(name))
        return self.spark.read.parquet(path) if path else None

    def path(self, name: str) -> str:
        return _table_path(self.spark, self.data_dir, name)

    def _feed(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.path(name), FEEDS[name])

    def _lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, self.path(name), name)

    @property
    def raw_matches(self) -> DataFrame:
        return self._feed("cricket_matches")

    @property
    def raw_deliveries(self) -> DataFrame:
        return self._feed("deliveries")

    @property
    def fixtures(self) -> DataFrame:
        return self._feed("upcoming_fixtures")

    @property
    def aliases(self) -> DataFrame:
        return self._lookup("team_aliases")

    @property
    def team_codes(self) -> DataFrame:
        return self._lookup("team_codes")

    @property
    def venue_bands(self) -> DataFrame:
        return self._lookup("venue_bands")

    @property
    def team_overrides(self) -> DataFrame:
        return self._lookup("team_overrides")

    @cached_property
    def matches(self) -> DataFrame:
        """Cleaned match records: every distinct raw record, recoded."""
        from wicketlake.operators.cleaning import clean_matches

        stored = self._stored("matches")
        return stored if stored is not None else clean_matches(self.raw_matches, self.aliases)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Cleaned balls: every distinct raw row, numbers parsed, recoded."""
        from wicketlake.operators.cleaning import clean_deliveries

        stored = self._stored("deliveries")
        return stored if stored is not None else clean_deliveries(self.raw_deliveries, self.aliases)

    def deliveries_of(self, player: str) -> DataFrame:
        """The cleaned balls that ``player`` batted or bowled; others are left out before repeats are sought."""
        from wicketlake.operators.cleaning import clean_deliveries

        own = (F.col("batsman") == F.lit(player)) | (F.col("bowler") == F.lit(player))
        stored = self._stored("deliveries")
        return stored.where(own) if stored is not None else clean_deliveries(self.raw_deliveries.where(own), self.aliases)

    @cached_property
    def current(self) -> DataFrame:
        """One current record per match id, the latest landing winning."""
        from wicketlake.operators.cleaning import resolve_latest

        return resolve_latest(self.matches)[0]

"""An idempotent change log for ``foreachBatch`` sinks.

Each micro-batch appends its changed rows under ``<root>/log``, tagged with
the batch id and a fresh attempt id.  If a batch is replayed after a failure,
its rows land again under a new attempt; readers keep one attempt per batch
(the least committed one), so a replay never double counts.  The current
value of a key is its row from the greatest batch.

So that readers do not reduce an ever longer log, :func:`compact` writes the
current rows, with the batch each came from, as a base version under
``<root>/base`` named after the last batch it covers; readers start from the
newest base and apply only later batches.  Nothing is ever deleted or
overwritten: the log stays complete, and a base is only a shortcut.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.sources.tables import _fs, exists, mark_complete


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch's rows under ``root``, then note that the attempt is complete."""
    attempt = uuid.uuid4().hex
    tagged = df.withColumns({"batch_id": F.lit(int(batch_id)).cast("long"), "attempt": F.lit(attempt)})
    tagged.write.mode("append").partitionBy("batch_id").parquet(f"{root}/log")
    done = df.sparkSession.createDataFrame([(int(batch_id), attempt)], "batch_id long, attempt string")
    done.coalesce(1).write.mode("append").parquet(f"{root}/done")


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """All log rows of one complete attempt per batch; None before the first batch lands."""
    if not exists(spark, f"{root}/done"):
        return None
    df = spark.read.parquet(f"{root}/log")
    first = spark.read.parquet(f"{root}/done").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return df.join(first, ["batch_id", "attempt"], "left_semi").drop("attempt")


def _newest_base(spark: SparkSession, root: str) -> tuple[str, int] | None:
    fs, p = _fs(spark, f"{root}/base")
    if not fs.exists(p):
        return None
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("b") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            names.append(name)
    if not names:
        return None
    name = max(names)
    return f"{root}/base/{name}", int(name[1:13])


def _rows(spark: SparkSession, root: str, before_batch: int | None) -> DataFrame | None:
    """Rows with their batch id: the newest usable base plus the later log batches."""
    log = committed(spark, root)
    if log is None:
        return None
    if before_batch is not None:
        log = log.where(F.col("batch_id") < F.lit(int(before_batch)))
    base = _newest_base(spark, root)
    if base is None or (before_batch is not None and base[1] >= before_batch):
        return log
    path, upto = base
    return spark.read.parquet(f"{path}/rows").unionByName(log.where(F.col("batch_id") > F.lit(upto)))


def _latest_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def latest_by_key(
    spark: SparkSession, root: str, keys: list[str], schema: str, before_batch: int | None = None
) -> DataFrame:
    """Each key's row from the greatest batch that wrote it (before ``before_batch`` if given)."""
    rows = _rows(spark, root, before_batch)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _latest_by_key(rows, keys).drop("batch_id")


def _totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Changes added up by ``keys``; sums that have come back to zero are left out."""
    sums = [c for c in rows.columns if c not in (*keys, "batch_id")]
    total = rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in sums], F.max("batch_id").alias("batch_id"))
    return total.where(reduce(or_, (F.col(c) != 0 for c in sums)))


def totals(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The sums of all changes, for logs whose batches hold what to add to each key."""
    rows = _rows(spark, root, None)
    return spark.createDataFrame([], schema) if rows is None else _totals(rows, keys).drop("batch_id")


def compact(spark: SparkSession, root: str, keys: list[str] | None = None, sums_by: list[str] | None = None) -> None:
    """Write the current rows (the latest by ``keys``, or totals by ``sums_by``) as a new base version."""
    log = committed(spark, root)
    if log is None:
        return
    upto = log.agg(F.max("batch_id")).first()[0]
    rows = _rows(spark, root, upto + 1)
    current = _latest_by_key(rows, keys) if keys else _totals(rows, sums_by or [])
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    path = f"{root}/base/b{int(upto):012d}-{stamp}-{uuid.uuid4().hex[:8]}"
    current.write.mode("errorifexists").parquet(f"{path}/rows")
    mark_complete(spark, path)

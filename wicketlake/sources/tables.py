"""Versioned table writes in the cluster's shared folder.

A job never deletes or overwrites earlier output.  Each write lands in a new
version folder under the table's root and is complete once Spark's commit
marker ``_SUCCESS`` is there; readers take the newest complete version.  A
re-run therefore replaces a table for every reader without appending to it,
and a failed write leaves the previous version in place.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set on local sessions if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="wicketlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for the outputs of jobs over ``data_dir``, under the shared root."""
    key = hashlib.sha1(os.path.abspath(data_dir).encode() if "://" not in data_dir else data_dir.encode())
    return "/".join([shared_root(spark), "wicketlake", key.hexdigest()[:16], *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the size and modification time of every input file."""
    h = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        h.update("\n".join(sorted(entries)).encode())
    return h.hexdigest()[:16]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _new_version() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def new_version_path(table_root: str) -> str:
    """A fresh version folder under ``table_root``; nothing is written yet."""
    return f"{table_root.rstrip('/')}/{_new_version()}"


def mark_complete(spark: SparkSession, version_path: str) -> None:
    """Write the commit marker of a version made of several parts."""
    fs, p = _fs(spark, version_path + "/_SUCCESS")
    fs.create(p, False).close()


def write_snapshot(
    df: DataFrame, table_root: str, partition_by: list[str] | None = None, fmt: str = "parquet"
) -> str:
    """Write ``df`` as a new version of the table at ``table_root``."""
    path = f"{table_root.rstrip('/')}/{_new_version()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def complete_versions(spark: SparkSession, table_root: str) -> list[str]:
    """The folders of all complete versions of a table, oldest first."""
    fs, p = _fs(spark, table_root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return [f"{table_root.rstrip('/')}/{name}" for name in sorted(names)]


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    return next(reversed(complete_versions(spark, table_root)), None)


def read_snapshot(spark: SparkSession, table_root: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a table written by :func:`write_snapshot`."""
    path = latest_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_root}")
    return spark.read.format(fmt).load(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; refuses to touch an existing path."""
    df.write.mode("errorifexists").csv(
        path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )

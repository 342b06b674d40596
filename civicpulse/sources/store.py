"""Versioned Parquet table store.

A stored table is a folder of immutable versions ``version-00001``, ``version-00002`` ...;
a version counts once Spark's job commit wrote its ``_SUCCESS`` marker, so a write that stops
half-way is never read.  Replacing a table means writing a new version (the swap is the commit
of that version); readers always take the newest committed one.  Nothing is ever deleted.

The store lives in the shared folder named by ``spark.checkpoint.dir`` unless a root is given.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version-"


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; the store needs a shared folder")
    return base.rstrip("/")


def default_root(spark: SparkSession) -> str:
    return f"{checkpoint_base(spark)}/civicpulse"


def fresh_root(spark: SparkSession, label: str = "run") -> str:
    """A new, empty store root under the checkpoint folder (one per pipeline run)."""
    return f"{default_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def size(spark: SparkSession, path: str) -> int:
    """Bytes of the files under ``path``; 0 if it doesn't exist."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of the files at ``paths``; it changes whenever a table does."""
    digest = hashlib.sha256()
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        for name in sorted(_describe(files)):
            digest.update(name.encode())
    return digest.hexdigest()[:16]


def _describe(files) -> Iterator[str]:
    while files.hasNext():
        f = files.next()
        yield f"{f.getPath()} {f.getLen()} {f.getModificationTime()}\n"


def _versions(spark: SparkSession, table_dir: str) -> tuple[list[int], list[int]]:
    """(all version numbers, committed version numbers) of a table folder."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return [], []
    every, done = [], []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            n = int(name[len(VERSION_PREFIX):])
            every.append(n)
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                done.append(n)
    return sorted(every), sorted(done)


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version, or None when the table does not exist yet."""
    _, done = _versions(spark, table_dir)
    return f"{table_dir}/{VERSION_PREFIX}{done[-1]:05d}" if done else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table and return its path.

    The number is above every existing folder, committed or not, so an earlier stopped write is
    never overwritten or read.
    """
    every, _ = _versions(df.sparkSession, table_dir)
    nxt = (every[-1] + 1) if every else 1
    path = f"{table_dir}/{VERSION_PREFIX}{nxt:05d}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_and_read(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a new version and return the stored table (lineage cut at the write)."""
    path = write_version(df, table_dir, partition_by)
    return df.sparkSession.read.parquet(path)


SNAPSHOT_PREFIX = "snapshot-"


def _snapshots(spark: SparkSession, table_dir: str, parts: list[str]) -> tuple[list[int], list[int]]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return [], []
    every, done = [], []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            n = int(name[len(SNAPSHOT_PREFIX):])
            every.append(n)
            if all(fs.exists(st.getPath().suffix(f"/{part}/_SUCCESS")) for part in parts):
                done.append(n)
    return sorted(every), sorted(done)


def write_snapshot(parts: dict[str, DataFrame | Callable[[DataFrame], DataFrame]], table_dir: str) -> str:
    """Write several tables as one snapshot; it counts only once every part is committed.

    A part after the first may be a function that makes it from the first one as stored.

    Used where two tables must move together (a state table and the aggregate derived from it):
    a stop between the two writes leaves an uncommitted snapshot that readers skip.
    """
    first, table = next(iter(parts.items()))
    spark = table.sparkSession
    every, _ = _snapshots(spark, table_dir, list(parts))
    nxt = (every[-1] + 1) if every else 1
    path = f"{table_dir}/{SNAPSHOT_PREFIX}{nxt:05d}"
    for name, part in parts.items():
        df = part(spark.read.parquet(f"{path}/{first}")) if callable(part) else part
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    return path


def current_snapshot(spark: SparkSession, table_dir: str, parts: list[str]) -> str | None:
    _, done = _snapshots(spark, table_dir, parts)
    return f"{table_dir}/{SNAPSHOT_PREFIX}{done[-1]:05d}" if done else None

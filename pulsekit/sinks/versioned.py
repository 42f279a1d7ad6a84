"""Versioned Parquet tables: each rewrite is a new, complete version.

A table is a folder of versions ``<table>/version=<stamp>-<id>``. A new
version becomes visible only when Spark's committer has written its
``_SUCCESS`` marker, so readers keep seeing the previous version until the
rewrite is complete, and a failed rewrite never replaces good data. Nothing
is deleted here; old versions are left for a retention job.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def new_version_path(table: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of ``table`` and return its path."""
    path = new_version_path(table)
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _fs(spark, path)
    return fs.exists(place)


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, place = _fs(spark, path)
    return fs.getContentSummary(place).getLength()


def current_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest complete version, or None."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    done = [s.getPath().toString() for s in fs.listStatus(root)
            if s.isDirectory() and s.getPath().getName().startswith(VERSION_PREFIX)
            and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max(done, key=lambda p: p.rsplit("/", 1)[-1]) if done else None


def read_current(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    path = current_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table}")
    return spark.read.format(fmt).load(path)


def complete_folders(spark: SparkSession, table: str, prefix: str) -> dict[int, str]:
    """Paths of the folders ``<prefix><n>`` of a table that were written to the end, by number."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return {}
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {int(s.getPath().getName().removeprefix(prefix)): s.getPath().toString() for s in fs.listStatus(root)
            if s.getPath().getName().startswith(prefix) and fs.exists(marker(s.getPath(), "_SUCCESS"))}


def read_newest_batch(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete batch of a table in which every batch, ``batch_id=<n>``, holds the whole result."""
    batches = complete_folders(spark, table, "batch_id=")
    return spark.read.parquet(batches[max(batches)])

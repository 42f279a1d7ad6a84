"""The keyed series table as plain Parquet: every write is a new version.

Rows ``uid, time, avg`` are written under ``<table>/written_by=<w>/batch=<n>``
with the version fields ``written_at, writer, batch_id``. Rewriting the same
writer and batch replaces that folder, so a replayed batch is harmless; a
new checkpoint must use a new writer id, because its batch ids restart at
0. Readers resolve versions (last write wins per ``(uid, time)``) and hide
expired rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators import series as S


def write_series(rows: DataFrame, table: str, writer: str, batch_id: int, written_at=None) -> None:
    """Upsert ``uid, time, avg`` rows as one batch of ``writer``."""
    stamp = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
    out = rows.select("uid", "time", F.col("avg").cast("int").alias("avg"), stamp.alias("written_at"),
                      F.lit(writer).alias("writer"), F.lit(batch_id).cast("long").alias("batch_id"))
    out.write.mode("overwrite").parquet(f"{table.rstrip('/')}/written_by={writer}/batch={batch_id}")


def read_series(spark: SparkSession, table: str, as_of=None, ttl_s: int = S.TTL_SECONDS) -> DataFrame:
    """Current rows (``uid, time, avg, written_at``), live at ``as_of`` when given."""
    log = (spark.read.option("basePath", table).parquet(table)
           .select("uid", "time", "avg", "written_at", "writer", "batch_id"))
    resolved = S.resolve_versions(log) if as_of is None else S.current(log, as_of, ttl_s)
    return resolved.select("uid", "time", "avg", "written_at")

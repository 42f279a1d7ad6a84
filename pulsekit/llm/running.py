"""Running totals within groups of any size, without a task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.session import materialize

#: Rows that one window sums up.
ROWS = 5000


def with_start(rows: DataFrame, group: str, size: str, order: str, ties: list[str], start: str = "start") -> DataFrame:
    """Add to each row the sum of ``size`` over the rows of its group that come before it.

    ``rows`` should be cheap to read twice. The order within a group is pseudorandom but
    fixed: by a hash of the ``order`` column, then by it and the ``ties``. Groups are dealt by
    the hash into stretches of about ``ROWS`` rows; only the totals of the stretches are
    summed per group. ``group`` must not be null.
    """
    stretches = max(1, rows.count() // ROWS)
    hashed = F.xxhash64(order)
    rows = rows.withColumn("_stretch", F.pmod(hashed, F.lit(stretches)).cast("int"))
    totals = rows.groupBy(group, "_stretch").agg(F.sum(size).alias("_total")).withColumn(
        "_before", F.sum("_total").over(Window.partitionBy(group).orderBy("_stretch")) - F.col("_total"))
    inside = Window.partitionBy(group, "_stretch").orderBy(hashed, order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_inside", F.sum(size).over(inside) - F.col(size)).join(
        totals.select(group, "_stretch", "_before"), [group, "_stretch"]).withColumn(
        start, F.col("_before") + F.col("_inside")).drop("_stretch", "_inside", "_before")


def with_place(rows: DataFrame, group: str, order: list[str], size: str, place: str = "place") -> DataFrame:
    """Number the rows of each group from 0 in rising ``order``, nulls first, and add the ``size`` of the group.

    The rows are sorted over all tasks and counted where they lie, so a group may be of any
    size. ``group`` must not be null.
    """
    laid = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).alias("_part")
    whole = Window.partitionBy(group)
    runs = laid.groupBy(group, part).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")).select(
        group, "_part", F.sum("_rows").over(whole).alias(size),
        (F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift"))
    return laid.withColumn("_part", part).join(runs, [group, "_part"]).withColumn(
        place, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def word_count(text: str = "text"):
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")

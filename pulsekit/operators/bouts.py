"""Bouts of one activity in sensor logs, and the heart rate during each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions import decode as D

#: Lines of a file that one window looks through.
STRETCH = 50_000


def activity_bouts(lines: DataFrame, file: str = "file_path") -> DataFrame:
    """Longest runs of lines of one file with the same second token.

    ``lines`` has the ``file`` column, ``line_no`` and ``line``. Lines with fewer than two tokens
    belong to no bout and end none. A third token that is an integer is a heart rate. Returns
    one row per bout: the file, ``first_line, last_line, activity, readings, avg_hr, first_hr,
    last_hr``; the rates are null without readings.

    Files are looked through in stretches of lines; only the last activity and the number of
    bouts of each stretch are brought together per file.
    """
    tokens = F.regexp_extract_all("line", F.lit(r"[^ \t\r]+"), 0)
    third = F.get(tokens, 2)
    held = lines.select(file, "line_no", F.get(tokens, 1).alias("activity"), F.when(
        third.rlike(D.INTEGER_LITERAL_PATTERN), third.try_cast("int")).alias("hr")).where("activity is not null").withColumn(
        "_stretch", F.floor(F.col("line_no") / STRETCH))
    of_file = Window.partitionBy(file).orderBy("_stretch")
    inside = Window.partitionBy(file, "_stretch").orderBy("line_no")

    last = held.groupBy(file, "_stretch").agg(F.max_by("activity", "line_no").alias("_last")).select(
        file, "_stretch", F.lag("_last").over(of_file).alias("_before"))
    before = F.coalesce(F.lag("activity").over(inside), "_before")
    begun = held.join(last, [file, "_stretch"]).withColumn("_new", (~before.eqNullSafe(F.col("activity"))).cast("long"))
    earlier = begun.groupBy(file, "_stretch").agg(F.sum("_new").alias("_begun")).select(
        file, "_stretch", (F.sum("_begun").over(of_file) - F.col("_begun")).alias("_earlier"))
    bouts = begun.withColumn("_nth", F.sum("_new").over(inside)).join(earlier, [file, "_stretch"]).withColumn(
        "_bout", F.col("_nth") + F.col("_earlier"))
    read_at = F.when(F.col("hr").isNotNull(), F.col("line_no"))
    return bouts.groupBy(file, "_bout").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.first("activity").alias("activity"),
        F.count("hr").alias("readings"), F.avg("hr").alias("avg_hr"), F.min_by("hr", read_at).alias("first_hr"),
        F.max_by("hr", read_at).alias("last_hr")).drop("_bout")

"""Plain text files with the position of every line, however the files are divided among tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` (its full path), ``line_no`` (line feeds before it in the file), ``line``, and partition columns.

    A file may be read in several blocks. Lines are counted per block, and each block starts
    after the lines of those before it; only these counts are brought together.
    """
    rows = spark.read.option("lineSep", "\n").text(folder)
    rows = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_at"))
    blocks = rows.groupBy("file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("file").orderBy("_block")) - F.col("_lines")
    blocks = blocks.select("file", "_block", (before - F.col("_first")).alias("_shift"))
    return rows.join(blocks, ["file", "_block"]).withColumn("line_no", F.col("_at") + F.col("_shift")).withColumnRenamed(
        "value", "line").drop("_block", "_at", "_shift")

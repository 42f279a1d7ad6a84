"""Batch scans of the stored tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Scans are plain
``spark.read.parquet`` calls so that Catalyst prunes columns and pushes
filters (topic, uid, route) into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

SERIES_LOG_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("avg", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("writer", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

SENSOR_LOG_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

NAME_LIST_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("subscriber", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("subscriber", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The stored table as a path that streams take, be it one file or a folder of files.

    A stream opens no plain path of a single file, but it opens what a pattern matches.
    """
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Deal a scan's rows over the session's cores by ``keys``, if ``spark.pulsekit.spreadScans`` is true.

    One large Parquet row group is read by one task, which then also decodes all its JSON.
    Where the files are that coarse, this setting trades a shuffle of the raw rows for
    parallel decoding. It is off by default. Rows with equal keys stay together, so a later
    grouping by these and more columns needs no further shuffle.
    """
    spark = df.sparkSession
    if df.isStreaming or spark.conf.get("spark.pulsekit.spreadScans", "false") != "true":
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, *keys)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic capture: one row per message as a consumer received it."""
    return read_table(spark, root, "sensor_messages")


def read_series_log(spark: SparkSession, root: str) -> DataFrame:
    """Every row written to the keyed series table, with its version fields."""
    return read_table(spark, root, "series_log")


def read_sensor_logs(spark: SparkSession, root: str) -> DataFrame:
    """Raw sensor log lines with their file and 0-based line position."""
    return read_table(spark, root, "sensor_logs")


def read_name_lists(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the first-name and surname CSV files."""
    return read_table(spark, root, "name_lists")


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Search, history and latest-value requests made by dashboard pages."""
    return read_table(spark, root, "name_requests")


def read_watchlists(spark: SparkSession, root: str) -> DataFrame:
    """Names already shown on each page's watchlist."""
    return read_table(spark, root, "watchlists")

"""Operational profiles of the message capture and the readings.

All of these are grouped aggregates with map-side partial aggregation, so a
hot device or partition collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.timefmt import floor_time, seconds_between
from pulsekit.operators.messages import MESSAGE_KEY


def user_activity_summary(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                 F.avg("hr").alias("avg_hr"), F.min("hr").alias("min_hr"), F.max("hr").alias("max_hr")))


def hourly_user_stats(readings: DataFrame) -> DataFrame:
    return (readings.withColumn("hour_start", floor_time(F.col("time"), 3600))
            .groupBy("id", "hour_start")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("hr").alias("avg_hr"),
                 F.min("hr").alias("min_hr"), F.max("hr").alias("max_hr")))


def busiest_devices(readings: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` ids by reading count (ties by id), with their share of all readings.

    The total is a scalar subquery over the per-id counts, and the top-k is
    a ``TakeOrderedAndProject``: no global sort of all ids.
    """
    counts = readings.groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    total = counts.select(F.sum("readings")).scalar()
    top = counts.orderBy(F.col("readings").desc(), F.col("id").asc()).limit(k)
    ranked = top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "id", "readings")
    return ranked.withColumn("share", F.col("readings") / total)


def _rank_window():
    from pyspark.sql import Window
    # Only the k rows kept by the limit reach this window.
    return Window.partitionBy(F.lit(0)).orderBy(F.col("readings").desc(), F.col("id").asc())


def approx_hr_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per user (mergeable sketch)."""
    q = F.percentile_approx("hr", [0.5, 0.9, 0.99], accuracy)
    return (readings.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def arrival_lag_profile(readings: DataFrame, late_after_s: float = 120.0) -> DataFrame:
    lag = seconds_between(F.col("arrival_ts"), F.col("time"))
    return (readings.select("partition", floor_time(F.col("time"), 3600).alias("hour_start"), lag.alias("lag"))
            .groupBy("partition", "hour_start")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("lag") > late_after_s, True)).alias("late_readings"),
                 F.count(F.when(F.col("lag") < 0, True)).alias("early_readings"),
                 F.max("lag").alias("max_lag_s"), F.avg("lag").alias("mean_lag_s")))


def duplicate_delivery_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: captured rows, messages, redeliveries and producer retries.

    Copies of one message are identical rows, so grouping by
    ``(topic, partition, key, value)`` sees each message's copies together;
    within such a group every message but the one with the smallest offset
    is a retry.
    """
    per_offset = (messages.groupBy(*MESSAGE_KEY, "key", "value")
                  .agg(F.count(F.lit(1)).alias("copies")))
    per_payload = (per_offset.groupBy("topic", "partition", "key", "value")
                   .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("messages")))
    return (per_payload.groupBy("topic", "partition")
            .agg(F.sum("rows").alias("rows"), F.sum("messages").alias("messages"),
                 F.sum(F.col("messages") - 1).alias("retried"))
            .select("topic", "partition", "rows", "messages",
                    (F.col("rows") - F.col("messages")).alias("redelivered"), "retried"))


def partition_throughput(messages: DataFrame) -> DataFrame:
    sized = messages.select(*MESSAGE_KEY, "arrival_ts", F.octet_length("value").alias("bytes"))
    distinct = sized.distinct()
    return (distinct.withColumn("minute_start", floor_time(F.col("arrival_ts"), 60))
            .groupBy("topic", "partition", "minute_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("bytes").alias("value_bytes"),
                 F.max("bytes").alias("max_value_bytes")))


def stale_users(readings: DataFrame, as_of, silence_s: int = 300) -> DataFrame:
    """Ids whose newest reading known at ``as_of`` is older than ``silence_s``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    seen = readings.where((F.col("arrival_ts") <= as_of_col) & (F.col("time") <= as_of_col))
    last = seen.groupBy("id").agg(F.max("time").alias("last_time"))
    silent = F.floor(seconds_between(as_of_col, F.col("last_time"))).cast("long")
    return (last.where(F.col("last_time") < as_of_col - F.expr(f"INTERVAL {int(silence_s)} SECONDS"))
            .select("id", "last_time", silent.alias("silent_s")))

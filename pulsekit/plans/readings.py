"""Batch jobs over the message capture.

Each job takes a session and the folder holding the tables, plus its own
parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators import anomaly, averages, lateness, messages as M, profiles, spans, windows
from pulsekit.session import materialize, new_work_dir
from pulsekit.sinks import versioned
from pulsekit.sinks.series import read_series, write_series
from pulsekit.sources.tables import read_messages

AS_OF = "2024-05-06 12:00:00"


def _typed(spark: SparkSession, root: str, keep=("arrival_ts",)) -> DataFrame:
    return M.typed_readings(read_messages(spark, root), keep=keep)


def _lenient(spark: SparkSession, root: str) -> DataFrame:
    return M.lenient_readings(read_messages(spark, root), keep=("arrival_ts",))


def window_stats(spark: SparkSession, root: str, size: str = windows.SIZE,
                 slide: str = windows.SLIDE) -> DataFrame:
    """Per-user mean, highest and lowest heart rate per sliding event-time window."""
    return windows.window_stats(_typed(spark, root, keep=()), size, slide)


def window_records(spark: SparkSession, root: str, size: str = windows.SIZE,
                   slide: str = windows.SLIDE) -> DataFrame:
    """Flat window records with the integer (truncated) mean."""
    return windows.window_records(_typed(spark, root, keep=()), size, slide)


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    return M.message_decode(read_messages(spark, root))


def typed_decode(spark: SparkSession, root: str) -> DataFrame:
    return M.typed_decode(read_messages(spark, root))


def decode_rejects(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Messages without a usable reading, written unchanged to a quarantine table and read back from it."""
    rejects = M.decode_rejects(read_messages(spark, root))
    return spark.read.parquet(versioned.write_version(rejects, quarantine or new_work_dir(spark, "quarantine")))


def message_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return M.message_roundtrip(read_messages(spark, root))


def batch_sum_count(spark: SparkSession, root: str, seconds: int = 2) -> DataFrame:
    return averages.sum_count(_lenient(spark, root), "arrival_ts", seconds)


def batch_average(spark: SparkSession, root: str, seconds: int = 2, table: str | None = None,
                  writer: str = "batch", batch_id: int = 0) -> DataFrame:
    """Rounded mean per user and arrival interval, upserted into the series table and read back from it."""
    table = table or f"{new_work_dir(spark, 'batch-average')}/series"
    write_series(averages.batch_average(_lenient(spark, root), "arrival_ts", seconds), table, writer, batch_id)
    return read_series(spark, table).select("uid", "time", "avg")


def event_time_average(spark: SparkSession, root: str, seconds: int = 2) -> DataFrame:
    return averages.event_time_average(_typed(spark, root, keep=()), seconds)


def arrival_vs_event_average(spark: SparkSession, root: str) -> DataFrame:
    return averages.arrival_vs_event_average(_typed(spark, root))


def active_users_per_window(spark: SparkSession, root: str) -> DataFrame:
    return windows.active_users_per_window(_typed(spark, root, keep=()))


def approx_active_users(spark: SparkSession, root: str) -> DataFrame:
    return windows.approx_active_users(_typed(spark, root, keep=()))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiles.user_activity_summary(_typed(spark, root, keep=()))


def hourly_user_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hourly_user_stats(_typed(spark, root, keep=()))


def busiest_devices(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return profiles.busiest_devices(materialize(_typed(spark, root, keep=())), k)


def approx_hr_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.approx_hr_percentiles(_typed(spark, root, keep=()))


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.arrival_lag_profile(_typed(spark, root))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return profiles.duplicate_delivery_report(read_messages(spark, root))


def partition_throughput(spark: SparkSession, root: str) -> DataFrame:
    return profiles.partition_throughput(read_messages(spark, root))


def stale_users(spark: SparkSession, root: str, as_of: str = AS_OF, silence_s: int = 300) -> DataFrame:
    return profiles.stale_users(_typed(spark, root), as_of, silence_s)


def window_stats_watermark(spark: SparkSession, root: str, lateness_s: int = 120) -> DataFrame:
    """Sliding-window statistics under a lateness bound: late readings are
    dropped and only windows closed by the final watermark are emitted."""
    return lateness.window_stats_bounded(materialize(_typed(spark, root)), lateness_s)


def late_row_impact(spark: SparkSession, root: str, lateness_s: int = 120) -> DataFrame:
    """Which user windows a lateness bound would change, and by how much."""
    return lateness.late_row_impact(materialize(_typed(spark, root)), lateness_s)


def hr_anomaly_zscore(spark: SparkSession, root: str, prior_s: int = anomaly.PRIOR_S) -> DataFrame:
    """Readings far from the same user's readings in the preceding ten minutes."""
    return anomaly.zscore(_typed(spark, root, keep=()), prior_s)


def hr_ewma(spark: SparkSession, root: str, alpha: float = anomaly.ALPHA) -> DataFrame:
    """Exponentially smoothed heart rate per user in event-time order."""
    out = anomaly.ewma(_typed(spark, root, keep=()), alpha)
    return out.select("partition", "offset", "id", "time", "hr", "seq", "ewma")


def hr_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit a per-user robust model of normal heart rate (median and MAD) and
    score every reading with its robust z-score."""
    readings_ = materialize(_typed(spark, root, keep=()))
    return anomaly.robust_scores(readings_, materialize(anomaly.robust_model(readings_)))


def session_gaps(spark: SparkSession, root: str, gap_s: int = spans.GAP_S) -> DataFrame:
    """Per user, the spans of readings that no silence longer than ``gap_s`` interrupts."""
    return spans.continuous_spans(_typed(spark, root, keep=()), gap_s)


def hr_zone_minutes(spark: SparkSession, root: str, moderate_from: float = spans.MODERATE_FROM,
                    vigorous_from: float = spans.VIGOROUS_FROM) -> DataFrame:
    """Per user and hour, minutes at rest and at moderate and vigorous heart rates."""
    return spans.zone_minutes(_typed(spark, root, keep=()), moderate_from, vigorous_from)

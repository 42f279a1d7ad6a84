"""Batch jobs over the series table and the dashboard requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators import averages, directory as Dir, messages as M, series as S, watchlist as W
from pulsekit.session import new_work_dir
from pulsekit.sinks import versioned
from pulsekit.sources.tables import (read_messages, read_name_lists, read_requests, read_series_log,
                                     read_watchlists)

AS_OF = "2024-05-06 12:00:00"
MERGED_AT = "2024-05-06 12:30:00"
SPANS = {"20 minutes": 1200, "1 hour": 3600, "all": None}
DEFAULT_UIDS = ("user_3_7", "user_1_0", "user_9_9")


def _current(spark: SparkSession, root: str, as_of: str, ttl_s: int) -> DataFrame:
    return S.current(read_series_log(spark, root), as_of, ttl_s)


def _directory(spark: SparkSession, root: str, cap: int = Dir.CAP) -> DataFrame:
    return Dir.build_directory(read_name_lists(spark, root), cap)


def series_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current row per ``(uid, time)``: the last write wins, no expiry."""
    return S.resolve_versions(read_series_log(spark, root)).select("uid", "time", "avg", "written_at")


def series_current(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS) -> DataFrame:
    return _current(spark, root, as_of, ttl_s).select("uid", "time", "avg", "written_at")


def series_history(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS,
                   n: int = S.HISTORY_N) -> DataFrame:
    return S.history(_current(spark, root, as_of, ttl_s), n) \
        .select("uid", "rank", "time", F.col("avg").alias("hr"))


def series_latest(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS) -> DataFrame:
    return S.latest(_current(spark, root, as_of, ttl_s)).select("uid", "time", F.col("avg").alias("hr"))


def series_trailing(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS,
                    span: str = "20 minutes") -> DataFrame:
    rows = S.trailing(_current(spark, root, as_of, ttl_s), SPANS[span])
    return rows.select("uid", "time", F.col("avg").alias("hr"))


def chart_points(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS,
                 n: int = S.HISTORY_N) -> DataFrame:
    return S.chart_points(_current(spark, root, as_of, ttl_s), n)


def history_payload(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS,
                    n: int = S.HISTORY_N) -> DataFrame:
    return S.history_payload(_current(spark, root, as_of, ttl_s), n)


def latest_payload(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS) -> DataFrame:
    return S.latest_payload(_directory(spark, root), _current(spark, root, as_of, ttl_s))


def series_for_users(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS,
                     uids=DEFAULT_UIDS) -> DataFrame:
    rows = S.for_users(_current(spark, root, as_of, ttl_s), list(uids))
    return rows.select("uid", "time", F.col("avg").alias("hr"))


def series_write_audit(spark: SparkSession, root: str) -> DataFrame:
    return S.write_audit(read_series_log(spark, root))


def series_compaction(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS,
                      table: str | None = None) -> DataFrame:
    """Rewrite the series table as a new version: winners only, expired rows
    removed, each user's rows together and newest first, with a Bloom filter on
    the user for reads of one. Returns the new version as read back from storage."""
    table = table or new_work_dir(spark, "series-compacted")
    path = versioned.write_version(S.cluster_by_user(_current(spark, root, as_of, ttl_s)), table,
                                  **{"parquet.bloom.filter.enabled#uid": "true"})
    return spark.read.parquet(path).select("uid", "time", "avg", "written_at")


def series_backfill_merge(spark: SparkSession, root: str, merged_at: str = MERGED_AT,
                          table: str | None = None) -> DataFrame:
    """Recompute 2-second arrival averages from the capture, add them to the
    log as a new writer's versions, and read the merged current series."""
    recomputed = averages.batch_average(M.lenient_readings(read_messages(spark, root)))
    versions = recomputed.select("uid", "time", "avg", F.lit(merged_at).cast("timestamp").alias("written_at"),
                                 F.lit("backfill-merge").alias("writer"), F.lit(0).cast("long").alias("batch_id"))
    merged = read_series_log(spark, root).unionByName(versions)
    table = table or new_work_dir(spark, "series-merged")
    path = versioned.write_version(S.resolve_versions(merged), table)
    return spark.read.parquet(path).select("uid", "time", "avg", "written_at", "writer")


# ------------------------------------------------------------- by display name

def name_list_scan(spark: SparkSession, root: str, limit: int = Dir.LIST_LIMIT) -> DataFrame:
    return Dir.scan_names(read_name_lists(spark, root), limit)


def alias_pool(spark: SparkSession, root: str, limit: int = Dir.LIST_LIMIT) -> DataFrame:
    return Dir.alias_pool(read_name_lists(spark, root), limit)


def assign_aliases(spark: SparkSession, root: str, cap: int = Dir.CAP) -> DataFrame:
    return Dir.assign_aliases(read_name_lists(spark, root), cap)


def name_directory_build(spark: SparkSession, root: str, cap: int = Dir.CAP,
                         table: str | None = None) -> DataFrame:
    """Build the directory and write it as a table; returns the written table."""
    table = table or new_work_dir(spark, "directory")
    path = versioned.write_version(_directory(spark, root, cap), table)
    return spark.read.parquet(path)


def request_resolution(spark: SparkSession, root: str) -> DataFrame:
    out = Dir.resolve_names(read_requests(spark, root), _directory(spark, root))
    return out.select("request_id", "route", "name", "uid")


def name_exists(spark: SparkSession, root: str) -> DataFrame:
    return Dir.name_exists(read_requests(spark, root), _directory(spark, root))


def name_search(spark: SparkSession, root: str) -> DataFrame:
    return Dir.name_search(read_requests(spark, root), _directory(spark, root))


def request_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    from pulsekit.functions.timefmt import floor_time
    resolved = Dir.resolve_names(read_requests(spark, root), _directory(spark, root))
    return (resolved.withColumn("hour_start", floor_time(F.col("requested_at"), 3600))
            .groupBy("route", "hour_start")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count("uid").alias("resolved"),
                 F.count(F.when(F.col("name").isNull() | (F.col("name") == ""), True)).alias("null_names"),
                 F.countDistinct("name").alias("distinct_names")))


def watchlist_subscribe(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Replay searches against watchlists; also writes each page's final watchlist."""
    requests, watch, directory = read_requests(spark, root), read_watchlists(spark, root), _directory(spark, root)
    table = table or new_work_dir(spark, "watchlists")
    versioned.write_version(W.final_watchlists(requests, watch, directory), table)
    return W.subscribe(requests, watch, directory)


def watchlist_union(spark: SparkSession, root: str) -> DataFrame:
    return W.final_watchlists(read_requests(spark, root), read_watchlists(spark, root), _directory(spark, root))


def watched_latest(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS) -> DataFrame:
    series = S.live(S.resolve_versions(read_series_log(spark, root), written_by=as_of), as_of, ttl_s)
    return W.watched_latest(read_watchlists(spark, root), _directory(spark, root), series)


def _intervals_for(spark: SparkSession, root: str, requests: DataFrame, ttl_s: int) -> DataFrame:
    """Validity intervals of the series rows of the users that ``requests`` ask for."""
    users = requests.select("uid").distinct()
    return S.validity_intervals(read_series_log(spark, root).join(users, "uid", "left_semi"), ttl_s)


def history_by_name(spark: SparkSession, root: str, n: int = S.HISTORY_N, ttl_s: int = S.TTL_SECONDS) -> DataFrame:
    probes = W.requests_for(read_requests(spark, root), W.HISTORY_ROUTE, _directory(spark, root)) \
        .select("request_id", "uid", "requested_at")
    out = W.history_at_requests(probes, _intervals_for(spark, root, probes, ttl_s), n)
    return out.select("request_id", "rank", "uid", "time", F.col("avg").alias("hr"))


def latest_by_name(spark: SparkSession, root: str, ttl_s: int = S.TTL_SECONDS) -> DataFrame:
    probes = W.requests_for(read_requests(spark, root), W.LATEST_ROUTE, _directory(spark, root)) \
        .select("request_id", "uid", "requested_at")
    return W.latest_at_requests(probes, _intervals_for(spark, root, probes, ttl_s))


def chart_feed(spark: SparkSession, root: str, n: int = S.HISTORY_N, ttl_s: int = S.TTL_SECONDS) -> DataFrame:
    requests, directory = read_requests(spark, root), _directory(spark, root)
    charted = W.requests_for(requests, W.HISTORY_ROUTE, directory)
    return W.chart_feed(requests, directory, _intervals_for(spark, root, charted, ttl_s), n)


def series_retention_report(spark: SparkSession, root: str, as_of: str = AS_OF, ttl_s: int = S.TTL_SECONDS) -> DataFrame:
    """Per writer and hour of writing, how many rows are live, expired or superseded."""
    return S.retention_counts(read_series_log(spark, root), as_of, ttl_s)


def series_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per user and hour, the averages that the topic implies against those the series table holds."""
    expected = averages.batch_average(M.lenient_readings(read_messages(spark, root)))
    return S.compare_hourly(expected, S.resolve_versions(read_series_log(spark, root)))

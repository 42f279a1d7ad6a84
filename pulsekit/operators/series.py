"""The keyed per-user series table: versions, retention and reads.

The table is an append-only log of written rows ``uid, time, avg`` with
version fields ``written_at, writer, batch_id``. Readers resolve it:

* per ``(uid, time)`` the greatest ``(written_at, writer, batch_id)`` wins
  (last write wins; identical replayed rows are one row);
* a winning row is live while ``written_at + ttl > as_of`` (a rewrite
  restarts the clock).

Reads at a fixed instant resolve versions with one grouped aggregate.
Reads at many instants (one per dashboard request) use *validity
intervals*: a version is the visible, live winner exactly for instants in
``[written_at, min(next version's written_at, written_at + ttl))``. Requests
and intervals then meet in an equi-join on ``(uid, time bucket)`` followed
by a range filter, instead of replaying the log per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.timefmt import MICROS, epoch_millis, floor_time, http_date

TTL_SECONDS = 7200
HISTORY_N = 400
VERSION = ["written_at", "writer", "batch_id"]
#: Probes of one user that meet the user's rows in one place.
PROBES_PER_SHARE = 256
#: Rows of one user, about, that a stretch of time holds where probes meet them.
ROWS_PER_STRETCH = 1000
#: Tasks per core over which probes are dealt.
TASKS_PER_CORE = 8


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp") if not isinstance(value, F.Column) else value


def resolve_versions(log: DataFrame, written_by=None) -> DataFrame:
    """Winning version per ``(uid, time)``: ``uid, time, avg, written_at, writer, batch_id``.

    ``written_by`` keeps only versions written at or before that instant.
    """
    src = log if written_by is None else log.where(F.col("written_at") <= _ts(written_by))
    best = F.max(F.struct(*VERSION, "avg")).alias("_best")
    return (src.groupBy("uid", "time").agg(best)
            .select("uid", "time", "_best.avg", "_best.written_at", "_best.writer", "_best.batch_id"))


def live(resolved: DataFrame, as_of, ttl_s: int = TTL_SECONDS) -> DataFrame:
    """Rows still live at ``as_of``; one expiring exactly at ``as_of`` is gone."""
    expires = F.timestamp_micros(F.unix_micros("written_at") + F.lit(ttl_s * MICROS))
    return resolved.where(expires > _ts(as_of))


def current(log: DataFrame, as_of, ttl_s: int = TTL_SECONDS) -> DataFrame:
    """The table as readers see it at ``as_of`` (later versions still take part).

    Versions expired by then are left out before they are resolved: if the newest
    version of a row has expired, all its older ones have too. The scan gets the filter.
    """
    oldest = F.timestamp_micros(F.unix_micros(_ts(as_of)) - F.lit(ttl_s * MICROS))
    return resolve_versions(log.where(F.col("written_at") > oldest))


def history(series: DataFrame, n: int = HISTORY_N, key: str = "uid") -> DataFrame:
    """The ``n`` newest rows per key, ``rank`` 1 = newest.

    ``row_number() <= n`` is planned as a ``WindowGroupLimit``: a partial
    top-n runs before the shuffle, so a user with millions of rows still
    sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(key).orderBy(F.col("time").desc())
    return (series.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def latest(series: DataFrame, key: str = "uid") -> DataFrame:
    """Newest row per key: its ``time`` and ``avg`` (a null avg stays null)."""
    newest = F.max(F.struct("time", "avg")).alias("_n")
    return series.groupBy(key).agg(newest).select(key, "_n.time", "_n.avg")


def trailing(series: DataFrame, span_s: int | None) -> DataFrame:
    """Rows within ``span_s`` seconds of their user's newest row (bound included).

    The newest time per user is a small aggregate joined back on ``uid``;
    adaptive execution broadcasts it when small and splits a hot user's
    partition otherwise.
    """
    if span_s is None:
        return series
    newest = series.groupBy("uid").agg(F.max("time").alias("_newest"))
    bound = F.timestamp_micros(F.unix_micros("_newest") - F.lit(span_s * MICROS))
    return series.join(newest, "uid").where(F.col("time") >= bound).drop("_newest")


def chart_points(series: DataFrame, n: int = HISTORY_N) -> DataFrame:
    """Per user, the ``n`` newest points as an oldest-first ``(epoch_ms, hr)`` list."""
    top = history(series, n)
    pts = (top.groupBy("uid")
           .agg(F.sort_array(F.collect_list(F.struct(epoch_millis(F.col("time")).alias("epoch_ms"),
                                                     F.col("avg").alias("hr")))).alias("points")))
    return pts.select("uid", "points", F.size("points").cast("int").alias("n_points"))


def _record(uid: F.Column, hr: F.Column, time: F.Column) -> F.Column:
    return F.struct(uid.alias("uid"), hr.alias("hr"), http_date(time).alias("time"))


JSON_OPTIONS = {"ignoreNullFields": "false"}


def history_payload(series: DataFrame, n: int = HISTORY_N) -> DataFrame:
    """Per user, ``{"records": [...]}`` with the ``n`` newest rows, newest first."""
    top = history(series, n)
    recs = (top.groupBy("uid")
            .agg(F.sort_array(F.collect_list(F.struct("rank", _record(F.col("uid"), F.col("avg"), F.col("time"))
                                                      .alias("r")))).alias("_r")))
    doc = F.to_json(F.struct(F.transform("_r", lambda x: x["r"]).alias("records")), JSON_OPTIONS)
    return recs.select("uid", doc.alias("payload"))


def latest_payload(directory: DataFrame, series: DataFrame) -> DataFrame:
    """Per directory name, ``{"record": [...]}`` with the newest row, or an empty list."""
    newest = latest(series)
    joined = directory.join(newest, "uid", "left")
    rec = F.when(F.col("time").isNotNull(),
                 F.array(_record(F.col("uid"), F.col("avg"), F.col("time")))) \
        .otherwise(F.array().cast("array<struct<uid:string,hr:int,time:string>>"))
    return joined.select("name", "uid", F.to_json(F.struct(rec.alias("record")), JSON_OPTIONS).alias("payload"))


def cluster_by_user(series: DataFrame, partitions: int | None = None) -> DataFrame:
    """Store each user's rows together, newest first.

    Range partitioning on ``(uid, time desc)`` keeps a user's rows in
    contiguous, sorted files while still splitting a hot user across tasks.
    """
    keys = [F.col("uid"), F.col("time").desc()]
    parted = series.repartitionByRange(partitions, *keys) if partitions else series.repartitionByRange(*keys)
    return parted.sortWithinPartitions(*keys)


def for_users(series: DataFrame, uids: list[str]) -> DataFrame:
    """Rows of the listed users; the ``uid`` predicate reaches the Parquet scan."""
    return series.where(F.col("uid").isin(sorted(set(uids))))


# ---------------------------------------------------------------- as-of reads

def validity_intervals(log: DataFrame, ttl_s: int = TTL_SECONDS) -> DataFrame:
    """Each distinct version with the instants at which it is the visible live winner.

    ``valid_from`` = its ``written_at``; ``valid_to`` = the earlier of the
    next greater version's ``written_at`` and its own expiry. Versions that
    are never visible (tied and beaten at the same instant) are dropped. The
    window runs per ``(uid, time)`` over distinct versions only, so a burst
    of replayed copies is removed map-side before it.
    """
    versions = log.select("uid", "time", "avg", *VERSION).distinct()
    w = Window.partitionBy("uid", "time").orderBy(*VERSION)
    nxt = F.lead("written_at").over(w)
    expiry = F.timestamp_micros(F.unix_micros("written_at") + F.lit(ttl_s * MICROS))
    iv = versions.select("uid", "time", "avg", F.col("written_at").alias("valid_from"),
                         F.least(F.coalesce(nxt, expiry), expiry).alias("valid_to"))
    return iv.where(F.col("valid_to") > F.col("valid_from"))


def while_newest(intervals: DataFrame, bucket_s: int = 600) -> DataFrame:
    """The intervals, each cut off where a newer point of its user takes over for the rest of it.

    What is the newest visible point at any instant does not change, but few points are left
    to choose from: about one per stretch of ``bucket_s`` seconds instead of all that are live.
    Users are split by stretch, and by how often a point has been rewritten.
    """
    bucket = F.floor(F.unix_micros("time") / F.lit(bucket_s * MICROS))
    numbered = intervals.withColumn("_b", bucket).withColumn(
        "_nth", F.row_number().over(Window.partitionBy("uid", "time").orderBy("valid_from")))
    following = Window.partitionBy("uid", "_b", "_nth").orderBy("time")
    newer_from, newer_to = F.lead("valid_from").over(following), F.lead("valid_to").over(following)
    cut = F.when(newer_to >= F.col("valid_to"), F.least("valid_to", newer_from)).otherwise(F.col("valid_to"))
    return numbered.withColumn("valid_to", cut).where(F.col("valid_to") > F.col("valid_from")).drop("_b", "_nth")


def while_among_newest(intervals: DataFrame, n: int, bucket_s: int = TTL_SECONDS) -> DataFrame:
    """The intervals, each cut off where ``n`` newer points of its user take over for the rest of it.

    The ``n`` newest visible points at any instant do not change, but few more than these are left
    to choose from, however many are live. A user's intervals are taken in the order in which they
    end, in blocks of some more than ``n``. Those of the next block end no earlier, so a point
    that is older than ``n`` of them is out once they have all begun.
    """
    stretch = ["uid", "_b"]
    ending = F.row_number().over(Window.partitionBy(*stretch).orderBy("valid_to"))
    blocks = intervals.withColumn("_b", F.floor(F.unix_micros("valid_to") / F.lit(bucket_s * MICROS))) \
        .withColumn("_block", F.floor((ending - 1) / F.lit(n + n // 4)))
    block = Window.partitionBy(*stretch, "_block")
    # points soon rewritten begin late for their block, so the longest intervals come first
    length = F.unix_micros("valid_to") - F.unix_micros("valid_from")
    ranked = blocks.withColumn("_nth", F.row_number().over(block.orderBy(length.desc(), F.col("time").desc())))
    chosen = F.col("_nth") <= n
    full = ranked.withColumn("_full", F.when(F.max("_nth").over(block) >= n, F.struct(
        F.min(F.when(chosen, F.col("time"))).over(block).alias("oldest"),
        F.max(F.when(chosen, F.col("valid_from"))).over(block).alias("begun"))))
    following = F.first("_full").over(Window.partitionBy(*stretch).orderBy("_block").rangeBetween(1, 1))
    cut = F.when(F.col("time") < F.col("_next.oldest"), F.least("valid_to", "_next.begun")).otherwise(F.col("valid_to"))
    return full.withColumn("_next", following).withColumn("valid_to", cut).where(F.col("valid_to") > F.col("valid_from")) \
        .drop("_b", "_block", "_nth", "_full", "_next")


def visible_at(intervals: DataFrame, probes: DataFrame, at_col: str,
               bucket_s: int = TTL_SECONDS) -> DataFrame:
    """All series rows visible to each probe ``(uid, at_col)``.

    Intervals are at most ``ttl`` long, so each is copied into the one or two
    ``bucket_s`` buckets it overlaps; probes take their instant's bucket. The buckets of users
    with many rows are split into shorter stretches, so that a probe meets few rows that it does
    not see. The equi-join on these is followed by the exact range test.

    Every probe may see many rows, so the join makes far more rows than it reads. The
    probes of a user that many ask for are split into shares, each with a copy of the user's
    intervals, and the number of tasks does not depend on how few bytes they read.
    """
    b = F.lit(bucket_s * MICROS)
    tasks = TASKS_PER_CORE * probes.sparkSession.sparkContext.defaultParallelism
    bucket, stretch = ["uid", "_b"], ["uid", "_b", "_part"]
    place = [*stretch, "_share"]
    last = F.unix_micros("valid_to") - 1

    def part(micros: F.Column) -> F.Column:
        return F.floor((micros - F.col("_b") * b) * F.col("_parts") / b)

    ib = intervals.withColumn("_b", F.explode(F.sequence(F.floor(F.unix_micros("valid_from") / b).cast("long"), F.floor(last / b).cast("long"))))
    pb = probes.withColumn("_b", F.floor(F.unix_micros(at_col) / b).cast("long"))
    asked = pb.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_asked"))
    parts = ib.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_rows")).join(asked, bucket).select(
        *bucket, F.ceil(F.least(F.col("_rows") / ROWS_PER_STRETCH, "_asked")).alias("_parts"))
    pb = pb.join(parts, bucket).withColumn("_part", part(F.unix_micros(at_col))).drop("_parts")
    ib = ib.join(parts, bucket).withColumn("_part", F.explode(F.sequence(
        F.greatest(part(F.unix_micros("valid_from")), F.lit(0)), F.least(part(last), F.col("_parts") - 1)))).drop("_parts")
    shares = pb.groupBy(*stretch).agg(F.ceil(F.count(F.lit(1)) / PROBES_PER_SHARE).cast("int").alias("_shares"))
    ib = ib.join(shares, stretch).withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
    pb = pb.join(shares, stretch).withColumn("_share", F.pmod(F.xxhash64(*probes.columns), "_shares").cast("int"))
    joined = pb.drop("_shares").repartition(tasks, *place).join(ib.drop("_shares").repartition(tasks, *place), place)
    return joined.where((F.col("valid_from") <= F.col(at_col)) & (F.col(at_col) < F.col("valid_to"))) \
        .drop("_b", "_part", "_share", "valid_from", "valid_to")


def write_audit(log: DataFrame) -> DataFrame:
    """Per writer: rows, distinct rows, replays, batches, overridden and null-avg rows."""
    counts = log.groupBy("writer").agg(F.count(F.lit(1)).alias("rows"),
                                       F.countDistinct("batch_id").alias("batches"))
    distinct = log.select("uid", "time", "avg", *VERSION).distinct()
    w = Window.partitionBy("uid", "time")
    best = F.max(F.struct(*VERSION)).over(w)
    flagged = distinct.withColumn("_over", F.struct(*VERSION) < best)
    per = (flagged.groupBy("writer")
           .agg(F.count(F.lit(1)).alias("distinct_rows"),
                F.count(F.when(F.col("_over"), True)).alias("overridden"),
                F.count(F.when(F.col("avg").isNull(), True)).alias("null_avg")))
    return (counts.join(per, "writer")
            .select("writer", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("replayed"),
                    "batches", "overridden", "null_avg"))


def retention_counts(log: DataFrame, as_of, ttl_s: int = TTL_SECONDS) -> DataFrame:
    """Per writer and hour of writing, rows that are ``live``, ``expired`` or ``superseded`` at ``as_of``."""
    rows = log.select("uid", "time", "avg", *VERSION).distinct()
    newest = rows.groupBy("uid", "time").agg(F.max(F.struct(*VERSION)).alias("newest"))
    wins = F.col("newest") == F.struct(*VERSION)
    alive = F.timestamp_micros(F.unix_micros("written_at") + F.lit(ttl_s * MICROS)) > _ts(as_of)
    return rows.join(newest, ["uid", "time"]).groupBy("writer", floor_time(F.col("written_at"), 3600).alias("hour_start")).agg(
        F.count_if(wins & alive).alias("live"), F.count_if(wins & ~alive).alias("expired"), F.count_if(~wins).alias("superseded"))


def compare_hourly(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per user and hour, how many points (``uid, time, avg``) either side has, and their mean."""
    def hourly(points: DataFrame, count: str, mean: str) -> DataFrame:
        return points.groupBy("uid", floor_time(F.col("time"), 3600).alias("hour_start")).agg(
            F.count(F.lit(1)).alias(count), F.avg("avg").alias(mean))

    both = hourly(expected, "expected", "expected_avg").join(hourly(stored, "stored", "stored_avg"), ["uid", "hour_start"], "full")
    expected_n, stored_n = (F.coalesce(c, F.lit(0)) for c in ("expected", "stored"))
    return both.select("uid", "hour_start", expected_n.alias("expected"), stored_n.alias("stored"),
                       (expected_n - stored_n).alias("shortfall"), "expected_avg", "stored_avg")

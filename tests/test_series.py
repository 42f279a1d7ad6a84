"""Series table versions, retention, as-of reads and the directory."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pulsekit.operators import directory as Dir, series as S
from pulsekit.sources.tables import NAME_LIST_SCHEMA, SERIES_LOG_SCHEMA


def t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def _log(spark, rows):
    return spark.createDataFrame(rows, SERIES_LOG_SCHEMA)


def test_upsert_and_retention_boundary(spark):
    log = _log(spark, [("a", t(10, 0), 70, t(10, 0), "w", 0), ("a", t(10, 0, 2), 72, t(10, 0, 2), "w", 1),
                       ("b", t(10, 0, 4), 90, t(10, 0, 4), "w", 2), ("a", t(10, 0), 75, t(11, 0), "w", 3),
                       ("a", t(10, 0), 75, t(11, 0), "w", 3)])
    live = S.current(log, t(12, 0, 2), 7200)
    got = sorted((r["uid"], r["time"], r["avg"]) for r in live.collect())
    assert got == [("a", t(10, 0), 75), ("b", t(10, 0, 4), 90)]
    # Applying the resolution to its own output changes nothing.
    once = S.resolve_versions(log)
    twice = S.resolve_versions(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_ties_on_written_at_break_by_writer_then_batch(spark):
    log = _log(spark, [("a", t(10, 0), 1, t(10, 5), "ckpt-1", 9), ("a", t(10, 0), 2, t(10, 5), "ckpt-2", 0),
                       ("a", t(10, 0), None, t(10, 5), "ckpt-2", 1)])
    row = S.resolve_versions(log).collect()[0]
    assert row["avg"] is None and row["writer"] == "ckpt-2" and row["batch_id"] == 1


def _brute_visible(log_rows, uid, r, ttl):
    best = {}
    for (u, time, avg, w, writer, b) in set(log_rows):
        if u == uid and w <= r:
            key = (w, writer, b)
            if time not in best or key > best[time][0]:
                best[time] = (key, avg)
    return {time: avg for time, (key, avg) in best.items() if key[0] + dt.timedelta(seconds=ttl) > r}


def test_visible_at_equals_replaying_the_log(spark):
    rng = random.Random(7)
    # Rows equal in (uid, time, writer, batch_id) are copies, as in a real log.
    by_key = {}
    for _ in range(400):
        uid = rng.choice(["a", "b", "c"])
        time = t(10, 0) + dt.timedelta(seconds=2 * rng.randrange(60))
        w = time + dt.timedelta(seconds=rng.randrange(0, 9000, 500))
        key = (uid, time, rng.choice(["w0", "w1"]), rng.randrange(3))
        by_key.setdefault(key, (uid, time, rng.choice([None, 60, 61, 62]), w, key[2], key[3]))
    rows = list(by_key.values())
    rows += rows[:50]
    probes = [(i, rng.choice(["a", "b", "c", "d"]), t(10, 0) + dt.timedelta(seconds=rng.randrange(0, 12000, 7)))
              for i in range(60)]
    log = _log(spark, rows)
    pdf = spark.createDataFrame(probes, "request_id long, uid string, requested_at timestamp")
    seen = S.visible_at(S.validity_intervals(log, 3600), pdf, "requested_at", bucket_s=3600)
    got = {}
    for r in seen.collect():
        got.setdefault(r["request_id"], {})[r["time"]] = r["avg"]
    for i, uid, r in probes:
        assert got.get(i, {}) == _brute_visible(rows, uid, r, 3600), i


def _name_lists(spark, firsts, lasts):
    rows = [("firstname", 0, "rank,name,frequency"), ("surname", 0, "rank,name,frequency")]
    rows += [("firstname", i + 1, f'{i + 1},"{n}",{1000 - i}') for i, n in enumerate(firsts)]
    rows += [("surname", j + 1, f'{j + 1},"{n}",{1000 - j}') for j, n in enumerate(lasts)]
    return spark.createDataFrame(rows, NAME_LIST_SCHEMA)


def test_repeated_name_keeps_highest_ordinal_and_quoted_commas(spark):
    firsts = ["Ann", "Bo, Jr", "Ann"] + [f"F{i}" for i in range(97)]
    lists = _name_lists(spark, firsts, [" Lee"] + [f"S{j}" for j in range(99)])
    scanned = {(r["list_name"], r["position"]): r["name"] for r in Dir.scan_names(lists).collect()}
    assert scanned[("firstname", 1)] == "Bo, Jr" and scanned[("surname", 0)] == " Lee"
    d = {r["name"]: r["uid"] for r in Dir.build_directory(lists).collect()}
    assert d["Ann  Lee"] == "user_1_200"
    assert len(set(d.values())) == len(d)


def test_history_latest_and_chart_points_agree(spark):
    rows = [("a", t(10, 0, s), s, t(10, 0, s), "w", s) for s in range(0, 30, 2)]
    series = S.current(_log(spark, rows), t(10, 30), 7200)
    hist = S.history(series, 5)
    top = sorted(((r["rank"], r["time"]) for r in hist.collect()))
    assert [x[0] for x in top] == [1, 2, 3, 4, 5] and top[0][1] == t(10, 0, 28)
    latest = S.latest(series).collect()[0]
    assert latest["time"] == top[0][1]
    pts = S.chart_points(series, 5).collect()[0]
    assert pts["n_points"] == 5 and [p["hr"] for p in pts["points"]] == [20, 22, 24, 26, 28]
    payload = S.history_payload(series, 2).collect()[0]["payload"]
    assert payload.startswith('{"records":[{"uid":"a","hr":28,"time":"Mon, 01 Jan 2024 10:00:28 GMT"}')
    trailing = S.trailing(series, 10).select("time").collect()
    assert min(r["time"] for r in trailing) == t(10, 0, 18)


def test_series_sink_upserts_and_expires(spark, scratch):
    from pulsekit.sinks.series import read_series, write_series
    table = f"{scratch}/series"
    first = spark.createDataFrame([("a", t(10, 0), 70), ("a", t(10, 0, 2), 72), ("b", t(10, 0, 4), 90)],
                                  "uid string, time timestamp, avg int")
    write_series(first, table, "w0", 0, written_at=t(10, 0, 4))
    write_series(first, table, "w0", 0, written_at=t(10, 0, 4))
    fix = spark.createDataFrame([("a", t(10, 0), 75)], "uid string, time timestamp, avg int")
    write_series(fix, table, "backfill-1", 0, written_at=t(11, 0))
    now = {(r["uid"], r["time"]): r["avg"] for r in read_series(spark, table).collect()}
    assert now == {("a", t(10, 0)): 75, ("a", t(10, 0, 2)): 72, ("b", t(10, 0, 4)): 90}
    later = {(r["uid"], r["time"]) for r in read_series(spark, table, as_of=t(12, 0, 4)).collect()}
    assert later == {("a", t(10, 0))}

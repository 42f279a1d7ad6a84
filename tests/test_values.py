"""Values of jobs that have no SQL statement, against plain Python over the stored tables."""

import datetime as dt
import glob
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import support
from pulsekit.operators import directory as Dir, messages as M, series as S
from pulsekit.plans import readings, series
from pulsekit.sources.tables import REQUEST_SCHEMA, SERIES_LOG_SCHEMA, read_messages


@pytest.fixture(scope="module")
def valid(spark):
    return M.typed_readings(read_messages(spark, support.data_root("sf0.001")), keep=()).select("id", "time", "hr").toPandas()


def test_percentiles_have_nearly_the_right_rank(spark, valid):
    rates = {uid: sorted(hr) for uid, hr in valid.groupby("id")["hr"]}
    found = readings.approx_hr_percentiles(spark, support.data_root("sf0.001")).collect()
    assert {r["id"]: r["n"] for r in found} == {uid: len(hr) for uid, hr in rates.items()}
    for r in found:
        hr, near = rates[r["id"]], math.ceil(0.01 * r["n"])
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i for i, h in enumerate(hr, 1) if h == value]
            assert ranks and ranks[0] - near <= math.ceil(share * len(hr)) <= ranks[-1] + near


def test_estimated_users_are_near_the_count(spark, valid):
    users = defaultdict(set)
    for uid, time in zip(valid["id"], valid["time"], strict=True):
        for back in (0, 1):
            users[time.floor("min") - dt.timedelta(minutes=back)].add(uid)
    found = {r["window_start"]: r["active_users_est"] for r in readings.approx_active_users(spark, support.data_root("sf0.001")).collect()}
    assert set(found) == set(users)
    assert all(abs(found[w] - len(u)) <= 0.05 * len(u) for w, u in users.items())


def test_search_answers(spark):
    at = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame([(1, "p", "/search", "Ann Lee", at), (2, "p", "/", "ann lee", at), (3, "p", "/hr", "Ann Lee", at),
                                      (4, "p", "/search", None, at)], REQUEST_SCHEMA)
    directory = spark.createDataFrame([("Ann Lee", "user_1_0")], "name string, uid string")
    found = {r["request_id"]: r for r in Dir.name_search(requests, directory).collect()}
    assert set(found) == {1, 2, 4}
    for i, name, check in ((1, "Ann Lee", Dir.EXISTS), (2, "ann lee", Dir.NOT_EXISTS), (4, None, Dir.NOT_EXISTS)):
        assert found[i]["check"] == check and json.loads(found[i]["result"]) == {"result": {"name": name, "check": check}}


def test_latest_value_answers(spark):
    at = dt.datetime(2024, 5, 6, 9, 0, 2)
    log = spark.createDataFrame([("u1", at, 70, at, "w", 0), ("u1", at + dt.timedelta(seconds=2), None, at, "w", 1)], SERIES_LOG_SCHEMA)
    directory = spark.createDataFrame([("A", "u1"), ("B", "u2")], "name string, uid string")
    found = {r["name"]: json.loads(r["payload"]) for r in S.latest_payload(directory, log).collect()}
    assert found == {"A": {"record": [{"uid": "u1", "hr": None, "time": "Mon, 06 May 2024 09:00:04 GMT"}]}, "B": {"record": []}}


def test_backfill_takes_the_place_of_older_versions(spark):
    root = support.data_root("sf0.001")
    log = S.resolve_versions(spark.read.parquet(f"{root}/series_log.parquet")).toPandas()
    want = {(r.uid, r.time): r.writer for r in log.itertuples()}
    again = {(r["uid"], r["time"]): r["avg"] for r in readings.batch_average(spark, root).collect()}
    found = {(r["uid"], r["time"]): r for r in series.series_backfill_merge(spark, root).collect()}
    assert set(found) == set(want) | set(again)
    newer = [k for k, r in found.items() if r["writer"] == "backfill-merge"]
    assert newer and all(found[k]["avg"] == again[k] for k in newer)
    assert all(found[k]["writer"] == want[k] for k in set(found) - set(newer))


def test_compacted_rows_lie_by_user_newest_first(spark, scratch):
    stored = series.series_compaction(spark, support.data_root("sf0.01"), table=f"{scratch}/series")
    assert stored.count() > 0
    ranges = []
    for path in glob.glob(f"{scratch}/series/version=*/*.parquet"):
        rows = pq.read_table(path).select(["uid", "time"]).to_pylist()
        order = [(r["uid"].encode(), -r["time"].timestamp()) for r in rows]
        assert order == sorted(order)
        ranges += [(order[0], order[-1])] if order else []
    ranges.sort()
    assert all(before[1] <= after[0] for before, after in zip(ranges, ranges[1:]))
    assert stored.where(F.col("uid") == "nobody").count() == 0

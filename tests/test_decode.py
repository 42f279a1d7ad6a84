"""Message decoding, arrival averages and sliding windows on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from pulsekit.operators import messages as M
from pulsekit.sources.tables import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _msgs(spark, values, arrivals=None):
    rows = [(i, 0, "sensor", "1", v, (arrivals[i] if arrivals else T0)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


CASES = [
    # value, lenient hr, typed hr, corrupt, reject reason
    ('{"id": "a", "time": "2024-01-01 10:00:00", "hr": 117}', 117, 117, False, None),
    ('{"id": "a", "time": "2024-01-01 10:00:00", "hr": "88"}', 88, None, True, None),
    ('{"id": "a", "time": "2024-01-01 10:00:00", "hr": 88.9}', 88, None, True, None),
    ('{"id": "a", "time": "2024-01-01 10:00:00", "hr": "NaN"}', None, None, True, "bad_hr"),
    ('{"id": "a", "time": "2024-01-01 10:00:00"}', None, None, False, "no_hr"),
    ('{"time": "2024-01-01 10:00:00", "hr": 70}', 70, 70, False, "no_id"),
    ('{"id": "a", "timestamp": "2024-01-01 10:00:00", "hr": 70}', 70, 70, False, None),
    ('not json', None, None, True, "not_json"),
    ('', None, None, True, "not_json"),
    ('[1, 2]', None, None, True, "not_json"),
    ('{"id": 12, "time": "2024-01-01 10:00:00", "hr": 70}', 70, 70, True, "no_id"),
    ('{"id": "a", "time": "2024-01-01T10:00:00", "hr": 70}', 70, 70, True, None),
    ('{"id": "a", "time": "2024-01-01 10:00:00", "hr": null}', None, None, False, "no_hr"),
    ('{"id": "a", "time": "2024-01-01 10:00:00", "hr": 3000000000}', None, None, True, "bad_hr"),
]


def test_decodes_match_cases(spark):
    msgs = _msgs(spark, [c[0] for c in CASES])
    lenient = {r["offset"]: r for r in M.lenient_messages(msgs, with_reason=True).collect()}
    typed = {r["offset"]: r for r in M.typed_decode(msgs).collect()}
    for i, (value, l_hr, t_hr, corrupt, reason) in enumerate(CASES):
        assert lenient[i]["hr"] == l_hr, value
        assert lenient[i]["reason"] == reason, value
        assert typed[i]["hr"] == t_hr, value
        assert typed[i]["corrupt"] == corrupt, value


def test_copies_count_once_and_retries_twice(spark):
    v = '{"id": "a", "time": "2024-01-01 10:00:00", "hr": 60}'
    rows = [(0, 0, "sensor", "1", v, T0), (0, 0, "sensor", "1", v, T0), (1, 0, "sensor", "1", v, T0)]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert M.typed_readings(msgs).count() == 2


def test_roundtrip_decodes_back(spark):
    vals = ['{"id": "Zoë Ann", "time": "2024-01-01 10:00:00", "hr": 61}',
            '{"hr":7,"id":"x","time":"2024-01-01 10:00:01","diag":"zz"}']
    out = M.message_roundtrip(_msgs(spark, vals))
    again = M.typed_readings(out.select(F.col("offset"), F.col("partition"), F.lit("sensor").alias("topic"),
                                        F.lit(None).cast("string").alias("key"), "value",
                                        F.lit(T0).alias("arrival_ts")), keep=())
    a = sorted((r["id"], r["hr"], r["time"]) for r in out.collect())
    b = sorted((r["id"], r["hr"], r["time"]) for r in again.collect())
    assert a == b and len(a) == 2


def test_only_one_whole_object_is_a_reading(spark):
    good = '{"id": "user_1_1", "time": "2024-05-06 09:00:00", "hr": 70}'
    values = [good, f" {good} ", good + " x", good + good, f"{good},{good}", f'{good},"~"', f"[{good}]", '{"id": "a", "id": "b", "hr": 7}']
    rows = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    found = M.decode(rows, ["n"], M.typed_fields(with_corrupt=True)).orderBy("n").collect()
    assert [r["hr"] for r in found] == [70, 70] + [None] * 6
    assert [r["corrupt"] for r in found] == [False, False] + [True] * 6


def test_many_messages_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(M, "MESSAGES_PER_TASK", 20)
    msgs = _msgs(spark, [f'{{"id": "user_1_{i}", "time": "2024-05-06 09:00:00", "hr": 60}}' for i in range(400)])
    readings = M.typed_readings(msgs.unionAll(msgs).coalesce(1))
    assert readings.count() == 400
    assert readings.select(F.spark_partition_id()).distinct().count() > 20

"""Sensor logs, lateness bounds and anomaly scores against brute force on built rows."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from pulsekit.functions.decode import encode_reading
from pulsekit.operators import anomaly, lateness

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "partition int, offset long, id string, hr int, time timestamp, "
                                       "arrival_ts timestamp")


def _random_rows(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        time = T0 + dt.timedelta(seconds=rng.randrange(0, 3000))
        lag = rng.choice([0, 1, 5, 30, 200, 900, -20])
        rows.append((0, i, rng.choice(["a", "b", "c"]), rng.randrange(50, 150), time,
                     time + dt.timedelta(seconds=lag, microseconds=rng.randrange(10 ** 6))))
    return rows


def test_drop_flags_equal_brute_force(spark):
    rows = _random_rows(3)
    got = {r["offset"]: r["dropped"] for r in lateness.drop_flags(_readings(spark, rows), 120).collect()}
    for (_, off, _, _, time, arr) in rows:
        want = any(a2 < arr and t2 > time + dt.timedelta(seconds=120) for (_, _, _, _, t2, a2) in rows)
        assert got[off] == want, off


def test_zscore_equals_brute_force(spark):
    rows = _random_rows(5, 400)
    got = {r["offset"]: r for r in anomaly.zscore(_readings(spark, rows)).collect()}
    for (_, off, uid, hr, time, _) in rows:
        prior = [h for (_, _, u, h, t2, _) in rows if u == uid and time - dt.timedelta(seconds=600) <= t2 < time]
        assert got[off]["n_prior"] == len(prior)
        if len(prior) >= 5 and statistics.pstdev(prior) > 0:
            z = (hr - statistics.fmean(prior)) / statistics.pstdev(prior)
            assert abs(got[off]["z"] - z) < 1e-9
            assert got[off]["anomaly"] == (abs(z) > 3)
        else:
            assert got[off]["z"] is None and got[off]["anomaly"] is False


def test_ewma_equals_recurrence(spark):
    rows = _random_rows(11, 500)
    for alpha in (0.2, 0.7, 1.0):
        got = anomaly.ewma(_readings(spark, rows), alpha).collect()
        by_id = {}
        for r in got:
            by_id.setdefault(r["id"], []).append(r)
        for seq_rows in by_id.values():
            seq_rows.sort(key=lambda r: (r["time"], r["partition"], r["offset"]))
            s = None
            for k, r in enumerate(seq_rows, 1):
                s = float(r["hr"]) if s is None else alpha * r["hr"] + (1 - alpha) * s
                assert r["seq"] == k
                assert abs(r["ewma"] - s) <= 1e-9 * abs(s)


def test_robust_model_matches_exact_median(spark):
    rows = _random_rows(13, 300)
    df = _readings(spark, rows)
    model = {r["id"]: r for r in anomaly.robust_model(df).collect()}
    for uid in ("a", "b", "c"):
        hrs = sorted(h for (_, _, u, h, _, _) in rows if u == uid)
        lower_median = hrs[(len(hrs) - 1) // 2]
        assert model[uid]["median_hr"] == lower_median
        assert model[uid]["n"] == len(hrs)
    scored = anomaly.robust_scores(df, anomaly.robust_model(df))
    assert scored.count() == len(rows)


def test_zscore_sums_squares_beyond_64_bits(spark):
    top = 2 ** 31 - 1
    rows = [(0, i, "a", top - i % 2, T0 + dt.timedelta(seconds=i), T0) for i in range(40)]
    got = {r["offset"]: r for r in anomaly.zscore(_readings(spark, rows)).collect()}
    # of the 39 readings before it, 20 are top and 19 are one less, as it is
    assert got[39]["n_prior"] == 39 and abs(got[39]["z"] + (20 / 19) ** 0.5) < 1e-5


def test_ewma_is_carried_over_sparse_and_dense_spans(spark):
    gaps = [1] * 700 + [4000] * 5 + [1] * 3 + [90000] + [2] * 400
    time, rows = T0, []
    for i, gap in enumerate(gaps):
        time += dt.timedelta(seconds=gap)
        rows.append((0, i, "a", 60 + i * 7 % 50, time, time))
    got = sorted(anomaly.ewma(_readings(spark, rows)).collect(), key=lambda r: r["offset"])
    want = float(rows[0][3])
    for i, r in enumerate(got):
        want = 0.2 * rows[i][3] + 0.8 * want
        assert r["seq"] == i + 1 and abs(r["ewma"] - want) < 1e-8


def test_median_of_many_different_rates_is_exact(spark):
    df = spark.range(200_001).select(F.lit("a").alias("id"), F.pmod(F.col("id") * 7919, F.lit(200_001)).cast("int").alias("hr"))
    model = anomaly.robust_model(df).collect()
    assert [(r["n"], r["median_hr"], r["mad_hr"]) for r in model] == [(200_001, 100_000, 50_000)]

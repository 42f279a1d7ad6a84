"""Physical plan checks: no Python evaluation in the hot path, predicates
reach the Parquet scan, top-n runs before the shuffle."""

import pytest

from pulsekit.plans import readings, series
import support

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [readings.window_stats, readings.message_decode, readings.batch_average, readings.hr_ewma,
        readings.hr_anomaly_zscore, readings.window_stats_watermark, series.series_history,
        series.history_by_name, series.chart_feed, series.watchlist_subscribe]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, support.data_root("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_topic_filter_and_pruning_reach_scan(spark):
    plan = _plan(readings.window_stats(spark, support.data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,sensor)]" in plan
    assert "ReadSchema: struct<offset:bigint,partition:int,topic:string,value:string>" in plan


def test_uid_and_expiry_filters_reach_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(series.series_for_users(spark, support.data_root("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "In(uid, [user_1_0,user_3_7,user_9_9])" in plan
    assert "GreaterThan(written_at," in plan


def test_history_limits_before_shuffle(spark):
    df = series.series_history(spark, support.data_root("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job, joins", [(readings.hr_anomaly_zscore, 0), (readings.session_gaps, 0), (readings.hr_ewma, 1)],
                         ids=lambda x: getattr(x, "__name__", None))
def test_readings_are_not_joined_to_themselves(spark, job, joins):
    plan = _plan(job(spark, support.data_root("sf0.001"))).partition("== Initial Plan ==")[0]
    assert plan.count("Join ") == joins, plan

"""Physical plans: no Python or cartesian products in batch jobs, pruned scans."""

import pytest

from linkpulse.plans import counters, profile, throughput


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [throughput.link_throughput, profile.channel_profile, throughput.top_series_hourly])
def test_no_python_or_cartesian(spark, data_root, fn):
    plan = _plan(fn(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_counter_scan_reads_only_needed_columns(spark, data_root):
    df = throughput.link_throughput(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<key:string,value:string,partition:int,offset:bigint,ts:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(key)]" in plan


@pytest.mark.parametrize("job, feeds", [(counters.counter_delta_rates, 1), (counters.counter_resets, 1), (profile.channel_profile, 3)])
@pytest.mark.parametrize("bucket_seconds", [600, 86400])
def test_ordered_scans_read_each_feed_once(spark, data_root, job, feeds, bucket_seconds):
    """The steps of a scan share one shuffle. Static plans show it; adaptive ones only once they have run."""
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        plan = job(spark, f"{data_root}/sf0.001", bucket_seconds=bucket_seconds)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert plan.count("FileScan parquet") == feeds

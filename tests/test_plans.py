"""Physical plan shape: the plans stay on the JVM, join on keys, and
push filters and column pruning to the Parquet scans."""

import pytest

from tests.conftest import data_root
from waferline import jobs

ROOT = data_root("sf0.001")

BATCH_JOBS = [
    "fact_process_measurements", "interval_join_readings", "step_sensor_stats",
    "pivot_sensor_stats", "unmatched_readings", "late_readings", "boundary_double_counts",
    "yield_mart", "tool_commonality", "tool_utilization", "sensor_outlier_flags",
    "iterative_outlier_trim", "yield_ledger", "nest_wafer_logs", "rework_visits",
    "validate_sensor_feed", "unknown_equipment", "approx_sensor_quantiles", "feed_completeness",
    "step_anomaly_scores", "tool_yield_changepoints", "chamber_match_drift", "tool_idle_gaps",
    "rework_yield_impact", "step_reading_coverage",
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_pairwise_joins(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, ROOT))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_flagship_joins_on_keys_with_the_time_range_as_a_condition(spark):
    df = jobs.fact_process_measurements(spark, ROOT)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(jobs.fact_process_measurements(spark, ROOT))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin [dt" in plan
    assert "(timestamp" in plan and "s_start_time" in plan
    assert df.count() > 0


def test_flagship_scan_reads_only_needed_columns_and_pushes_the_sensor_filter(spark):
    plan = plan_of(jobs.fact_process_measurements(spark, ROOT))
    scan = [line for line in plan.splitlines() if "sensor_readings" in line and "FileScan" in line]
    assert scan
    assert "In(sensor_name, [Gas_Flow_sccm,Pressure_Torr,RF_Power_W])" in scan[0]
    assert "IsNotNull(sensor_value)" in scan[0]


def test_dimension_is_broadcast_only_after_a_size_check(spark):
    plan = plan_of(jobs.join_equipment(spark, ROOT))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan

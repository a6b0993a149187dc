"""Reference SQL for the exactly stated queries, by query name.

Each statement is DuckDB SQL over the library's tables registered as views
under their own names.  The tests run it beside the Spark job of the same
name and compare the rows.
"""

from waferline.operators import (containment, control_charts, diagnosis, intervals, quality, reports,
                                 sensors, steps, traces, yields)
from waferline.sources import arrivals, feeds, landing

REFERENCE_SQL = {
    "wafer_steps": steps.WAFER_STEPS_SQL,
    "nest_wafer_logs": steps.NESTED_WAFER_LOGS_SQL,
    "rework_visits": steps.REWORK_VISITS_SQL,
    "duplicate_log_records": steps.DUPLICATE_LOG_RECORDS_SQL,
    "wafer_id_reuse": steps.WAFER_ID_REUSE_SQL,
    "wafer_cycle_time": steps.WAFER_CYCLE_TIME_SQL,
    "tool_utilization": steps.TOOL_UTILIZATION_SQL,
    "step_duration_vs_target": steps.STEP_DURATION_VS_TARGET_SQL,
    "tool_idle_gaps": steps.TOOL_IDLE_GAPS_SQL,
    "rework_yield_impact": reports.REWORK_YIELD_IMPACT_SQL,
    "interval_join_readings": intervals.READINGS_IN_STEPS_SQL,
    "boundary_double_counts": intervals.BOUNDARY_DOUBLE_COUNTS_SQL,
    "unmatched_readings": intervals.UNMATCHED_READINGS_SQL,
    "late_readings": intervals.LATE_READINGS_SQL,
    "step_sensor_stats": sensors.STEP_SENSOR_STATS_SQL,
    "pivot_sensor_stats": sensors.WIDE_STEP_STATS_SQL,
    "fact_process_measurements": sensors.PROCESS_MEASUREMENTS_SQL,
    "fact_wafer_yield": yields.FINAL_YIELD_SQL,
    "yield_ledger": yields.YIELD_LEDGER_SQL,
    "yield_loss_pareto": yields.YIELD_LOSS_PARETO_SQL,
    "average_wafer_yield": yields.AVERAGE_WAFER_YIELD_SQL,
    "lot_yield_summary": yields.LOT_YIELD_SUMMARY_SQL,
    "yield_log_mismatch": yields.YIELD_LOG_MISMATCH_SQL,
    "join_yield_measurements": reports.YIELD_MEASUREMENTS_SQL,
    "join_equipment": reports.STEPS_WITH_EQUIPMENT_SQL,
    "yield_mart": reports.ETCH_MART_SQL,
    "average_yield_kpi": reports.AVERAGE_YIELD_KPI_SQL,
    "failure_counts": reports.FAILURE_COUNTS_SQL,
    "yield_trend": reports.YIELD_TREND_SQL,
    "pressure_vs_yield": reports.PRESSURE_VS_YIELD_SQL,
    "pressure_yield_correlation": reports.PRESSURE_YIELD_CORRELATION_SQL,
    "tool_yield_comparison": reports.TOOL_YIELD_COMPARISON_SQL,
    "tool_commonality": reports.TOOL_COMMONALITY_SQL,
    "chamber_match_drift": reports.CHAMBER_MATCH_DRIFT_SQL,
    "queue_time_yield": diagnosis.QUEUE_TIME_YIELD_SQL,
    "failure_signatures": diagnosis.FAILURE_SIGNATURES_SQL,
    "top_failing_tools": reports.TOP_FAILING_TOOLS_SQL,
    "validate_sensor_feed": quality.SENSOR_FEED_VALIDATION_SQL,
    "unknown_equipment": quality.UNKNOWN_EQUIPMENT_SQL,
    "sensor_outlier_flags": quality.SENSOR_OUTLIER_FLAGS_SQL,
    "step_reading_coverage": quality.STEP_READING_COVERAGE_SQL,
    "sensor_daily_drift": quality.SENSOR_DAILY_DRIFT_SQL,
    "step_spc_violations": control_charts.SPC_VIOLATIONS_SQL,
    "excursion_containment": containment.EXCURSION_CONTAINMENT_SQL,
    "trace_deviation": traces.TRACE_DEVIATION_SQL,
    "report_coverage": reports.REPORT_COVERAGE_SQL,
    "feed_arrival_lateness": landing.FEED_ARRIVALS_SQL,
    "feed_completeness": landing.FEED_COMPLETENESS_SQL,
    "land_raw_feeds": landing.LANDING_PLAN_SQL,
    "land_file_contents": arrivals.LANDED_CONTENTS_SQL,
    "run_date_keys": landing.RUN_DATE_KEYS_SQL,
    "write_feed_csv": feeds.YIELD_FEED_ROWS_SQL,
    "write_wafer_json": feeds.WAFER_LOG_ROWS_SQL,
    "daily_etl": sensors.PROCESS_MEASUREMENTS_SQL,
    "format_iso_timestamp": (
        "SELECT timestamp, strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS ts_text "
        "FROM sensor_readings"),
}

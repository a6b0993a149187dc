"""Results do not depend on the session time zone: timestamps are
zone-less wall-clock values, including those in a daylight-saving gap."""

import pytest

from tests.conftest import assert_same_rows, data_root, duck, duck_rows, rows_of
from waferline import jobs
from waferline.oracle import REFERENCE_SQL

ROOT = data_root("odd")
TIME_JOBS = ["interval_join_readings", "fact_process_measurements", "tool_utilization",
             "wafer_cycle_time", "feed_arrival_lateness", "format_iso_timestamp", "late_readings",
             "sensor_daily_drift", "run_date_keys"]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
@pytest.mark.parametrize("name", TIME_JOBS)
def test_same_result_in_any_session_zone(spark, zone, name):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows_of(getattr(jobs, name)(spark, ROOT))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, duck_rows(duck(ROOT), REFERENCE_SQL[name]))

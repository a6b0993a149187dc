"""Late rows moved to their own run dates, against SQL that matches them one by one."""

import datetime as dt
import os

import pytest

from tests.conftest import assert_same_rows, data_root, duck, duck_rows, rows_of
from waferline import jobs, schemas
from waferline.operators.reports import YIELD_MEASUREMENTS_SQL
from waferline.operators.steps import WAFER_STEPS_CTE, wafer_steps
from waferline.plans.backfill import backfill_late_feeds, possibly_late_readings
from waferline.sources import tables
from waferline.plans.daily_etl import run_daily_etl

MOVED_READINGS_SQL = f"""
WITH {WAFER_STEPS_CTE},
r AS (
    SELECT r.*, (SELECT max(s.dt) FROM wafer_steps s
                 WHERE s.wafer_id = r.wafer_id AND s.equipment_id = r.equipment_id AND s.dt <= r.dt
                   AND r.timestamp BETWEEN s.start_time AND s.end_time) AS log_dt
    FROM sensor_readings r
)
SELECT timestamp, equipment_id, wafer_id, sensor_name, sensor_value, coalesce(log_dt, dt) AS dt FROM r
"""
MOVED_YIELDS_SQL = """
SELECT wafer_id, batch_id, final_yield_percentage, failure_reason_code,
       coalesce((SELECT max(l.dt) FROM wafer_logs l WHERE l.wafer_id = y.wafer_id AND l.dt <= y.dt), dt) AS dt
FROM yield_results y
"""


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_backfill_matches_sql(spark, name):
    con = duck(data_root(name))
    con.execute(f"CREATE TABLE moved_readings AS {MOVED_READINGS_SQL}")
    con.execute(f"CREATE TABLE moved_yields AS {MOVED_YIELDS_SQL}")
    con.execute("CREATE TEMP VIEW sensor_readings AS SELECT * FROM moved_readings")
    con.execute("CREATE TEMP VIEW yield_results AS SELECT * FROM moved_yields")
    want = duck_rows(con, YIELD_MEASUREMENTS_SQL)
    assert_same_rows(rows_of(jobs.backfill_late_feeds(spark, data_root(name))), want)


def modified(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
            for at, _, files in os.walk(folder) for f in files if "/dt=" in at}


def test_only_dates_that_rows_left_or_joined_are_rewritten(spark, tmp_dir):
    day = [dt.date(2025, 1, n) for n in range(4)[1:]]
    at = lambda d, h: dt.datetime(2025, 1, d, h)
    steps = lambda d: [(2, "Etch", "T", at(d, 1), at(d, 2), 3600)]
    logs = spark.createDataFrame(
        [("W", "B", at(d, 1), at(d, 2), steps(d), day[d - 1]) for d in (1, 2, 3)], schemas.DATED["wafer_logs"])
    readings = spark.createDataFrame(
        [(at(1, 1), "T", "W", "Pressure_Torr", 1.0, day[2]), (at(1, 1), "T", "W", "Pressure_Torr", 1.0, day[2]),
         (at(2, 1), "T", "W", "Pressure_Torr", 2.0, day[1]), (at(9, 1), "T", "W", "Pressure_Torr", 3.0, day[2]),
         (None, "T", "W", "Pressure_Torr", 4.0, day[2])], schemas.DATED["sensor_readings"])
    yields = spark.createDataFrame([("W", "B", 90.0, "None", day[0]), ("X", "B", 80.0, "None", day[2])],
                                   schemas.DATED["yield_results"])
    run_daily_etl(readings, logs, yields, tmp_dir)
    before = modified(tmp_dir)
    moved_readings, moved_yields = backfill_late_feeds(readings, logs, yields, tmp_dir)
    changed = {path.split("dt=")[1][:10]
               for path, _ in set(before.items()) ^ set(modified(tmp_dir).items())}
    assert changed == {"2025-01-01", "2025-01-03"}
    assert sorted((r.sensor_value, r.dt.day) for r in moved_readings.collect()) == \
        [(1.0, 1), (1.0, 1), (2.0, 2), (3.0, 3), (4.0, 3)]
    stored = {r.dt.day: r.Pressure_Torr_avg
              for r in spark.read.parquet(f"{tmp_dir}/fact_process_measurements").collect()}
    assert stored == {1: 1.0, 2: 2.0, 3: None}
    # Its own result has nothing left to move.
    before = modified(tmp_dir)
    backfill_late_feeds(moved_readings, logs, moved_yields, tmp_dir)
    assert modified(tmp_dir) == before


def test_only_runs_with_late_readings_are_searched_for_them(spark):
    root = data_root("sf0.01")
    readings = tables.sensor_readings(spark, root)
    searched = possibly_late_readings(readings, wafer_steps(tables.wafer_logs(spark, root)))
    late = duck(root).execute(f"""
        WITH {WAFER_STEPS_CTE}
        SELECT DISTINCT r.dt, r.wafer_id, r.equipment_id FROM sensor_readings r JOIN wafer_steps s
          ON s.wafer_id = r.wafer_id AND s.equipment_id = r.equipment_id AND s.dt < r.dt
         AND r.timestamp BETWEEN s.start_time AND s.end_time""").fetchall()
    runs = {tuple(r) for r in searched.select("dt", "wafer_id", "equipment_id").distinct().collect()}
    assert late and set(late) <= runs
    assert searched.count() < readings.count() / 20

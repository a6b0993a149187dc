"""Properties of the step operators and the flagship fact, including a
comparison with a brute-force pure-Python version on random small fabs."""

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import _norm, assert_same_rows, data_root, rows_of
from waferline import schemas
from waferline.operators import sensors, steps
from waferline.sources import tables as t

ROOT = data_root("odd")
SENSORS = ["Pressure_Torr", "RF_Power_W", "Gas_Flow_sccm", "Chamber_Temp_C", None]


def test_row_order_and_partitioning_do_not_change_the_fact(spark):
    r, logs = t.sensor_readings(spark, ROOT), t.wafer_logs(spark, ROOT)
    base = rows_of(sensors.fact_process_measurements(r, logs))
    shuffled = sensors.fact_process_measurements(
        r.orderBy(F.rand(3)).repartition(13), logs.orderBy(F.rand(4)).repartition(1))
    assert_same_rows(rows_of(shuffled), base)


def test_nesting_then_flattening_returns_the_steps(spark):
    logs = t.wafer_logs(spark, ROOT)
    st_ = steps.wafer_steps(logs)
    nested = steps.nest_wafer_logs(st_, logs)
    assert_same_rows(rows_of(steps.wafer_steps(nested)), rows_of(st_))
    assert nested.count() == st_.select("dt", "wafer_id").distinct().count()


def test_fact_has_one_row_per_distinct_step(spark):
    r, logs = t.sensor_readings(spark, ROOT), t.wafer_logs(spark, ROOT)
    assert sensors.fact_process_measurements(r, logs).count() == steps.wafer_steps(logs).count()


# --- random small fabs -------------------------------------------------------
# Made-up fabs: two wafers, two tools, steps on a one-minute grid so that
# touching, overlapping and repeated steps are common, and readings on and
# around the step boundaries.

DAY = dt.date(2025, 1, 1)
T0 = dt.datetime(2025, 1, 1, 10, 0)


def minute(m, micros=0):
    return T0 + dt.timedelta(minutes=m, microseconds=micros)


step_rows = st.lists(st.tuples(st.sampled_from(["W1", "W2"]), st.integers(1, 3),
                               st.sampled_from(["T1", "T2", None]), st.integers(0, 90),
                               st.integers(0, 40)), min_size=1, max_size=8)
reading_rows = st.lists(st.tuples(st.sampled_from(["W1", "W2"]), st.sampled_from(["T1", "T2"]),
                                  st.integers(0, 130), st.sampled_from([0, 1, -1]),
                                  st.sampled_from(SENSORS),
                                  st.one_of(st.none(), st.floats(-100, 100, allow_nan=False))),
                        max_size=40)


def brute_force(step_list, readings):
    distinct = sorted(set(step_list), key=str)
    out = []
    for s in distinct:
        _, wafer, sid, name, tool, start, end, dur = s
        pool = [x for x in distinct if (x[1], x[2], x[4]) == (wafer, sid, tool)]
        row = [DAY, wafer, sid, name, tool, dur]
        for sensor in schemas.MAIN_SENSORS:
            vals = [r[4] for p in pool for r in readings
                    if tool is not None and r[0] == p[1] and r[1] == p[4]
                    and p[5] <= r[2] <= p[6] and r[3] == sensor and r[4] is not None]
            row += [statistics.fmean(vals) if vals else None, max(vals) if vals else None,
                    statistics.stdev(vals) if len(vals) > 1 else None]
        out.append(tuple(row))
    return out


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(step_rows, reading_rows)
def test_fact_matches_brute_force_on_random_fabs(spark, raw_steps, raw_readings):
    flows = {}
    step_list = []
    for wafer, sid, tool, start, length in raw_steps:
        s = (DAY, wafer, sid, f"S{sid}", tool, minute(start), minute(start + length), length * 60)
        step_list.append(s)
        flows.setdefault(wafer, []).append(s[2:])
    logs = [(w, "B", None, None, flow, DAY) for w, flow in flows.items()]
    logs += logs[:1]  # one record delivered twice
    readings = [(w, tool, minute(m, micros), sensor, value)
                for w, tool, m, micros, sensor, value in raw_readings]
    r_df = spark.createDataFrame(
        [(ts, tool, w, sensor, v, DAY) for w, tool, ts, sensor, v in readings],
        schemas.DATED["sensor_readings"])
    l_df = spark.createDataFrame(logs, schemas.DATED["wafer_logs"])
    got = rows_of(sensors.fact_process_measurements(r_df, l_df))
    want = [tuple(_norm(x) for x in row) for row in brute_force(step_list, readings)]
    assert_same_rows(got, want)

"""Runs to hold after an excursion, and waits before steps, worked out by hand."""

import datetime as dt

from waferline.operators.containment import excursion_containment
from waferline.operators.diagnosis import queue_time_yield

DAY = dt.date(2025, 1, 1)
JOINED = ("dt date, wafer_id string, step_id int, equipment_id string, sensor_name string, "
          "sensor_value double, step_start timestamp_ntz")
STEPS = ("dt date, wafer_id string, step_id int, equipment_id string, start_time timestamp_ntz, "
         "end_time timestamp_ntz")
YIELDS = "dt date, wafer_id string, final_yield_percentage double, failure_reason_code string"


def at(minute):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)


def test_unmeasured_runs_between_good_points_are_held(spark):
    # Ten minutes apart; out of control at 400 and 410, and at the last point, 450.
    values = [1.0, -1.0] * 20 + [30.0, 30.0, 0.0, 1.0, -1.0, 30.0]
    points = [(DAY, f"P{10 * i}", None, "T", "Pressure_Torr", v, at(10 * i)) for i, v in enumerate(values)]
    started = {"early": 389, "edge": 390, "within": 405, "end": 420, "after": 421, "open": 9999}
    steps = [(*p[:4], p[6], p[6]) for p in points] + [
        (DAY, name, None, "T", at(m), at(m)) for name, m in started.items()] + [
        (DAY, "other tool", None, "U", at(405), at(405)), (DAY, "other step", 1, "T", at(405), at(405)),
        (DAY, "no start", None, "T", None, at(405)), (DAY, "open", None, "T", at(402), at(402))]
    logs = spark.createDataFrame([(DAY, "within", "B2"), (DAY, "within", "B1"), (DAY, "end", None)],
                                 "dt date, wafer_id string, batch_id string")
    fact = spark.createDataFrame([(DAY, "within", 80.0, "None")], YIELDS)
    held = excursion_containment(spark.createDataFrame(points, JOINED), spark.createDataFrame(steps, STEPS), logs, fact)
    got = {r.wafer_id: (r.measured, r.excursion_start, r.batch_id, r.final_yield_percentage) for r in held.collect()}
    first, last = at(400), at(450)
    assert got == {"P400": (True, first, None, None), "P410": (True, first, None, None), "P450": (True, last, None, None),
                   "edge": (False, first, None, None), "within": (False, first, "B1", 80.0),
                   "end": (False, first, None, None), "open": (False, first, None, None)}


def test_waits_with_steps_of_no_length_and_overlaps(spark):
    visits = {"A": [(1, 0, 10), (2, 17, 17), (3, 17, 17), (4, 30, 40), (5, 35, 50)], "B": [(1, 0, 5), (2, 5, None)],
              "C": [(1, 5, 5)]}
    steps = spark.createDataFrame([(DAY, w, s, "T", at(a), b and at(b)) for w, rows in visits.items() for s, a, b in rows], STEPS)
    fact = spark.createDataFrame([(DAY, w, 90.0, "None") for w in visits], YIELDS)
    got = sorted((r.step_id, r.wait_from_min, r.n_visits) for r in queue_time_yield(steps, fact).collect())
    assert got == [(2, 0, 1), (3, 0, 1), (4, 10, 1), (5, 15, 1)]

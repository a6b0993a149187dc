"""Hand-worked cases: equal values, samples under any split, change points at any
depth and bare file names."""

import datetime as dt
from waferline import schemas
from waferline.operators import excursions, intervals, quality, reports, sensors
from waferline.operators import steps as steps_module
from waferline.sources import landing


def test_trim_keeps_equal_values(spark):
    rows = spark.createDataFrame([("T", "s", 0.1)] * 3,
                                 "equipment_id string, sensor_name string, sensor_value double")
    [row] = quality.iterative_outlier_trim(rows).collect()
    assert (row.n_values, row.n_kept) == (3, 3)


def test_every_step_of_a_staircase_is_found(spark):
    first = dt.date(2025, 1, 1)
    days = [(first + dt.timedelta(d), f"W{d}-{k}", 90.0 - 10 * (d // 5) + 0.1 * k)
            for d in range(35) for k in range(4)]
    yields = spark.createDataFrame(days, "dt date, wafer_id string, final_yield_percentage double")
    steps = yields.selectExpr("dt", "wafer_id", "'T' AS equipment_id")
    found = excursions.tool_yield_changepoints(steps, yields).collect()
    assert sorted((r.change_dt - first).days for r in found) == [5, 10, 15, 20, 25, 30]


def test_file_named_by_the_bare_prefix_completes_a_feed(spark):
    now = dt.datetime(2025, 3, 4)
    names = {"sensor": "sensor_readings.csv", "yield": "yield_results.csv",
             "wafer": "wafer_logs.json"}
    rows = [(f"transactional/{feed}/dt=2025-03-03/{name}", 9, now) for feed, name in names.items()]
    landed = spark.createDataFrame(rows, "path string, size_bytes long, landed_at timestamp_ntz")
    assert [r.ready for r in landing.feed_completeness(landed).collect()] == [True]
    assert landing.feed_arrivals(landed).count() == 3


def test_a_step_left_open_for_ages_takes_few_buckets(spark):
    at = lambda y, m, d, h=0: dt.datetime(y, m, d, h)
    day = dt.date(2025, 1, 1)
    step = lambda i, start, end: (day, "W", i, "Etch", "T", start, end, 1)
    steps = spark.createDataFrame(
        [step(1, at(2025, 1, 1, 5), at(2025, 1, 1, 6)), step(2, at(2025, 1, 1, 6), at(9999, 12, 31)),
         step(3, at(2025, 1, 1), at(2025, 3, 1)), step(4, at(1, 1, 1), at(2025, 1, 1, 5))],
        "dt date, wafer_id string, step_id int, step_name string, equipment_id string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, duration_sec int")
    assert intervals.step_buckets(steps, ["step_id"]).groupBy("s_step_id").count().agg({"count": "max"}) \
        .first()[0] <= intervals.MOST_BUCKETS + 1
    times = [at(2025, 1, 1, 5), at(2025, 1, 1, 6), at(2025, 2, 1), at(2025, 4, 1), at(7000, 1, 1), at(1900, 1, 1)]
    readings = spark.createDataFrame([(day, x, "T", "W", "P", 1.0) for x in times] * 2,
                                     "dt date, timestamp timestamp_ntz, equipment_id string, "
                                     "wafer_id string, sensor_name string, sensor_value double")
    got = sorted((times.index(r.timestamp), r.step_id)
                 for r in intervals.interval_join_readings(readings, steps).collect())
    assert got == sorted([(0, 1), (0, 3), (0, 4), (1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (4, 2), (5, 4)] * 2)
    outside = intervals.readings_outside_steps(readings, steps.where("step_id IN (1, 3)"))
    assert sorted(times.index(r.timestamp) for r in outside.collect()) == [3, 3, 4, 4, 5, 5]


def test_steps_without_an_id_keep_their_statistics(spark):
    day, at = dt.date(2025, 1, 1), lambda h: dt.datetime(2025, 1, 1, h)
    logs = spark.createDataFrame(
        [("W", "B", at(1), at(4), [(None, "Etch", "T", at(1), at(2), 1), (None, "Etch", "T", at(2), at(3), 1)], day)],
        schemas.DATED["wafer_logs"])
    readings = spark.createDataFrame([(at(1), "T", "W", "Pressure_Torr", 5.0, day)],
                                     schemas.DATED["sensor_readings"])
    assert [r.Pressure_Torr_avg for r in sensors.fact_process_measurements(readings, logs).collect()] == [5.0, 5.0]
    flat = steps_module.wafer_steps(logs)
    assert [tuple(r) for r in steps_module.rework_visits(flat).collect()] == [(day, "W", None, 2, 1, True, True)]
    fact = spark.createDataFrame([(day, "W", "Etch_Anomaly")], "dt date, wafer_id string, failure_reason_code string")
    assert [(r.step_id, r.equipment_id, r.n_failed)
            for r in reports.tool_commonality(flat, fact).collect()] == [(None, "T", 1)]

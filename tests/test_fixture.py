"""The hand-made fab of ``fixture_rows``: step assignment, statistics,
facts and reports checked against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixture_rows import D1, D2, frames
from waferline.operators import intervals, reports, sensors, steps, yields
from waferline.schemas import FACT_PROCESS_MEASUREMENTS_COLUMNS


@pytest.fixture(scope="module")
def fab(spark):
    f = frames(spark)
    f["steps"] = steps.wafer_steps(f["wafer_logs"])
    f["joined"] = intervals.interval_join_readings(f["sensor_readings"], f["steps"])
    f["fact_yield"] = yields.fact_wafer_yield(f["yield_results"])
    f["fact_measurements"] = sensors.fact_process_measurements(f["sensor_readings"],
                                                               f["wafer_logs"])
    return f


def test_interval_join_keeps_nine_of_eleven(fab):
    assert fab["joined"].count() == 9
    values = sorted(r.sensor_value or -1 for r in fab["joined"].collect())
    assert 999.0 not in values


def test_step_sensor_stats_by_hand(fab):
    got = {(r.dt, r.wafer_id, r.step_id, r.sensor_name):
           (r.avg_value, r.min_value, r.max_value, r.stddev_value, r.n_values)
           for r in sensors.step_sensor_stats(fab["joined"]).collect()}
    assert got[(D1, "WA", 1, "Gas_Flow_sccm")] == (100.0, 100.0, 100.0, None, 1)
    assert got[(D1, "WA", 2, "Pressure_Torr")][:3] == (50.0, 48.0, 52.0)
    assert got[(D1, "WA", 2, "Pressure_Torr")][3] == pytest.approx(2.0)
    assert got[(D1, "WA", 2, "RF_Power_W")] == (1000.0, 1000.0, 1000.0, None, 1)
    assert got[(D1, "WB", 2, "Pressure_Torr")][0] == 70.0
    assert got[(D1, "WB", 2, "Pressure_Torr")][3] == pytest.approx(14.142136, abs=1e-6)
    assert got[(D2, "WA", 2, "Pressure_Torr")] == (55.0, 55.0, 55.0, None, 1)
    assert len(got) == 5


def test_fact_has_one_row_per_step(fab):
    rows = fab["fact_measurements"].collect()
    assert fab["fact_measurements"].columns == FACT_PROCESS_MEASUREMENTS_COLUMNS
    assert len(rows) == 5
    dep = [r for r in rows if r.step_id == 3]
    assert len(dep) == 1 and all(dep[0][c] is None for c in FACT_PROCESS_MEASUREMENTS_COLUMNS[6:])
    assert not [r for r in rows if r.wafer_id == "WC"]


def test_mart_kpi_and_failures(fab):
    mart = reports.yield_mart(fab["fact_yield"], fab["fact_measurements"], fab["dim_equipment"])
    pairs = sorted((r.final_yield_percentage, r.Pressure_Torr_avg) for r in mart.collect())
    assert pairs == [(80.0, 70.0), (88.0, 55.0), (94.0, 50.0)]
    kpi = reports.average_yield_kpi(mart).first()
    assert kpi.n_rows == 3 and kpi.avg_yield == pytest.approx(87.333333, abs=1e-6)
    assert kpi.yield_text == "87.33%"
    assert reports.average_yield_kpi(fab["fact_yield"]).first().avg_yield == pytest.approx(88.0)
    counts = [tuple(r) for r in reports.failure_counts(mart).collect()]
    assert counts == [("Etch_Anomaly", 2, 1)]


def test_joining_on_wafer_alone_mixes_dates(fab):
    mart = reports.yield_mart(fab["fact_yield"], fab["fact_measurements"], fab["dim_equipment"],
                              match_dt=False)
    assert mart.count() == 5
    assert reports.average_yield_kpi(mart).first().avg_yield == pytest.approx(88.8)


def test_repeated_logs_are_deduplicated(fab, spark):
    logs = fab["wafer_logs"]
    repeated = logs.union(logs).union(logs).union(logs).union(logs)
    fact = sensors.fact_process_measurements(fab["sensor_readings"], repeated)
    assert sorted(map(tuple, fact.collect())) == sorted(map(tuple, fab["fact_measurements"].collect()))
    raw = sensors.fact_process_measurements(fab["sensor_readings"], repeated, dedupe=False)
    wa = raw.where((F.col("dt") == D1) & (F.col("wafer_id") == "WA") & (F.col("step_id") == 2)).first()
    assert wa.Pressure_Torr_stddev == pytest.approx(1.690309, abs=1e-6)
    assert wa.Pressure_Torr_avg == pytest.approx(50.0)


def test_percent_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(92.125,), (1234.5,), (None,)], "final_yield_percentage double")
    from waferline.functions import format_percent
    got = [r[0] for r in df.select(format_percent("final_yield_percentage")).collect()]
    assert got == ["92.12%", "1234.50%", None]


def test_yield_ledger_by_hand(spark):
    rows = [("W", k, n, 92.0, loss, D1) for k, n, loss in
            [(1, "Lithography", None), (2, "Etch", 4.5), (3, "Deposition", None),
             (4, "CMP", 100.0), (5, "Inspection", None)]]
    sl = spark.createDataFrame(rows + rows[:2], "wafer_id string, step_id int, step_name string, "
                               "base_yield double, loss double, dt date")
    got = [(r.yield_after, r.failure_reason_code) for r in
           yields.yield_ledger(sl).orderBy("step_id").collect()]
    assert got == [(92.0, "None"), (87.5, "Etch_Anomaly"), (87.5, "Etch_Anomaly"),
                   (0.0, "CMP_Anomaly"), (0.0, "CMP_Anomaly")]


def test_touching_steps_on_one_tool_share_a_boundary_reading(spark):
    day = dt.date(2025, 1, 1)
    t0, t1, t2 = (dt.datetime(2025, 1, 1, 9, m) for m in (0, 5, 10))
    logs = spark.createDataFrame(
        [("WX", "B", t0, t2, [(2, "Etch", "T1", t0, t1, 300), (2, "Etch", "T1", t1, t2, 300)], day)],
        frames(spark)["wafer_logs"].schema)
    readings = spark.createDataFrame([(t1, "T1", "WX", "Pressure_Torr", 50.0, day)] * 2,
                                     frames(spark)["sensor_readings"].schema)
    st = steps.wafer_steps(logs)
    joined = intervals.interval_join_readings(readings, st)
    assert joined.count() == 4
    doubles = intervals.boundary_double_counts(readings, st).collect()
    assert len(doubles) == 1 and doubles[0].n_steps == 2
    visits = steps.rework_visits(st).first()
    assert (visits.visits, visits.n_tools, visits.same_tool, visits.touching) == (2, 1, True, True)


def test_run_date_stamp_keeps_every_row(fab):
    stamped = yields.stamp_run_date(fab["yield_results"], "2025-01-05")
    rows = stamped.collect()
    assert stamped.columns == ["wafer_id", "batch_id", "final_yield_percentage",
                               "failure_reason_code", "dt"]
    assert len(rows) == 4 and {r.dt for r in rows} == {dt.date(2025, 1, 5)}


def test_trend_by_date_and_tool_type_or_raw(fab):
    mart = reports.yield_mart(fab["fact_yield"], fab["fact_measurements"], fab["dim_equipment"])
    trend = [tuple(r) for r in reports.yield_trend(mart).collect()]
    assert trend == [(D1, "Etcher", 2, 87.0), (D2, "Etcher", 1, 88.0)]
    raw = [tuple(r) for r in reports.yield_trend(mart, aggregate=False).collect()]
    assert [r[0] for r in raw] == [D1, D1, D2] and sorted(r[2] for r in raw) == [80.0, 88.0, 94.0]

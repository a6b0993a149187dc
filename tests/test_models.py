"""Learned and unsupervised jobs: held-out accuracy against simple
baselines, and planted signals found again."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from waferline import jobs
from waferline.operators import excursions, models

ROOT = data_root("sf0.01")
CUT = dt.date(2025, 3, 23)


def test_yield_regression_beats_the_training_mean(spark):
    pred = jobs.yield_regression(spark, ROOT).toPandas()
    runs, _ = models.run_features(jobs.fact_wafer_yield(spark, ROOT),
                                  jobs.fact_process_measurements(spark, ROOT))
    runs = runs.where(F.col("final_yield_percentage").isNotNull())
    test = runs.where(F.col("dt") > CUT)
    assert len(pred) == test.count() == pred[["dt", "wafer_id"]].drop_duplicates().shape[0]
    mean = runs.where(F.col("dt") <= CUT).agg(F.avg("final_yield_percentage")).first()[0]
    rmse = np.sqrt(((pred.predicted_yield - pred.actual_yield) ** 2).mean())
    base = np.sqrt(((mean - pred.actual_yield) ** 2).mean())
    assert rmse <= base


def test_failure_classifier_beats_the_majority_label(spark):
    pred = jobs.failure_step_classifier(spark, ROOT).toPandas()
    runs, _ = models.run_features(jobs.fact_wafer_yield(spark, ROOT),
                                  jobs.fact_process_measurements(spark, ROOT))
    train = runs.where((F.col("dt") <= CUT) & F.col("failure_reason_code").isNotNull()).toPandas()
    majority = train.failure_reason_code.value_counts().idxmax()
    assert pred[["dt", "wafer_id"]].drop_duplicates().shape[0] == len(pred) > 0
    assert set(pred.predicted_reason) <= set(train.failure_reason_code)
    assert (pred.predicted_reason == pred.actual_reason).mean() >= \
        (pred.actual_reason == majority).mean()


def _fact_rows(spark, rows):
    cols = ("dt date, wafer_id string, step_id int, step_name string, equipment_id string, "
            "duration_sec int, Pressure_Torr_avg double, Pressure_Torr_max double, "
            "Pressure_Torr_stddev double, RF_Power_W_avg double, RF_Power_W_max double, "
            "RF_Power_W_stddev double, Gas_Flow_sccm_avg double, Gas_Flow_sccm_max double, "
            "Gas_Flow_sccm_stddev double")
    return spark.createDataFrame(rows, cols)


def _step(rng, wafer, tool, shift=0.0, day=1):
    # made-up etch step statistics around typical values
    p = 50 + shift + rng.gauss(0, 0.5)
    return (dt.date(2025, 3, day), wafer, 2, "Etch", tool, 180 + rng.randint(-5, 5),
            p, p + 2, 1 + rng.random() * 0.1, 1000 + rng.gauss(0, 5), 1010.0, 5.0,
            100 + rng.gauss(0, 1), 102.0, 1.0)


def test_planted_anomalous_step_scores_highest(spark):
    rng = random.Random(5)
    rows = [_step(rng, f"W{i}", "ET-1") for i in range(200)] + [_step(rng, "BAD", "ET-1", 30.0)]
    scores = excursions.step_anomaly_scores(_fact_rows(spark, rows))
    top = scores.orderBy(F.col("anomaly_score").desc()).first()
    assert top.wafer_id == "BAD" and top.driver.startswith("Pressure_Torr")


def test_planted_profiles_form_their_own_clusters(spark):
    rng = random.Random(6)
    rows = ([_step(rng, f"A{i}", "ET-1") for i in range(60)]
            + [_step(rng, f"B{i}", "ET-2", 20.0) for i in range(60)])
    got = models.sensor_profile_clusters(_fact_rows(spark, rows), k=2).toPandas()
    by_tool = got.groupby("equipment_id").cluster.agg(lambda c: c.nunique())
    assert (by_tool == 1).all()
    assert got.groupby("equipment_id").cluster.first().nunique() == 2


def test_planted_yield_shifts_are_dated(spark):
    rng = random.Random(8)
    steps, ys = [], []
    for day in range(1, 29):
        for i in range(6):
            w = f"W{day}-{i}"
            d = dt.date(2025, 3, day)
            steps.append((d, w, 2, "Etch", "ET-9", None, None, 180))
            level = 92.0 if day < 12 else (84.0 if day < 20 else 90.0)
            ys.append((d, w, "B", level + rng.gauss(0, 1), "None"))
            steps.append((d, w, 3, "Deposition", "DP-1", None, None, 240))
    st = spark.createDataFrame(steps, "dt date, wafer_id string, step_id int, step_name string, "
                               "equipment_id string, start_time timestamp_ntz, "
                               "end_time timestamp_ntz, duration_sec int")
    fy = spark.createDataFrame(ys, "dt date, wafer_id string, batch_id string, "
                               "final_yield_percentage double, failure_reason_code string")
    got = sorted(excursions.tool_yield_changepoints(st, fy).collect(),
                 key=lambda r: (r.equipment_id, r.change_dt))
    et = [r for r in got if r.equipment_id == "ET-9"]
    assert [r.change_dt for r in et] == [dt.date(2025, 3, 12), dt.date(2025, 3, 20)]
    # each shift is measured within the segment split at its level: the first
    # against all later days (about 92 -> 87), the second within days 12-28
    assert et[0].shift < -3 and et[1].shift == pytest.approx(6.0, abs=1.0)
    # the other tool saw the same runs, so it shows the same shifts
    assert [r.change_dt for r in got if r.equipment_id == "DP-1"] == [r.change_dt for r in et]

"""Approximate summaries, sampling and iterative trimming checked against
exact brute-force computations of the same rows."""

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root
from waferline.operators import quality
from waferline.sources import tables as t

ROOT = data_root("odd")
MAIN = ["Pressure_Torr", "RF_Power_W", "Gas_Flow_sccm"]


@pytest.fixture(scope="module")
def readings(spark):
    return t.sensor_readings(spark, ROOT)


@pytest.fixture(scope="module")
def pdf(readings):
    return readings.toPandas()


def _trim(values: np.ndarray, k=3.0, max_rounds=50):
    kept = values
    rounds = 0
    while True:
        rounds += 1
        m, d = kept.mean(), kept.std()
        nxt = kept[np.abs(kept - m) <= k * d]
        if len(nxt) == len(kept) or rounds == max_rounds:
            kept = nxt
            break
        kept = nxt
    return len(kept), rounds, kept.mean(), kept.std()


def test_iterative_trim_matches_brute_force(readings, pdf):
    got = quality.iterative_outlier_trim(readings).toPandas()
    d = pdf[pdf.sensor_value.notna() & pdf.sensor_name.notna()]
    assert len(got) == d.groupby([d.equipment_id.fillna("<null>"), "sensor_name"]).ngroups
    checked = 0
    for (tool, sensor), g in d.groupby([d.equipment_id.fillna("<null>"), "sensor_name"]):
        row = got[(got.equipment_id.fillna("<null>") == tool) & (got.sensor_name == sensor)].iloc[0]
        n_kept, rounds, mean, dev = _trim(g.sensor_value.to_numpy())
        assert row.n_values == len(g)
        assert (row.n_kept, row.rounds) == (n_kept, rounds)
        assert row["mean"] == pytest.approx(mean, rel=1e-9)
        assert row.deviation == pytest.approx(dev, rel=1e-7, abs=1e-9)
        checked += 1
    assert checked > 10


def test_outlier_flags_match_pandas(readings, pdf):
    got = quality.sensor_outlier_flags(readings).count()
    d = pdf[pdf.sensor_value.notna() & pdf.sensor_name.notna()].copy()
    key = [d.equipment_id.fillna("<null>"), d.sensor_name]
    d["m"] = d.groupby(key).sensor_value.transform("mean")
    d["s"] = d.groupby(key).sensor_value.transform(lambda x: x.std(ddof=0))
    want = ((d.s > 0) & ((d.sensor_value - d.m).abs() > 3 * d.s)).sum()
    assert got == want


def test_drift_matches_pandas(readings, pdf):
    got = quality.sensor_daily_drift(readings).toPandas()
    d = pdf[pdf.timestamp.notna() & pdf.sensor_value.notna() & pdf.sensor_name.isin(MAIN)].copy()
    d["day"] = pd.to_datetime(d.timestamp).dt.date
    daily = d.groupby([d.equipment_id.fillna("<null>"), "sensor_name", "day"]).sensor_value \
        .agg(["size", "mean"]).reset_index()
    assert len(got) == len(daily)
    assert got.n_values.sum() == daily["size"].sum()
    assert got.delta.notna().sum() == len(daily) - daily.groupby(["equipment_id", "sensor_name"]).ngroups

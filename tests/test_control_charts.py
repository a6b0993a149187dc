"""Control-chart rules on charts worked out by hand."""

import datetime as dt

from waferline.operators.control_charts import spc_violations

JOINED = ("dt date, wafer_id string, step_id int, equipment_id string, sensor_name string, "
          "sensor_value double, step_start timestamp_ntz")
DAY = dt.date(2025, 1, 1)


def violations(spark, values, step=2):
    """(place, rule) of every violation of one chart."""
    rows = [(DAY, f"W{i:03}", step, "T", "P", float(v), dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i))
            for i, v in enumerate(values)]
    return sorted((int(r.wafer_id[1:]), r.rule)
                  for r in spc_violations(spark.createDataFrame(rows, JOINED)).collect())


def test_each_rule_alone(spark):
    flat = [1, -1] * 20
    # Mean 0.24, deviation 1.8: only the last point is more than three from the mean.
    assert violations(spark, flat + [10]) == [(40, 1)]
    # Two of three neighbours beyond two deviations; the first has none before it.
    assert violations(spark, flat + [5, 0, 5]) == [(40, 1), (42, 1), (42, 2)]
    # Eight in a row above the mean, by less than one deviation.
    low = [1.2, -3] * 16
    assert [x for x in violations(spark, low + [1] * 8) if x[1] == 4] == [(39, 4)]


def test_rule_three_counts_one_side_only(spark):
    spread = [3, -3] * 12
    up = violations(spark, spread + [0, 4, 4, 0, 4, 4])
    assert (29, 3) in up and (28, 3) not in up
    assert not [x for x in violations(spark, spread + [0, 4, -4, 0, 4, 4]) if x == (29, 3)]


def test_charts_without_spread_and_null_steps(spark):
    assert violations(spark, [5]) == [] and violations(spark, [5] * 30) == []
    assert violations(spark, [1, -1] * 20 + [10], step=None) == [(40, 1)]


def test_equal_starts_are_ordered_by_wafer(spark):
    rows = [(DAY, f"W{i:03}", 2, "T", "P", float(v), dt.datetime(2025, 1, 1))
            for i, v in enumerate([1.2, -3] * 16 + [1] * 8)]
    df = spark.createDataFrame(rows[::-1], JOINED).repartition(5)
    assert [(r.wafer_id, r.rule) for r in spc_violations(df).where("rule = 4").collect()] == [("W039", 4)]

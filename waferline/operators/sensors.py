"""Per-step sensor statistics and the process-measurement fact.

The fact is the centre of the library: readings are assigned to steps
(``interval_join_readings``), summarised per step and sensor, and laid out
as one wide row per step with ``<sensor>_avg``, ``_max`` and ``_stddev``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.operators.common import null_safe_join
from waferline.operators.intervals import READINGS_IN_STEPS_CTE, interval_join_readings
from waferline.operators.steps import wafer_steps
from waferline.schemas import MAIN_SENSORS

STEP_KEYS = ["dt", "wafer_id", "step_id", "equipment_id"]

_STATS = {
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "stddev": F.stddev_samp,
    "count": F.count,
}


def step_sensor_stats(joined: DataFrame) -> DataFrame:
    """Long-form statistics per (dt, wafer, step, tool, sensor).

    Visits to the same step on the same tool are pooled.  NULL values are
    ignored; the deviation is the sample one, NULL below two values.
    """
    v = F.col("sensor_value")
    return (joined.where(F.col("sensor_name").isNotNull())
            .groupBy(*STEP_KEYS, "sensor_name")
            .agg(F.avg(v).alias("avg_value"), F.min(v).alias("min_value"),
                 F.max(v).alias("max_value"), F.stddev_samp(v).alias("stddev_value"),
                 F.count(v).alias("n_values")))


def partial_step_stats(joined: DataFrame) -> DataFrame:
    """Statistics per step and sensor of some of its readings, in a form that
    ``merged_step_stats`` can add up: ``squares`` is the sum of squared deviations
    from ``mean``."""
    v = F.col("sensor_value")
    return (joined.where(F.col("sensor_name").isNotNull())
            .groupBy(*STEP_KEYS, "sensor_name")
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                 (F.var_pop(v) * F.count(v)).alias("squares"),
                 F.min(v).alias("low"), F.max(v).alias("high")))


def merged_step_stats(partials: DataFrame) -> DataFrame:
    """The rows of ``step_sensor_stats`` from any number of partial statistics a step."""
    def total(of):
        return F.aggregate("parts", F.lit(0.0), lambda sum_, part: sum_ + of(part))

    part = F.when(F.col("n") > 0, F.struct("n", "mean", "squares"))
    squares = total(lambda p: p["squares"] + p["n"] * F.pow(p["mean"] - F.col("avg_value"), F.lit(2)))
    return (partials.groupBy(*STEP_KEYS, "sensor_name")
            .agg(F.collect_list(part).alias("parts"), F.sum("n").alias("n_values"),
                 F.min("low").alias("min_value"), F.max("high").alias("max_value"))
            .withColumn("avg_value", F.when(F.col("n_values") > 0,
                                            total(lambda p: p["n"] * p["mean"]) / F.col("n_values")))
            .select(*STEP_KEYS, "sensor_name", "avg_value", "min_value", "max_value",
                    F.when(F.col("n_values") > 1, F.sqrt(squares / (F.col("n_values") - 1)))
                    .alias("stddev_value"), "n_values"))


def pivot_sensor_stats(stats: DataFrame, sensors=MAIN_SENSORS,
                       measures=("avg", "min", "max", "stddev")) -> DataFrame:
    """One wide row per step from long statistics, for a given sensor list.

    The sensor list is fixed by the caller, so the schema is stable and no
    discovery pass runs; sensors outside the list are ignored, and a step
    having only such sensors still gets an all-NULL row.
    """
    cols = []
    for s in sensors:
        hit = F.col("sensor_name") == F.lit(s)
        for m in measures:
            cols.append(F.max(F.when(hit, F.col(f"{m}_value"))).alias(f"{s}_{m}"))
    return stats.groupBy(*STEP_KEYS).agg(*cols)


def wide_sensor_stats(joined: DataFrame, sensors=MAIN_SENSORS,
                      measures=("avg", "max", "stddev")) -> DataFrame:
    """Readings matched to steps straight to wide per-step statistics.

    One aggregation of conditional statistics replaces the long statistics
    plus pivot pair: a single shuffle, partially aggregated map-side.
    """
    cols = []
    for s in sensors:
        value = F.when(F.col("sensor_name") == F.lit(s), F.col("sensor_value"))
        for m in measures:
            cols.append(_STATS[m](value).alias(f"{s}_{m}"))
    return joined.groupBy(*STEP_KEYS).agg(*cols)


def fact_process_measurements(readings: DataFrame, wafer_logs: DataFrame,
                              sensors=MAIN_SENSORS,
                              measures=("avg", "max", "stddev"),
                              steps: DataFrame | None = None,
                              dedupe: bool = True) -> DataFrame:
    """The process-measurement fact: one row per distinct step, with the
    statistics of the readings taken during it as wide columns.

    Only readings of the listed sensors with a value can contribute, so
    they are filtered before the join (the filter reaches the Parquet
    scan).  Steps that share (dt, wafer, step, tool) are pooled; a step
    without readings keeps NULL statistics.  ``dedupe=False`` keeps the
    steps that repeated log records repeat (each copy then matches the same
    readings again).
    """
    if steps is None:
        steps = wafer_steps(wafer_logs, dedupe=dedupe)
    useful = readings.where(F.col("sensor_name").isin(list(sensors))
                            & F.col("sensor_value").isNotNull())
    joined = interval_join_readings(useful, steps)
    wide = wide_sensor_stats(joined, sensors, measures)
    stat_cols = [f"{s}_{m}" for s in sensors for m in measures]
    return (null_safe_join(steps, wide, STEP_KEYS, "left")
            .select("dt", "wafer_id", "step_id", "step_name", "equipment_id",
                    "duration_sec", *stat_cols))


def unpivot_sensors(wide: DataFrame, sensors=MAIN_SENSORS,
                    keys=("dt", "timestamp", "equipment_id", "wafer_id")) -> DataFrame:
    """Wide samples (one column per sensor) to long readings, one row per
    sensor with a value."""
    return (wide.unpivot(list(keys), list(sensors), "sensor_name", "sensor_value")
            .where(F.col("sensor_value").isNotNull()))


# Reference SQL (DuckDB dialect), used by the tests.

STEP_SENSOR_STATS_CTE = f"""
{READINGS_IN_STEPS_CTE},
step_sensor_stats AS (
    SELECT dt, wafer_id, step_id, equipment_id, sensor_name,
           avg(sensor_value) AS avg_value, min(sensor_value) AS min_value,
           max(sensor_value) AS max_value, stddev_samp(sensor_value) AS stddev_value,
           count(sensor_value) AS n_values
    FROM readings_in_steps WHERE sensor_name IS NOT NULL
    GROUP BY dt, wafer_id, step_id, equipment_id, sensor_name
)"""

STEP_SENSOR_STATS_SQL = f"WITH {STEP_SENSOR_STATS_CTE} SELECT * FROM step_sensor_stats"


def _wide(sensor_list, measures, value_of):
    return ",\n       ".join(f"{value_of(s, m)} AS {s}_{m}" for s in sensor_list for m in measures)


WIDE_STEP_STATS_SQL = f"""
WITH {STEP_SENSOR_STATS_CTE}
SELECT dt, wafer_id, step_id, equipment_id,
       {_wide(MAIN_SENSORS, ("avg", "min", "max", "stddev"),
              lambda s, m: f"max({m}_value) FILTER (WHERE sensor_name = '{s}')")}
FROM step_sensor_stats GROUP BY dt, wafer_id, step_id, equipment_id
"""

_SQL_AGG = {"avg": "avg", "max": "max", "min": "min", "stddev": "stddev_samp"}

PROCESS_MEASUREMENTS_SQL = f"""
WITH {READINGS_IN_STEPS_CTE},
wide AS (
    SELECT dt, wafer_id, step_id, equipment_id,
           {_wide(MAIN_SENSORS, ("avg", "max", "stddev"),
                  lambda s, m: f"{_SQL_AGG[m]}(sensor_value) FILTER (WHERE sensor_name = '{s}')")}
    FROM readings_in_steps GROUP BY dt, wafer_id, step_id, equipment_id
)
SELECT s.dt, s.wafer_id, s.step_id, s.step_name, s.equipment_id, s.duration_sec,
       {", ".join(f"w.{x}_{m}" for x in MAIN_SENSORS for m in ("avg", "max", "stddev"))}
FROM wafer_steps s LEFT JOIN wide w
  ON s.dt = w.dt AND s.wafer_id = w.wafer_id AND s.step_id IS NOT DISTINCT FROM w.step_id
 AND s.equipment_id = w.equipment_id
"""

"""Compare the course of a sensor within each step with that of good wafers.

A step's mean can look right while its course is wrong: a late ramp, or a dip made up
for later.  Each visit to a step is cut into tenths of its time, and each tenth's mean
is compared with the same tenth of good wafers on the same tool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.functions import micros_between
from waferline.operators.common import bounded_broadcast, null_safe_join
from waferline.operators.intervals import READINGS_IN_STEPS_CTE
from waferline.operators.yields import FINAL_YIELD_CTE
from waferline.session import stored

VISIT = ["dt", "wafer_id", "step_id", "equipment_id", "step_start"]
PLACE = ["step_id", "equipment_id", "sensor_name", "position"]


def tenth_of_step() -> Column:
    """The tenth of its step, 0 to 9, in which a reading was taken; the end belongs to
    the last one."""
    length = micros_between("step_start", "step_end")
    tenth = F.floor(micros_between("step_start", "timestamp") * 10 / F.nullif(length, F.lit(0)))
    return F.least(F.coalesce(tenth, F.lit(0)), F.lit(9)).cast("int")


def trace_deviation(joined: DataFrame, fact_yield: DataFrame) -> DataFrame:
    """One row per visit and sensor: how far its trace lies from that of good wafers.

    ``joined`` are readings in steps.  Readings are reduced to ten means a visit and
    sensor before anything is joined, and those are stored, as they serve both sides.
    The reference has ten rows for each tool, step and sensor.  A visit that no good
    wafer can be compared with has 0 positions and no deviation.
    """
    traces = stored(joined.where("sensor_name IS NOT NULL AND sensor_value IS NOT NULL")
                    .groupBy(*VISIT, "sensor_name", tenth_of_step().alias("position"))
                    .agg(F.avg("sensor_value").alias("value")), "traces")
    good = fact_yield.where("failure_reason_code = 'None'").select("dt", "wafer_id")
    expected = stored(traces.join(good, ["dt", "wafer_id"], "left_semi")
                      .groupBy(*PLACE).agg(F.avg("value").alias("expected")), "expected-traces")
    deviation = F.round(F.col("value") - F.col("expected"), 6)
    worst = F.max(F.when(F.col("deviation").isNotNull(), F.struct(
        F.abs("deviation").alias("size"), (-F.col("position")).alias("early"), "deviation")))
    return (null_safe_join(traces, bounded_broadcast(expected), PLACE, "left")
            .withColumn("deviation", deviation).groupBy(*VISIT, "sensor_name")
            .agg(F.count("deviation").cast("int").alias("n_positions"),
                 F.sqrt(F.avg(F.col("deviation") * F.col("deviation"))).alias("rms_deviation"),
                 worst.alias("worst"))
            .select(*VISIT, "sensor_name", "n_positions", "rms_deviation",
                    (-F.col("worst.early")).alias("worst_position"),
                    F.col("worst.deviation").alias("worst_deviation")))


# Reference SQL (DuckDB dialect), used by the tests.

TRACE_DEVIATION_SQL = f"""
WITH {READINGS_IN_STEPS_CTE}, {FINAL_YIELD_CTE},
t AS (
    SELECT dt, wafer_id, step_id, equipment_id, step_start, sensor_name,
           CASE WHEN step_end = step_start THEN 0
                ELSE least(9, (epoch_us(timestamp) - epoch_us(step_start)) * 10
                              // (epoch_us(step_end) - epoch_us(step_start))) END AS position,
           avg(sensor_value) AS value
    FROM readings_in_steps WHERE sensor_name IS NOT NULL AND sensor_value IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
x AS (
    SELECT t.step_id, t.equipment_id, t.sensor_name, t.position, avg(t.value) AS expected
    FROM t JOIN fact_wafer_yield y USING (dt, wafer_id) WHERE y.failure_reason_code = 'None'
    GROUP BY 1, 2, 3, 4
),
d AS (
    SELECT t.*, round(t.value - x.expected, 6) AS deviation
    FROM t LEFT JOIN x ON t.step_id IS NOT DISTINCT FROM x.step_id AND t.equipment_id = x.equipment_id
     AND t.sensor_name = x.sensor_name AND t.position = x.position
)
SELECT dt, wafer_id, step_id, equipment_id, step_start, sensor_name, count(deviation) AS n_positions,
       sqrt(avg(deviation * deviation)) AS rms_deviation,
       first(position ORDER BY abs(deviation) DESC, position) FILTER (WHERE deviation IS NOT NULL) AS worst_position,
       first(deviation ORDER BY abs(deviation) DESC, position) FILTER (WHERE deviation IS NOT NULL) AS worst_deviation
FROM d GROUP BY 1, 2, 3, 4, 5, 6
"""

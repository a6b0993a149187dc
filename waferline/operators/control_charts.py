"""Statistical process control over per-step sensor means.

A chart holds the means of one sensor at one step on one tool, in time order.  Its
centre and spread come from all of its points, and the Western Electric rules mark
points that chance hardly explains.

A point is one step of one wafer run, thousands of times fewer than readings.  A
chart is sorted within its partition and read once, with frames of a few rows, so it
doesn't have to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.operators.intervals import READINGS_IN_STEPS_CTE
from waferline.operators.sensors import STEP_KEYS

CHART = ["step_id", "equipment_id", "sensor_name"]
IN_TIME = ["step_start", "dt", "wafer_id"]
# Rule: the point is more than so many deviations from the centre, and so are at least
# so many of the points before it, on the same side.
RULES = {1: (3, 0, 0), 2: (2, 1, 2), 3: (1, 3, 4), 4: (0, 7, 7)}


def control_points(joined: DataFrame) -> DataFrame:
    """Readings in steps to points: the mean per step, tool and sensor, beside the
    earliest start of the visits pooled in it.  Points without a value are left out."""
    return (joined.where("sensor_name IS NOT NULL").groupBy(*STEP_KEYS, "sensor_name")
            .agg(F.avg("sensor_value").alias("avg_value"), F.min("step_start").alias("step_start"))
            .where("avg_value IS NOT NULL"))


def charted(points: DataFrame) -> DataFrame:
    """Points with their chart's ``center`` and ``sigma``.  Charts of one point, or of
    equal values, have no spread and are left out."""
    chart = Window.partitionBy(*CHART)
    return (points.withColumns({"center": F.avg("avg_value").over(chart),
                                "sigma": F.stddev_samp("avg_value").over(chart),
                                "_spread": F.max("avg_value").over(chart) - F.min("avg_value").over(chart)})
            .where("_spread > 0").drop("_spread"))


def breaks(rule: int) -> Column:
    """Whether a charted point breaks a rule, on either side of the centre."""
    deviations, least, before = RULES[rule]
    distance = F.col("avg_value") - F.col("center")
    limit = F.col("sigma") * deviations
    order = Window.partitionBy(*CHART).orderBy(*IN_TIME)

    def one_side(beyond: Column) -> Column:
        if not before:
            return beyond
        return beyond & (F.coalesce(F.sum(beyond.cast("int")).over(order.rowsBetween(-before, -1)),
                                    F.lit(0)) >= least)

    return one_side(distance > limit) | one_side(-distance > limit)


def spc_violations(joined: DataFrame) -> DataFrame:
    """One row per point and rule that it breaks, from readings in steps.

    Rule 1: beyond three deviations.  Rule 2: it and one of the two before it beyond
    two.  Rule 3: it and three of the four before it beyond one.  Rule 4: it and all
    seven before it off the centre.  Each on one side; limits are strict.
    """
    broken = F.array_compact(F.array(*[F.when(breaks(rule), F.lit(rule)) for rule in RULES]))
    return (charted(control_points(joined)).withColumn("rules", broken)
            .select(*CHART, *IN_TIME, F.explode("rules").alias("rule"), "avg_value", "center", "sigma"))


# Reference SQL (DuckDB dialect), used by the tests.

CONTROL_POINTS_CTE = f"""
{READINGS_IN_STEPS_CTE},
points AS (
    SELECT dt, wafer_id, step_id, equipment_id, sensor_name, avg(sensor_value) AS avg_value,
           min(step_start) AS step_start
    FROM readings_in_steps WHERE sensor_name IS NOT NULL GROUP BY 1, 2, 3, 4, 5
    HAVING avg(sensor_value) IS NOT NULL
),
charts AS (
    SELECT step_id, equipment_id, sensor_name, avg(avg_value) AS center,
           stddev_samp(avg_value) AS sigma
    FROM points GROUP BY 1, 2, 3 HAVING max(avg_value) > min(avg_value)
),
places AS (
    SELECT p.*, c.center, c.sigma, (p.avg_value - c.center) / c.sigma AS z,
           row_number() OVER (PARTITION BY p.step_id, p.equipment_id, p.sensor_name
                              ORDER BY p.step_start, p.dt, p.wafer_id) AS place
    FROM points p JOIN charts c ON p.step_id IS NOT DISTINCT FROM c.step_id
     AND p.equipment_id = c.equipment_id AND p.sensor_name = c.sensor_name
)"""

SPC_VIOLATIONS_SQL = f"""
WITH {CONTROL_POINTS_CTE},
side AS (SELECT * FROM (VALUES (1), (-1)) s(side)),
rules AS (SELECT * FROM (VALUES (1, 3, 0, 0), (2, 2, 1, 2), (3, 1, 3, 4), (4, 0, 7, 7))
          r(rule, k, least, before)),
hits AS (
    SELECT p.step_id, p.equipment_id, p.sensor_name, p.place, r.rule, s.side,
           (SELECT count(*) FROM places q
            WHERE q.step_id IS NOT DISTINCT FROM p.step_id AND q.equipment_id = p.equipment_id
              AND q.sensor_name = p.sensor_name AND q.place < p.place
              AND q.place >= p.place - r.before AND q.z * s.side > r.k) >= r.least AS enough
    FROM places p, rules r, side s WHERE p.z * s.side > r.k
)
SELECT p.step_id, p.equipment_id, p.sensor_name, p.step_start, p.dt, p.wafer_id, h.rule,
       p.avg_value, p.center, p.sigma
FROM places p JOIN hits h ON p.step_id IS NOT DISTINCT FROM h.step_id
 AND p.equipment_id = h.equipment_id AND p.sensor_name = h.sensor_name AND p.place = h.place
WHERE h.enough
"""

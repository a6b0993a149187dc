"""Which wafer runs to hold after a tool drifted out of control.

An excursion is an unbroken series of chart points beyond the control limits.  The
tool was last known to be good at the point before the series and is known to be good
again at the point after it, so every run that it processed in between is at risk,
measured or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.operators.common import bounded_broadcast, null_safe_join
from waferline.operators.control_charts import (CHART, CONTROL_POINTS_CTE, IN_TIME, breaks, charted,
                                                control_points)
from waferline.operators.yields import FINAL_YIELD_CTE
from waferline.schemas import MAIN_SENSORS
from waferline.session import stored

RUN = ["dt", "wafer_id"]


def points_out_of_control(points: DataFrame) -> DataFrame:
    """Points of charts beyond three deviations, with their excursion: its first
    ``excursion_start``, and the times between which the tool was in doubt (``opens``,
    ``closes``; null without a good point on that side)."""
    in_time = Window.partitionBy(*CHART).orderBy(*IN_TIME)
    bad = (points.withColumns({"bad": breaks(1), "place": F.row_number().over(in_time),
                               "before": F.lag("step_start").over(in_time),
                               "after": F.lead("step_start").over(in_time)})
           .where("bad").withColumn("series", F.col("place") - F.row_number().over(in_time)))
    series = Window.partitionBy(*CHART, "series")
    return bad.select(*CHART, *RUN, F.min("step_start").over(series).alias("excursion_start"),
                      F.min_by("before", "place").over(series).alias("opens"),
                      F.max_by("after", "place").over(series).alias("closes"))


def steps_in_doubt(steps: DataFrame, windows: DataFrame) -> DataFrame:
    """Runs with a step that started, on a chart's tool, while the tool was in doubt.

    Windows of a chart follow each other, so a start can only lie in the first one that
    closes at or after it.  Steps and windows are ordered together, latest first, and
    each step takes the window last seen: no step is paired with all windows.
    """
    charts = bounded_broadcast(windows.select(*CHART).distinct())
    started = null_safe_join(steps.where("start_time IS NOT NULL")
                             .select(*RUN, "step_id", "equipment_id", F.col("start_time").alias("at")),
                             charts, ["step_id", "equipment_id"])
    ends = windows.select(*CHART, F.col("closes").alias("at"), "excursion_start", "opens",
                          F.struct("excursion_start", "opens").alias("window"))
    latest_first = Window.partitionBy(*CHART).orderBy(
        F.desc_nulls_first("at"), F.desc("window_end"), F.desc("excursion_start"), F.desc_nulls_last("opens"))
    return (started.withColumn("window_end", F.lit(False))
            .unionByName(ends.withColumn("window_end", F.lit(True)), allowMissingColumns=True)
            .withColumn("next", F.last("window", ignorenulls=True).over(
                latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where("NOT window_end AND next IS NOT NULL AND (next.opens IS NULL OR next.opens <= at)")
            .groupBy(*CHART, *RUN).agg(F.min("next.excursion_start").alias("excursion_start")))


def excursion_containment(joined: DataFrame, steps: DataFrame, wafer_logs: DataFrame,
                          fact_yield: DataFrame) -> DataFrame:
    """One row per chart and wafer run at risk, with its lot and final yield.

    ``joined`` are readings in steps; the charts are those of the main sensors.
    ``measured`` runs are out of control themselves; the others have no point in the
    chart.  Runs with a good point are not at risk.
    """
    points = stored(charted(control_points(joined.where(F.col("sensor_name").isin(list(MAIN_SENSORS))))),
                    "control-points")
    bad = stored(points_out_of_control(points), "out-of-control")
    windows = bad.select(*CHART, "excursion_start", "opens", "closes").distinct()
    unmeasured = null_safe_join(steps_in_doubt(steps, windows), points.select(*CHART, *RUN),
                                [*CHART, *RUN], "left_anti")
    at_risk = (bad.select(*CHART, *RUN, F.lit(True).alias("measured"), "excursion_start")
               .unionByName(unmeasured.withColumn("measured", F.lit(False))))
    lots = wafer_logs.groupBy(*RUN).agg(F.min("batch_id").alias("batch_id"))
    held = null_safe_join(at_risk, lots, RUN, "left")
    return (null_safe_join(held, fact_yield.select(*RUN, "final_yield_percentage"), RUN, "left")
            .select(*CHART, *RUN, "batch_id", "measured", "excursion_start", "final_yield_percentage"))


# Reference SQL (DuckDB dialect), used by the tests.

EXCURSION_CONTAINMENT_SQL = f"""
WITH {CONTROL_POINTS_CTE}, {FINAL_YIELD_CTE},
p AS (
    SELECT *, lag(step_start) OVER w AS before, lead(step_start) OVER w AS after FROM places
    WHERE sensor_name IN ('Pressure_Torr', 'RF_Power_W', 'Gas_Flow_sccm')
    WINDOW w AS (PARTITION BY step_id, equipment_id, sensor_name ORDER BY place)
),
bad AS (
    SELECT *, place - row_number() OVER (PARTITION BY step_id, equipment_id, sensor_name
                                         ORDER BY place) AS series
    FROM p WHERE abs(z) > 3
),
e AS (
    SELECT step_id, equipment_id, sensor_name, series, min(step_start) AS excursion_start,
           min(place) AS first_place, max(place) AS last_place
    FROM bad GROUP BY 1, 2, 3, 4
),
windows AS (
    SELECT e.*, f.before AS opens, l.after AS closes FROM e
    JOIN p f ON f.step_id IS NOT DISTINCT FROM e.step_id AND f.equipment_id = e.equipment_id
     AND f.sensor_name = e.sensor_name AND f.place = e.first_place
    JOIN p l ON l.step_id IS NOT DISTINCT FROM e.step_id AND l.equipment_id = e.equipment_id
     AND l.sensor_name = e.sensor_name AND l.place = e.last_place
),
at_risk AS (
    SELECT b.step_id, b.equipment_id, b.sensor_name, b.dt, b.wafer_id, true AS measured, e.excursion_start
    FROM bad b JOIN e ON e.step_id IS NOT DISTINCT FROM b.step_id AND e.equipment_id = b.equipment_id
     AND e.sensor_name = b.sensor_name AND e.series = b.series
    UNION ALL
    SELECT w.step_id, w.equipment_id, w.sensor_name, s.dt, s.wafer_id, false, min(w.excursion_start)
    FROM wafer_steps s JOIN windows w ON s.step_id IS NOT DISTINCT FROM w.step_id
     AND s.equipment_id = w.equipment_id AND (w.opens IS NULL OR s.start_time >= w.opens)
     AND (w.closes IS NULL OR s.start_time <= w.closes)
    WHERE s.start_time IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM points q WHERE q.step_id IS NOT DISTINCT FROM w.step_id
           AND q.equipment_id = w.equipment_id AND q.sensor_name = w.sensor_name
           AND q.dt = s.dt AND q.wafer_id = s.wafer_id)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT r.step_id, r.equipment_id, r.sensor_name, r.dt, r.wafer_id,
       (SELECT min(batch_id) FROM wafer_logs l WHERE l.dt = r.dt AND l.wafer_id = r.wafer_id) AS batch_id,
       r.measured, r.excursion_start, y.final_yield_percentage
FROM at_risk r LEFT JOIN fact_wafer_yield y ON y.dt = r.dt AND y.wafer_id = r.wafer_id
"""

"""Where yield is lost: by waiting time before a step, and by how the sensors of
failed wafers differ from those of good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions import is_failed, micros_between
from waferline.operators.common import null_safe_join
from waferline.operators.sensors import PROCESS_MEASUREMENTS_SQL
from waferline.operators.steps import WAFER_STEPS_SQL
from waferline.operators.yields import FINAL_YIELD_SQL
from waferline.schemas import MAIN_SENSORS

MEASURES = [f"{s}_{m}" for s in MAIN_SENSORS for m in ("avg", "max", "stddev")] + ["duration_sec"]
WAIT_MINUTES = 5


def queue_time_yield(steps: DataFrame, fact_yield: DataFrame) -> DataFrame:
    """Final yield and failure rate by step and by how long wafers waited for it.

    A step's wait runs from the latest end of the run's other steps that is not
    after its start; steps without one are left out, and so are runs with a
    missing time.  Waits are grouped by five minutes, rounded down.

    Starts and ends of a run are put in one order and read once, ends first where times
    are equal, so that a monitor wafer's thousands of steps are never paired up.
    """
    run = ["dt", "wafer_id"]
    broken = F.max(F.expr("start_time IS NULL OR end_time IS NULL")).over(Window.partitionBy(*run))
    events = (steps.withColumn("broken", broken).where("NOT broken")
              .select(*run, "step_id", "start_time", "end_time",
                      F.explode(F.array(F.lit(False), F.lit(True))).alias("starts"))
              .withColumn("at", F.when(F.col("starts"), F.col("start_time")).otherwise(F.col("end_time"))))
    in_time = Window.partitionBy(*run).orderBy("at", "starts")
    end = F.when(~F.col("starts"), F.struct(F.col("end_time").alias("at"), "before"))
    # A step without length ends at its own start: it waited for the end before that.
    ready = F.when(F.col("last.at") == F.col("end_time"), F.col("last.before")).otherwise(F.col("last.at"))
    waits = (events
             .withColumn("before", F.max(F.when(~F.col("starts"), F.col("end_time")))
                         .over(in_time.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("last", F.last(end, ignorenulls=True)
                         .over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .where("starts").withColumn("ready", ready).where("ready IS NOT NULL")
             .select(*run, "step_id", (F.floor(micros_between("ready", "start_time")
                                               / (WAIT_MINUTES * 60_000_000)) * WAIT_MINUTES)
                     .alias("wait_from_min")))
    failed = F.coalesce(is_failed("failure_reason_code"), F.lit(False))
    return (waits.join(fact_yield, ["dt", "wafer_id"]).groupBy("step_id", "wait_from_min")
            .agg(F.count("*").alias("n_visits"), F.avg("final_yield_percentage").alias("avg_yield"),
                 F.avg(failed.cast("double")).alias("fail_rate")))


def failure_signatures(measurements: DataFrame, fact_yield: DataFrame) -> DataFrame:
    """How each step's statistics differ between failed wafers and good ones.

    Per failure reason, step and measure: both means, and their difference in
    standard deviations of the good wafers (``effect``).  The measures are
    aggregated side by side and turned into rows afterwards.
    """
    rows = (measurements.select("dt", "wafer_id", "step_id", *MEASURES)
            .join(fact_yield.where("failure_reason_code IS NOT NULL")
                  .select("dt", "wafer_id", "failure_reason_code"), ["dt", "wafer_id"]))
    # Equal values have no deviation, whatever rounding leaves of it.
    stats = [F.struct(F.lit(m).alias("measure"), F.count(m).alias("n"), F.avg(m).alias("mean"),
                      F.when(F.min(m) < F.max(m), F.stddev_samp(m)).alias("deviation"))
             for m in MEASURES]
    long = (rows.groupBy("failure_reason_code", "step_id").agg(F.array(*stats).alias("stats"))
            .select("failure_reason_code", "step_id", F.inline("stats")).where("n > 0"))
    good = (long.where("failure_reason_code = 'None'")
            .select("step_id", "measure", F.col("n").alias("n_good"),
                    F.col("mean").alias("mean_good"), F.col("deviation").alias("spread")))
    failed = (long.where("failure_reason_code <> 'None'")
              .select("failure_reason_code", "step_id", "measure", F.col("n").alias("n_failed"),
                      F.col("mean").alias("mean_failed")))
    return null_safe_join(failed, good, ["step_id", "measure"], "left").select(
        "failure_reason_code", "step_id", "measure", "n_failed",
        F.coalesce("n_good", F.lit(0)).alias("n_good"), "mean_failed", "mean_good",
        ((F.col("mean_failed") - F.col("mean_good")) / F.col("spread")).alias("effect"))


# Reference SQL (DuckDB dialect), used by the tests.

QUEUE_TIME_YIELD_SQL = f"""
WITH visits AS (SELECT *, row_number() OVER () AS visit FROM ({WAFER_STEPS_SQL})),
broken AS (SELECT DISTINCT dt, wafer_id FROM visits WHERE start_time IS NULL OR end_time IS NULL),
waits AS (
    SELECT a.visit, a.dt, a.wafer_id, a.step_id, a.start_time, max(b.end_time) AS ready
    FROM visits a JOIN visits b ON a.dt = b.dt AND a.wafer_id = b.wafer_id
         AND a.visit <> b.visit AND b.end_time <= a.start_time
    WHERE (a.dt, a.wafer_id) NOT IN (SELECT (dt, wafer_id) FROM broken)
    GROUP BY ALL)
SELECT step_id, (epoch_us(start_time) - epoch_us(ready)) // 300000000 * 5 AS wait_from_min,
       count(*) AS n_visits, avg(final_yield_percentage) AS avg_yield,
       avg(CASE WHEN failure_reason_code <> 'None' THEN 1.0 ELSE 0.0 END) AS fail_rate
FROM waits JOIN ({FINAL_YIELD_SQL}) y USING (dt, wafer_id)
GROUP BY 1, 2
"""

_LONG_MEASURES = " UNION ALL ".join(
    f"SELECT failure_reason_code, step_id, '{m}' AS measure, {m}::DOUBLE AS v FROM rows_"
    for m in MEASURES)

FAILURE_SIGNATURES_SQL = f"""
WITH rows_ AS (
    SELECT m.*, y.failure_reason_code
    FROM ({PROCESS_MEASUREMENTS_SQL}) m JOIN ({FINAL_YIELD_SQL}) y USING (dt, wafer_id)
    WHERE y.failure_reason_code IS NOT NULL),
long_ AS (SELECT * FROM ({_LONG_MEASURES}) WHERE v IS NOT NULL),
good AS (
    SELECT step_id, measure, count(*) AS n, avg(v) AS mean,
           CASE WHEN min(v) < max(v) THEN stddev_samp(v) END AS deviation
    FROM long_ WHERE failure_reason_code = 'None' GROUP BY ALL)
SELECT f.failure_reason_code, f.step_id, f.measure, count(*) AS n_failed,
       coalesce(any_value(g.n), 0) AS n_good, avg(f.v) AS mean_failed,
       any_value(g.mean) AS mean_good,
       (avg(f.v) - any_value(g.mean)) / any_value(g.deviation) AS effect
FROM long_ f LEFT JOIN good g
     ON f.step_id IS NOT DISTINCT FROM g.step_id AND f.measure = g.measure
WHERE f.failure_reason_code <> 'None'
GROUP BY f.failure_reason_code, f.step_id, f.measure
"""

"""Assign sensor readings to the process steps during which they were taken.

A reading belongs to a step when run date, wafer and tool are equal and
``start_time <= timestamp <= end_time``.  Spark plans that as an equi-join
on the keys with the time range as a residual condition.  To keep one busy
wafer/tool pair (a monitor wafer, a fast-sampling tool) from landing in a
single task, the equality keys also carry a time bucket: each step is repeated
once per bucket it touches, and a reading meets exactly the copies for its own
bucket.  Every (reading, step) pair is therefore produced exactly once, and
adaptive execution can still split a skewed partition further.

Buckets are hours, which a step of some minutes touches once or twice.  A step
that was left open for months or years takes wider buckets, so that it never
touches more than a few dozen.  Readings carry one key for each width in use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions import hour_key
from waferline.operators.steps import WAFER_STEPS_CTE
from waferline.schemas import READING_COLUMNS

# A step takes the narrowest buckets of which it spans no more than this many.
MOST_BUCKETS = 32
BUCKET_HOURS = [MOST_BUCKETS ** power for power in range(6)]
# Numbers that wafer runs are hashed to.  They are kept as bits, 64 in a row.
RUN_NUMBERS = 2 ** 24


def usable_steps(steps: DataFrame) -> DataFrame:
    """Steps that can contain a reading: no key or time is NULL, and none ends
    before it starts."""
    return steps.where(F.col("wafer_id").isNotNull() & F.col("equipment_id").isNotNull()
                       & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                       & (F.col("start_time") <= F.col("end_time")))


def bucket_hours() -> Column:
    """Width of a step's buckets."""
    hours = hour_key("end_time") - hour_key("start_time")
    return F.coalesce(*[F.when(hours < width * MOST_BUCKETS, F.lit(width)) for width in BUCKET_HOURS])


def widths_in_use(steps: DataFrame) -> list[int]:
    """Bucket widths that the steps take: one hour, unless some last for days.  Runs a
    small job over the steps."""
    widths = usable_steps(steps).agg(F.collect_set(bucket_hours())).first()[0]
    return sorted(widths) or BUCKET_HOURS[:1]


def step_buckets(steps: DataFrame, columns: list[str]) -> DataFrame:
    """Usable steps, one row per time bucket they touch.  Output columns are
    prefixed ``s_`` to keep them apart from the readings' in a join."""
    touched = F.sequence(F.floor(hour_key("start_time") / F.col("s_width")),
                         F.floor(hour_key("end_time") / F.col("s_width")))
    return (usable_steps(steps).withColumn("s_width", bucket_hours())
            .select(*[F.col(c).alias(f"s_{c}") for c in columns], "s_width",
                    F.explode(touched).alias("s_bucket")))


def reading_buckets(readings: DataFrame, widths: list[int]) -> DataFrame:
    """Readings to be joined by ``_contains``: one row per width, which ``r_width``
    names if there are several."""
    if len(widths) == 1:
        return readings
    return readings.withColumn("r_width", F.explode(F.array(*map(F.lit, widths))))


def _contains(widths: list[int], match_dt: bool = True):
    # The bucket is computed in the condition, so that readings are shuffled without it.
    width = F.lit(widths[0]) if len(widths) == 1 else F.col("r_width")
    cond = ((F.col("wafer_id") == F.col("s_wafer_id"))
            & (F.col("equipment_id") == F.col("s_equipment_id"))
            & (F.col("s_width") == width)
            & (F.floor(hour_key("timestamp") / width) == F.col("s_bucket"))
            & (F.col("timestamp") >= F.col("s_start_time"))
            & (F.col("timestamp") <= F.col("s_end_time")))
    if match_dt:
        cond = (F.col("dt") == F.col("s_dt")) & cond
    return cond


def readings_outside_steps(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Readings that no step of their run date, wafer and tool contains."""
    s = step_buckets(steps, ["dt", "wafer_id", "equipment_id", "start_time", "end_time"])
    return reduce(lambda left, width: left.join(s, _contains([width]), "left_anti"),
                  widths_in_use(steps), readings)


def interval_join_readings(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Each reading paired with every step whose run date, wafer, tool and
    closed time interval contain it.

    Unmatched readings are dropped, a reading inside two steps gives two
    rows and repeated readings give repeated rows.  Ids compare exactly.
    """
    s = step_buckets(steps, ["dt", "wafer_id", "equipment_id", "step_id", "step_name",
                             "start_time", "end_time"])
    widths = widths_in_use(steps)
    return (reading_buckets(readings.select(*READING_COLUMNS), widths).join(s, _contains(widths))
            .select(*READING_COLUMNS, F.col("s_step_id").alias("step_id"),
                    F.col("s_step_name").alias("step_name"),
                    F.col("s_start_time").alias("step_start"),
                    F.col("s_end_time").alias("step_end")))


def readings_of_logged_runs(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Readings less most of those whose run (date and wafer) has none of ``steps``.

    For use before a join with few of a date's steps: what is dropped here need not be
    shuffled.  Runs are compared by a hash, so some readings of other runs stay, but
    none is lost that a step contains.  However many runs there are, what is broadcast
    has no more than ``RUN_NUMBERS / 64`` rows.
    """
    number = F.pmod(F.xxhash64("dt", "wafer_id"), F.lit(RUN_NUMBERS))
    row, bit = F.floor(number / 64), (number % 64).cast("int")
    runs = (steps.select(row.alias("row"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("run"))
            .groupBy("row").agg(F.bit_or("run").alias("runs")))
    return readings.join(F.broadcast(runs), (row == F.col("row")) & (F.getbit("runs", bit) == 1), "left_semi")


def shared_regions(steps: DataFrame) -> DataFrame:
    """Time regions of each (dt, wafer, tool) covered by two or more steps.

    Steps of a group are ordered by start; a step overlaps the steps before
    it exactly on ``[start, min(end, latest end before it)]``.  Any instant
    inside two steps lies in such a region of the later-starting one, so
    the regions cover every shared instant, and they come from one running
    window per (dt, wafer, tool) without pairing steps up.
    """
    w = (Window.partitionBy("dt", "wafer_id", "equipment_id").orderBy("start_time", "end_time")
         .rowsBetween(Window.unboundedPreceding, -1))
    return (usable_steps(steps).withColumn("covered_to", F.max("end_time").over(w))
            .where(F.col("start_time") <= F.col("covered_to"))
            .select("dt", "wafer_id", "equipment_id", "start_time",
                    F.least("end_time", "covered_to").alias("end_time")))


def boundary_double_counts(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Distinct readings that fall in two or more distinct steps
    (step_id, start, end) — in practice readings sitting on the boundary
    of touching steps on one tool.

    Readings are first cut down to those inside a region shared by two
    steps (a semi-join against a small table); only those few are then
    matched to steps and counted, so the bulk of the readings is scanned
    once and never grouped.
    """
    shared = shared_regions(steps)
    regions = step_buckets(shared, ["dt", "wafer_id", "equipment_id", "start_time", "end_time"])
    widths = widths_in_use(shared)
    candidates = (reading_buckets(readings.select(*READING_COLUMNS), widths)
                  .join(regions, _contains(widths), "left_semi").drop("r_width"))
    joined = interval_join_readings(candidates, steps)
    step = F.struct("step_id", "step_start", "step_end")
    return (joined.groupBy(*READING_COLUMNS)
            .agg(F.count_distinct(step).alias("n_steps"))
            .where(F.col("n_steps") >= 2))


def unmatched_readings(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Readings that fall in no step, counted per run date, tool and cause.

    Causes, first that applies: ``null_field`` (timestamp, tool or wafer
    NULL), ``no_log`` (the wafer has no step on any date), ``other_date``
    (its steps are all filed under other dates), ``other_tool`` (no step of
    that run on that tool) and ``outside_interval``.  Unmatched readings are
    counted per (dt, tool, wafer) before the cause lookups, so those joins
    see a few rows per run instead of every reading.
    """
    unmatched = (readings_outside_steps(readings.select(*READING_COLUMNS), steps)
                 .groupBy("dt", "equipment_id", "wafer_id",
                          (F.col("timestamp").isNull() | F.col("equipment_id").isNull()
                           | F.col("wafer_id").isNull()).alias("null_field"))
                 .agg(F.count(F.lit(1)).alias("n")))
    wafers = steps.select("wafer_id").distinct().withColumn("has_log", F.lit(True))
    runs = steps.select("dt", "wafer_id").distinct().withColumn("has_run", F.lit(True))
    run_tools = (steps.select("dt", "wafer_id", "equipment_id").distinct()
                 .withColumn("has_tool", F.lit(True)))
    u = (unmatched.join(wafers, "wafer_id", "left")
         .join(runs, ["dt", "wafer_id"], "left")
         .join(run_tools, ["dt", "wafer_id", "equipment_id"], "left"))
    cause = (F.when(F.col("null_field"), "null_field")
             .when(F.col("has_log").isNull(), "no_log")
             .when(F.col("has_run").isNull(), "other_date")
             .when(F.col("has_tool").isNull(), "other_tool")
             .otherwise("outside_interval"))
    return (u.groupBy("dt", "equipment_id", cause.alias("cause"))
            .agg(F.sum("n").alias("n_readings")))


STEP_KEY = ["dt", "wafer_id", "equipment_id", "start_time", "end_time", "step_id", "step_name",
            "duration_sec"]


def readings_of_earlier_steps(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Readings taken during a step that is filed under an earlier run date.

    One row per distinct (dt, wafer, tool, timestamp): the latest such date
    (``log_dt``) and the readings, repeats counted.  Only the (few) pairs of a
    reading and an earlier step are aggregated.  Readings of one key match the same
    steps, so they number pairs divided by distinct steps.
    """
    s = step_buckets(steps, STEP_KEY)
    widths = widths_in_use(steps)
    r = reading_buckets(readings.select("dt", "wafer_id", "equipment_id", "timestamp"), widths)
    pairs = r.join(s, _contains(widths, match_dt=False) & (F.col("s_dt") < F.col("dt")))
    step = F.struct(*[f"s_{c}" for c in STEP_KEY])
    return (pairs.groupBy("dt", "wafer_id", "equipment_id", "timestamp")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct(step).alias("steps"),
                 F.max("s_dt").alias("log_dt"))
            .withColumn("n_readings", (F.col("pairs") / F.col("steps")).cast("bigint"))
            .drop("pairs", "steps"))


def late_readings(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Readings filed under a later run date than the step that contains
    them, so the dated join misses them.  ``log_dt`` is the latest date of a
    matching step."""
    return (readings_of_earlier_steps(readings, steps).groupBy("dt", "log_dt", "equipment_id")
            .agg(F.sum("n_readings").alias("n_readings"))
            .withColumn("days_late", F.datediff("dt", "log_dt").cast("int")))


# Reference SQL (DuckDB dialect), used by the tests.

READINGS_IN_STEPS_CTE = f"""
{WAFER_STEPS_CTE},
readings_in_steps AS (
    SELECT r.dt, r.timestamp, r.equipment_id, r.wafer_id, r.sensor_name, r.sensor_value,
           s.step_id, s.step_name, s.start_time AS step_start, s.end_time AS step_end
    FROM sensor_readings r JOIN wafer_steps s
      ON r.dt = s.dt AND r.wafer_id = s.wafer_id AND r.equipment_id = s.equipment_id
     AND r.timestamp BETWEEN s.start_time AND s.end_time
)"""

READINGS_IN_STEPS_SQL = f"WITH {READINGS_IN_STEPS_CTE} SELECT * FROM readings_in_steps"

BOUNDARY_DOUBLE_COUNTS_SQL = f"""
WITH {READINGS_IN_STEPS_CTE}
SELECT dt, timestamp, equipment_id, wafer_id, sensor_name, sensor_value,
       count(DISTINCT (step_id, step_start, step_end)) AS n_steps
FROM readings_in_steps
GROUP BY dt, timestamp, equipment_id, wafer_id, sensor_name, sensor_value
HAVING count(DISTINCT (step_id, step_start, step_end)) >= 2
"""

UNMATCHED_READINGS_SQL = f"""
WITH {WAFER_STEPS_CTE},
u AS (
    SELECT r.* FROM sensor_readings r
    WHERE NOT EXISTS (
        SELECT 1 FROM wafer_steps s
        WHERE r.dt = s.dt AND r.wafer_id = s.wafer_id AND r.equipment_id = s.equipment_id
          AND r.timestamp BETWEEN s.start_time AND s.end_time)
)
SELECT dt, equipment_id,
       CASE WHEN timestamp IS NULL OR equipment_id IS NULL OR wafer_id IS NULL THEN 'null_field'
            WHEN NOT EXISTS (SELECT 1 FROM wafer_steps s WHERE s.wafer_id = u.wafer_id)
                THEN 'no_log'
            WHEN NOT EXISTS (SELECT 1 FROM wafer_steps s
                             WHERE s.wafer_id = u.wafer_id AND s.dt = u.dt) THEN 'other_date'
            WHEN NOT EXISTS (SELECT 1 FROM wafer_steps s
                             WHERE s.wafer_id = u.wafer_id AND s.dt = u.dt
                               AND s.equipment_id = u.equipment_id) THEN 'other_tool'
            ELSE 'outside_interval' END AS cause,
       count(*) AS n_readings
FROM u GROUP BY 1, 2, 3
"""

LATE_READINGS_SQL = f"""
WITH {WAFER_STEPS_CTE},
late AS (
    SELECT r.dt, r.equipment_id,
           (SELECT max(s.dt) FROM wafer_steps s
            WHERE s.wafer_id = r.wafer_id AND s.equipment_id = r.equipment_id
              AND r.timestamp BETWEEN s.start_time AND s.end_time AND s.dt < r.dt) AS log_dt
    FROM sensor_readings r
)
SELECT dt, log_dt, equipment_id, count(*) AS n_readings, (dt - log_dt)::INTEGER AS days_late
FROM late WHERE log_dt IS NOT NULL GROUP BY 1, 2, 3
"""

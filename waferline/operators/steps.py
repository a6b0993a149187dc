"""Process steps: flatten and re-nest wafer logs, and step-level reports.

A wafer log is one record per wafer run holding its process steps as an
array.  ``wafer_steps`` is the flat view every other step operator uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions import micros_between, seconds_between
from waferline.operators.common import bounded_broadcast, null_safe_join
from waferline.schemas import STEP_COLUMNS, STEP_STRUCT

STEP_FIELDS = [f.name for f in STEP_STRUCT.fields]



def wafer_steps(wafer_logs: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct process step of a wafer run.

    Each ``process_flow`` element becomes a row with its record's ``dt`` and
    ``wafer_id``; NULL or empty flows give none.  Log records delivered more
    than once repeat their steps, so equal rows (NULLs equal) are kept once;
    the partial aggregation collapses the copies before the shuffle.
    ``dedupe=False`` keeps every copy, as a plain explode would.
    """
    flat = (wafer_logs
            .select("dt", "wafer_id", F.explode("process_flow").alias("s"))
            .select("dt", "wafer_id", *[F.col(f"s.{f}").alias(f) for f in STEP_FIELDS]))
    return flat.dropDuplicates(STEP_COLUMNS) if dedupe else flat


def nest_wafer_logs(steps: DataFrame, wafer_logs: DataFrame) -> DataFrame:
    """Fold flat steps back into one nested log per (dt, wafer_id).

    Steps are ordered by start_time, then step_id, equipment_id, end_time
    and duration_sec, NULLs last; the run's start and end are the smallest
    step start and largest step end.  ``batch_id`` is the smallest non-NULL
    batch among the run's log records.
    """
    sort_key = []
    for name in ("start_time", "step_id", "equipment_id", "end_time", "duration_sec"):
        sort_key += [F.col(name).isNull().alias(f"{name}_null"), F.col(name).alias(f"{name}_key")]
    entry = F.struct(*sort_key, F.struct(*STEP_FIELDS).alias("step"))
    nested = (steps.groupBy("dt", "wafer_id")
              .agg(F.min("start_time").alias("start_time"),
                   F.max("end_time").alias("end_time"),
                   F.array_sort(F.collect_list(entry)).alias("entries"))
              .withColumn("process_flow", F.transform("entries", lambda e: e["step"])))
    batches = wafer_logs.groupBy("dt", "wafer_id").agg(F.min("batch_id").alias("batch_id"))
    return (nested.join(batches, ["dt", "wafer_id"], "left")
            .select("dt", "wafer_id", "batch_id", "start_time", "end_time", "process_flow"))


def rework_visits(steps: DataFrame) -> DataFrame:
    """Runs that visited one step more than once, and how the visits relate.

    ``touching`` marks a visit ending exactly when another visit of the same
    step starts on the same tool.  That test is an equi-join on
    (run, step, tool, end = start), so it never pairs up whole groups.
    """
    keys = ["dt", "wafer_id", "step_id"]
    groups = (steps.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("visits"),
                   F.count_distinct("equipment_id").alias("n_tools"),
                   F.count(F.when(F.col("equipment_id").isNull(), 1)).alias("n_null_tools"))
              .where(F.col("visits") >= 2))
    a = steps.alias("a")
    b = steps.alias("b")
    same_row = None
    for c in STEP_COLUMNS:
        eq = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        same_row = eq if same_row is None else same_row & eq
    touching = (a.join(b, (F.col("a.dt") == F.col("b.dt"))
                       & (F.col("a.wafer_id") == F.col("b.wafer_id"))
                       & F.col("a.step_id").eqNullSafe(F.col("b.step_id"))
                       & (F.col("a.equipment_id") == F.col("b.equipment_id"))
                       & (F.col("a.end_time") == F.col("b.start_time"))
                       & ~same_row)
                .select(F.col("a.dt").alias("dt"), F.col("a.wafer_id").alias("wafer_id"),
                        F.col("a.step_id").alias("step_id"))
                .distinct()
                .withColumn("touching", F.lit(True)))
    return (null_safe_join(groups, touching, keys, "left")
            .select(*keys, "visits", "n_tools",
                    ((F.col("n_tools") == 1) & (F.col("n_null_tools") == 0)).alias("same_tool"),
                    F.coalesce("touching", F.lit(False)).alias("touching")))


def duplicate_log_records(wafer_logs: DataFrame) -> DataFrame:
    """Log records delivered two or more times, with their number of copies.

    Copies are equal in every column, nested steps compared element by
    element in order, NULLs equal.
    """
    cols = wafer_logs.columns
    return (wafer_logs.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("dt", "wafer_id", "batch_id", "copies"))


def wafer_id_reuse(wafer_logs: DataFrame) -> DataFrame:
    """Wafer ids filed under two or more run dates."""
    return (wafer_logs.groupBy("wafer_id")
            .agg(F.count_distinct("dt").alias("n_dates"),
                 F.array_sort(F.collect_set("dt")).alias("dates"),
                 F.count_distinct("batch_id").alias("n_batches"))
            .where(F.col("n_dates") >= 2))


def wafer_cycle_time(steps: DataFrame) -> DataFrame:
    """Per run: cycle time from first start to last end, processing time
    (sum of step durations) and the waiting time between them."""
    per_run = (steps.groupBy("dt", "wafer_id")
               .agg(F.count(F.lit(1)).alias("n_steps"),
                    F.min("start_time").alias("first_start"),
                    F.max("end_time").alias("last_end"),
                    F.sum("duration_sec").alias("process_sec")))
    cycle = seconds_between("first_start", "last_end")
    return per_run.select("dt", "wafer_id", "n_steps", cycle.alias("cycle_sec"),
                          F.col("process_sec").cast("bigint").alias("process_sec"),
                          (cycle - F.col("process_sec")).alias("wait_sec"))


def tool_utilization(steps: DataFrame) -> DataFrame:
    """Per tool and run date: busy time as the length of the union of the
    tools' step intervals (overlaps and touches counted once).

    Steps are ordered by start within (dt, tool), and each adds the time it
    runs beyond the latest end before it, so one running window is enough
    however long a step claims to last.
    """
    s = steps.where(F.col("equipment_id").isNotNull() & F.col("start_time").isNotNull()
                    & F.col("end_time").isNotNull() & (F.col("start_time") <= F.col("end_time")))
    w = (Window.partitionBy("dt", "equipment_id").orderBy("start_time", "end_time")
         .rowsBetween(Window.unboundedPreceding, -1))
    new_from = F.greatest("start_time", F.max("end_time").over(w))
    busy = (s.withColumn("new_from", new_from)
            .withColumn("gain_us", F.when(F.col("end_time") > F.col("new_from"),
                                          micros_between("new_from", "end_time")).otherwise(0)))
    return (busy.groupBy("dt", "equipment_id")
            .agg(F.count(F.lit(1)).alias("n_steps"),
                 (F.sum("gain_us").cast("double") / F.lit(1_000_000.0)).alias("busy_sec"),
                 F.min("start_time").alias("first_start"),
                 F.max("end_time").alias("last_end")))


def tool_idle_gaps(steps: DataFrame) -> DataFrame:
    """Per tool and run date: the idle gaps between its busy periods.

    Busy periods are the union of the tool's step intervals; a gap is the
    time from the end of one busy period to the start of the next.  Steps
    are ordered by start within (dt, tool) and each is compared with the
    latest end before it, so gaps come from one running window.
    """
    s = steps.where(F.col("equipment_id").isNotNull() & F.col("start_time").isNotNull()
                    & F.col("end_time").isNotNull() & (F.col("start_time") <= F.col("end_time")))
    w = (Window.partitionBy("dt", "equipment_id").orderBy("start_time", "end_time")
         .rowsBetween(Window.unboundedPreceding, -1))
    gaps = (s.withColumn("busy_until", F.max("end_time").over(w))
            .withColumn("gap_sec", F.when(F.col("start_time") > F.col("busy_until"),
                                          seconds_between("busy_until", "start_time"))))
    return (gaps.groupBy("dt", "equipment_id")
            .agg(F.count(F.lit(1)).alias("n_steps"), F.count("gap_sec").alias("n_gaps"),
                 F.coalesce(F.sum("gap_sec"), F.lit(0.0)).alias("idle_sec"),
                 F.max("gap_sec").alias("longest_gap_sec")))


def step_duration_vs_target(steps: DataFrame, dim_process_steps: DataFrame) -> DataFrame:
    """Actual step durations against each route step's planned duration."""
    dim = bounded_broadcast(dim_process_steps.select(
        "process_step_id", F.col("step_name").alias("route_step_name"), "target_duration_sec"))
    j = steps.join(dim, steps["step_id"] == dim["process_step_id"])
    d = F.col("duration_sec")
    t = F.col("target_duration_sec")
    return (j.groupBy("process_step_id", "route_step_name", "target_duration_sec")
            .agg(F.count(F.lit(1)).alias("n_steps"),
                 F.count(d).alias("n_with_duration"),
                 F.avg(d).alias("avg_duration"),
                 F.avg(F.try_divide(F.lit(100.0) * (d - t), t)).alias("avg_deviation_pct"),
                 F.count(F.when(d.cast("long") * 10 > t.cast("long") * 11, 1)).alias("n_over_10pct"))
            .select("process_step_id", F.col("route_step_name").alias("step_name"),
                    "target_duration_sec", "n_steps", "n_with_duration", "avg_duration",
                    "avg_deviation_pct", "n_over_10pct"))


# Reference SQL (DuckDB dialect, tables as views under their own names),
# used by the tests to check the operators above.

WAFER_STEPS_CTE = """
wafer_steps AS (
    SELECT DISTINCT dt, wafer_id, s.step_id, s.step_name, s.equipment_id,
           s.start_time, s.end_time, s.duration_sec
    FROM (SELECT dt, wafer_id, UNNEST(process_flow) AS s FROM wafer_logs)
)"""

WAFER_STEPS_SQL = f"WITH {WAFER_STEPS_CTE} SELECT * FROM wafer_steps"

NESTED_WAFER_LOGS_SQL = f"""
WITH {WAFER_STEPS_CTE},
batches AS (SELECT dt, wafer_id, min(batch_id) AS batch_id FROM wafer_logs GROUP BY 1, 2)
SELECT n.dt, n.wafer_id, b.batch_id, n.start_time, n.end_time, n.process_flow
FROM (
    SELECT dt, wafer_id, min(start_time) AS start_time, max(end_time) AS end_time,
           list({{'step_id': step_id, 'step_name': step_name, 'equipment_id': equipment_id,
                 'start_time': start_time, 'end_time': end_time, 'duration_sec': duration_sec}}
                ORDER BY start_time NULLS LAST, step_id NULLS LAST, equipment_id NULLS LAST,
                         end_time NULLS LAST, duration_sec NULLS LAST, step_name NULLS LAST)
               AS process_flow
    FROM wafer_steps GROUP BY 1, 2
) n LEFT JOIN batches b USING (dt, wafer_id)
"""

REWORK_VISITS_SQL = f"""
WITH {WAFER_STEPS_CTE},
g AS (
    SELECT dt, wafer_id, step_id, count(*) AS visits,
           count(DISTINCT equipment_id) AS n_tools,
           count(*) FILTER (WHERE equipment_id IS NULL) AS n_null
    FROM wafer_steps GROUP BY 1, 2, 3 HAVING count(*) >= 2
),
t AS (
    SELECT DISTINCT a.dt, a.wafer_id, a.step_id
    FROM wafer_steps a JOIN wafer_steps b
      ON a.dt = b.dt AND a.wafer_id = b.wafer_id AND a.step_id IS NOT DISTINCT FROM b.step_id
     AND a.equipment_id = b.equipment_id AND a.end_time = b.start_time
    WHERE NOT (a.step_name IS NOT DISTINCT FROM b.step_name
               AND a.start_time IS NOT DISTINCT FROM b.start_time
               AND a.end_time IS NOT DISTINCT FROM b.end_time
               AND a.duration_sec IS NOT DISTINCT FROM b.duration_sec)
)
SELECT g.dt, g.wafer_id, g.step_id, visits, n_tools,
       (n_tools = 1 AND n_null = 0) AS same_tool,
       (t.dt IS NOT NULL) AS touching
FROM g LEFT JOIN t ON g.dt = t.dt AND g.wafer_id = t.wafer_id
                  AND g.step_id IS NOT DISTINCT FROM t.step_id
"""

DUPLICATE_LOG_RECORDS_SQL = """
SELECT dt, wafer_id, batch_id, count(*) AS copies
FROM wafer_logs
GROUP BY dt, wafer_id, batch_id, start_time, end_time, process_flow
HAVING count(*) >= 2
"""

WAFER_ID_REUSE_SQL = """
SELECT wafer_id, count(DISTINCT dt) AS n_dates, list(DISTINCT dt ORDER BY dt) AS dates,
       count(DISTINCT batch_id) AS n_batches
FROM wafer_logs GROUP BY wafer_id HAVING count(DISTINCT dt) >= 2
"""

WAFER_CYCLE_TIME_SQL = f"""
WITH {WAFER_STEPS_CTE},
r AS (SELECT dt, wafer_id, count(*) AS n_steps, min(start_time) AS s, max(end_time) AS e,
             sum(duration_sec)::BIGINT AS process_sec
      FROM wafer_steps GROUP BY 1, 2)
SELECT dt, wafer_id, n_steps, (epoch_us(e) - epoch_us(s)) / 1e6 AS cycle_sec, process_sec,
       (epoch_us(e) - epoch_us(s)) / 1e6 - process_sec AS wait_sec
FROM r
"""

TOOL_UTILIZATION_SQL = f"""
WITH {WAFER_STEPS_CTE},
s AS (SELECT dt, equipment_id, start_time, end_time FROM wafer_steps
      WHERE equipment_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
        AND start_time <= end_time),
o AS (SELECT *, max(end_time) OVER (PARTITION BY dt, equipment_id ORDER BY start_time, end_time
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM s)
SELECT dt, equipment_id, count(*) AS n_steps,
       sum(CASE WHEN prev_end IS NULL THEN epoch_us(end_time) - epoch_us(start_time)
                WHEN end_time > prev_end
                THEN epoch_us(end_time) - epoch_us(greatest(start_time, prev_end))
                ELSE 0 END) / 1e6 AS busy_sec,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM o GROUP BY 1, 2
"""

STEP_DURATION_VS_TARGET_SQL = f"""
WITH {WAFER_STEPS_CTE}
SELECT p.process_step_id, p.step_name, p.target_duration_sec, count(*) AS n_steps,
       count(s.duration_sec) AS n_with_duration, avg(s.duration_sec) AS avg_duration,
       avg(100.0 * (s.duration_sec - p.target_duration_sec) / p.target_duration_sec)
           AS avg_deviation_pct,
       count(*) FILTER (WHERE s.duration_sec > 1.1 * p.target_duration_sec) AS n_over_10pct
FROM wafer_steps s JOIN dim_process_steps p ON s.step_id = p.process_step_id
GROUP BY 1, 2, 3
"""

TOOL_IDLE_GAPS_SQL = f"""
WITH {WAFER_STEPS_CTE},
s AS (SELECT dt, equipment_id, start_time, end_time FROM wafer_steps
      WHERE equipment_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
        AND start_time <= end_time),
o AS (SELECT *, max(end_time) OVER (PARTITION BY dt, equipment_id ORDER BY start_time, end_time
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM s),
g AS (SELECT *, CASE WHEN start_time > prev_end
                     THEN (epoch_us(start_time) - epoch_us(prev_end)) / 1e6 END AS gap_sec
      FROM o)
SELECT dt, equipment_id, count(*) AS n_steps, count(gap_sec) AS n_gaps,
       coalesce(sum(gap_sec), 0.0) AS idle_sec, max(gap_sec) AS longest_gap_sec
FROM g GROUP BY 1, 2
"""

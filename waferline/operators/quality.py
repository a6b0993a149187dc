"""Data-quality checks on the sensor feed and the tool ids the feeds use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.operators.common import bounded_broadcast, null_safe_join
from waferline.operators.sensors import PROCESS_MEASUREMENTS_SQL
from waferline.operators.steps import WAFER_STEPS_CTE
from waferline.schemas import DATED, MAIN_SENSORS, READING_COLUMNS
from waferline.session import reliable_checkpoint

# Names of the checks, in the order they are reported.
CHECKS = ("null_timestamp", "unknown_tool", "unknown_sensor", "null_value")


def validate_sensor_feed(readings: DataFrame, dim_equipment: DataFrame) -> DataFrame:
    """Every reading with ``valid`` and the names of the checks it failed.

    Checks: NULL timestamp, a tool the equipment dimension does not list,
    a sensor that is NULL or not one of the main three, a NULL value.
    Rows with ``valid`` false are the quarantine.
    """
    known = bounded_broadcast(dim_equipment.select("equipment_id").distinct()
                              .withColumn("_known", F.lit(True)))
    j = readings.select(*READING_COLUMNS).join(known, "equipment_id", "left")
    failed = F.array(
        F.when(F.col("timestamp").isNull(), F.lit(CHECKS[0])),
        F.when(F.col("_known").isNull(), F.lit(CHECKS[1])),
        F.when(~F.coalesce(F.col("sensor_name").isin(list(MAIN_SENSORS)), F.lit(False)),
               F.lit(CHECKS[2])),
        F.when(F.col("sensor_value").isNull(), F.lit(CHECKS[3])),
    )
    reasons = F.array_compact(failed)
    return j.select(*READING_COLUMNS, (F.size(reasons) == 0).alias("valid"),
                    reasons.alias("reasons"))


def write_validated(validated: DataFrame, path: str) -> tuple[str, str]:
    """Write the checked readings in one pass: valid rows under
    ``<path>/valid=true/`` and the quarantine, with its reasons, under
    ``<path>/valid=false/``, each partitioned by run date.  Returns the two
    folders."""
    (validated.hint("rebalance", "valid", "dt").write.mode("overwrite")
     .partitionBy("valid", "dt").parquet(path))
    return f"{path}/valid=true", f"{path}/valid=false"


def read_validated(spark, path: str) -> DataFrame:
    """Read back what ``write_validated`` stored, valid and quarantined."""
    schema = T.StructType([f for f in DATED["sensor_readings"].fields if f.name != "dt"]
                          + [T.StructField("reasons", T.ArrayType(T.StringType())),
                             T.StructField("valid", T.BooleanType()),
                             T.StructField("dt", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*READING_COLUMNS, "valid", "reasons")


def unknown_equipment(readings: DataFrame, steps: DataFrame,
                      dim_equipment: DataFrame) -> DataFrame:
    """Tool ids used by readings or steps that the dimension does not list.

    Both feeds are reduced to one row per tool id before anything is joined.
    """
    r = (readings.where(F.col("equipment_id").isNotNull()).groupBy("equipment_id")
         .agg(F.count(F.lit(1)).alias("n_readings"), F.min("dt").alias("r_first"),
              F.max("dt").alias("r_last")))
    s = (steps.where(F.col("equipment_id").isNotNull()).groupBy("equipment_id")
         .agg(F.count(F.lit(1)).alias("n_steps"), F.min("dt").alias("s_first"),
              F.max("dt").alias("s_last")))
    both = r.join(s, "equipment_id", "full")
    return (both.join(dim_equipment.select("equipment_id"), "equipment_id", "left_anti")
            .select("equipment_id",
                    F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
                    F.coalesce("n_steps", F.lit(0)).cast("bigint").alias("n_steps"),
                    F.least("r_first", "s_first").alias("first_dt"),
                    F.greatest("r_last", "s_last").alias("last_dt")))


def step_reading_coverage(fact_measurements: DataFrame, sensors=MAIN_SENSORS) -> DataFrame:
    """Per run date and tool: steps, steps with readings of each main
    sensor, and the share of steps with readings of every one of them —
    a tool whose sensor logging drops out shows up here first."""
    has = {s: F.col(f"{s}_avg").isNotNull() for s in sensors}
    every = None
    for c in has.values():
        every = c if every is None else every & c
    return (fact_measurements.groupBy("dt", "equipment_id")
            .agg(F.count(F.lit(1)).alias("n_steps"),
                 *[F.count(F.when(c, 1)).alias(f"n_with_{s}") for s, c in has.items()],
                 F.count(F.when(every, 1)).alias("n_complete"))
            .withColumn("complete_share", F.col("n_complete") / F.col("n_steps")))


def sensor_outlier_flags(readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` population standard deviations from their
    tool's and sensor's mean.

    The per-(tool, sensor) statistics are stored and counted before they are
    joined back, so the readings are not shuffled on so few keys.
    """
    r = readings.where(F.col("sensor_value").isNotNull() & F.col("sensor_name").isNotNull()) \
        .select(*READING_COLUMNS)
    stats = reliable_checkpoint(r.groupBy("equipment_id", "sensor_name")
                                .agg(F.avg("sensor_value").alias("mean"),
                                     F.stddev_pop("sensor_value").alias("deviation")))
    j = null_safe_join(r, bounded_broadcast(stats), ["equipment_id", "sensor_name"])
    dev = F.col("deviation")
    return (j.where((dev > 0) & (F.abs(F.col("sensor_value") - F.col("mean")) > F.lit(k) * dev))
            .select(*READING_COLUMNS, "mean", "deviation",
                    ((F.col("sensor_value") - F.col("mean")) / dev).alias("z")))


def sensor_daily_drift(readings: DataFrame, sensors=MAIN_SENSORS) -> DataFrame:
    """Daily mean of each main sensor per tool and its change from the
    tool's previous day with data.  The lag runs over the daily means,
    one row per day, not over readings."""
    r = readings.where(F.col("timestamp").isNotNull() & F.col("sensor_value").isNotNull()
                       & F.col("sensor_name").isin(list(sensors)))
    daily = (r.groupBy("equipment_id", "sensor_name", F.to_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_values"), F.avg("sensor_value").alias("mean_value")))
    w = Window.partitionBy("equipment_id", "sensor_name").orderBy("day")
    return (daily.withColumn("prev_day", F.lag("day").over(w))
            .withColumn("delta", F.col("mean_value") - F.lag("mean_value").over(w)))


def iterative_outlier_trim(readings: DataFrame, k: float = 3.0, max_rounds: int = 50,
                           checkpoint_values: bool = True) -> DataFrame:
    """Robust per-(tool, sensor) baseline by repeated k-sigma trimming.

    Each round computes the mean and population deviation of the values
    kept so far and drops those beyond ``k`` deviations; a group stops when
    a round drops nothing, or after ``max_rounds`` rounds.

    The kept set is never materialised per value.  A group's state holds
    the (mean, deviation) of every round so far, and a value is kept when
    it passes all of them, so each pass is one scan of the values, one
    join with the small state table and one partial aggregation.  Pass
    ``p`` measures the values kept after round ``p - 1``; round ``p - 1``
    dropped nothing exactly when that count did not change.  The state is
    checkpointed after every pass, so the lineage stays short and survives
    executor loss.  The values are checkpointed once too, unless
    ``checkpoint_values`` is false: worth it when ``readings`` is a plain
    file scan, which every pass can simply read again.
    """
    keys = ["equipment_id", "sensor_name"]
    values = (readings.where(F.col("sensor_value").isNotNull() & F.col("sensor_name").isNotNull())
              .select(*keys, F.col("sensor_value").alias("v")))
    if checkpoint_values:
        values = reliable_checkpoint(values)
    state = reliable_checkpoint(
        values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_values"))
        .select(*keys, "n_values",
                F.array().cast("array<struct<m:double,d:double>>").alias("cuts"),
                F.col("n_values").alias("n_prev"),
                F.lit(None).cast("int").alias("rounds"),
                F.lit(None).cast("double").alias("mean"),
                F.lit(None).cast("double").alias("deviation")))
    kk = F.lit(float(k))
    for p in range(1, max_rounds + 2):
        active = state.where(F.col("rounds").isNull())
        if active.limit(1).count() == 0:
            break
        kept = (null_safe_join(values, active.select(*keys, "cuts"), keys)
                .where(F.forall("cuts", lambda c: (c["d"] == 0)
                                | (F.abs(F.col("v") - c["m"]) <= kk * c["d"]))))
        stats = (kept.groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("n_now"), F.avg("v").alias("m_now"),
                      F.stddev_pop("v").alias("d_now")))
        merged = null_safe_join(state, stats, keys, "left")
        finished_now = F.col("rounds").isNull() & (
            ((F.lit(p) > 1) & (F.col("n_now") == F.col("n_prev"))) | F.lit(p == max_rounds + 1))
        rounds_now = F.lit(p - 1) if p > 1 else F.lit(None).cast("int")
        state = reliable_checkpoint(merged.select(
            *keys, "n_values",
            F.when(F.col("rounds").isNull() & ~finished_now,
                   F.concat("cuts", F.array(F.struct(F.col("m_now").alias("m"),
                                                     F.col("d_now").alias("d")))))
            .otherwise(F.col("cuts")).alias("cuts"),
            F.when(F.col("rounds").isNull(), F.col("n_now")).otherwise(F.col("n_prev"))
            .alias("n_prev"),
            F.when(finished_now, rounds_now).otherwise(F.col("rounds")).cast("int").alias("rounds"),
            F.when(finished_now, F.col("m_now")).otherwise(F.col("mean")).alias("mean"),
            F.when(finished_now, F.col("d_now")).otherwise(F.col("deviation")).alias("deviation")))
    return state.select(*keys, "n_values", F.col("n_prev").alias("n_kept"), "rounds",
                        "mean", "deviation")


# Reference SQL (DuckDB dialect), used by the tests.

SENSOR_FEED_VALIDATION_SQL = """
WITH v AS (
    SELECT r.dt, r.timestamp, r.equipment_id, r.wafer_id, r.sensor_name, r.sensor_value,
           list_filter([
               CASE WHEN r.timestamp IS NULL THEN 'null_timestamp' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM dim_equipment e
                                     WHERE e.equipment_id = r.equipment_id)
                    THEN 'unknown_tool' END,
               CASE WHEN r.sensor_name IS NULL
                      OR r.sensor_name NOT IN ('Pressure_Torr', 'RF_Power_W', 'Gas_Flow_sccm')
                    THEN 'unknown_sensor' END,
               CASE WHEN r.sensor_value IS NULL THEN 'null_value' END], lambda x: x IS NOT NULL)
               AS reasons
    FROM sensor_readings r
)
SELECT dt, timestamp, equipment_id, wafer_id, sensor_name, sensor_value,
       len(reasons) = 0 AS valid, reasons
FROM v
"""

UNKNOWN_EQUIPMENT_SQL = f"""
WITH {WAFER_STEPS_CTE},
r AS (SELECT equipment_id, count(*) AS n, min(dt) AS f, max(dt) AS l FROM sensor_readings
      WHERE equipment_id IS NOT NULL GROUP BY 1),
s AS (SELECT equipment_id, count(*) AS n, min(dt) AS f, max(dt) AS l FROM wafer_steps
      WHERE equipment_id IS NOT NULL GROUP BY 1),
ids AS (SELECT equipment_id FROM r UNION SELECT equipment_id FROM s)
SELECT i.equipment_id, coalesce(r.n, 0) AS n_readings, coalesce(s.n, 0) AS n_steps,
       least(r.f, s.f) AS first_dt, greatest(r.l, s.l) AS last_dt
FROM ids i LEFT JOIN r USING (equipment_id) LEFT JOIN s USING (equipment_id)
WHERE i.equipment_id NOT IN (SELECT equipment_id FROM dim_equipment)
"""

SENSOR_OUTLIER_FLAGS_SQL = """
WITH r AS (SELECT * FROM sensor_readings
           WHERE sensor_value IS NOT NULL AND sensor_name IS NOT NULL),
st AS (SELECT equipment_id, sensor_name, avg(sensor_value) AS mean,
              stddev_pop(sensor_value) AS deviation
       FROM r GROUP BY 1, 2)
SELECT r.dt, r.timestamp, r.equipment_id, r.wafer_id, r.sensor_name, r.sensor_value,
       st.mean, st.deviation, (r.sensor_value - st.mean) / st.deviation AS z
FROM r JOIN st ON r.equipment_id IS NOT DISTINCT FROM st.equipment_id
              AND r.sensor_name = st.sensor_name
WHERE st.deviation > 0 AND abs(r.sensor_value - st.mean) > 3 * st.deviation
"""

SENSOR_DAILY_DRIFT_SQL = """
WITH d AS (
    SELECT equipment_id, sensor_name, timestamp::DATE AS day, count(*) AS n_values,
           avg(sensor_value) AS mean_value
    FROM sensor_readings
    WHERE timestamp IS NOT NULL AND sensor_value IS NOT NULL
      AND sensor_name IN ('Pressure_Torr', 'RF_Power_W', 'Gas_Flow_sccm')
    GROUP BY 1, 2, 3
)
SELECT *, lag(day) OVER w AS prev_day, mean_value - lag(mean_value) OVER w AS delta
FROM d WINDOW w AS (PARTITION BY equipment_id, sensor_name ORDER BY day)
"""

STEP_READING_COVERAGE_SQL = f"""
WITH m AS ({PROCESS_MEASUREMENTS_SQL})
SELECT dt, equipment_id, count(*) AS n_steps,
       count(*) FILTER (WHERE Pressure_Torr_avg IS NOT NULL) AS n_with_Pressure_Torr,
       count(*) FILTER (WHERE RF_Power_W_avg IS NOT NULL) AS n_with_RF_Power_W,
       count(*) FILTER (WHERE Gas_Flow_sccm_avg IS NOT NULL) AS n_with_Gas_Flow_sccm,
       count(*) FILTER (WHERE Pressure_Torr_avg IS NOT NULL AND RF_Power_W_avg IS NOT NULL
                          AND Gas_Flow_sccm_avg IS NOT NULL) AS n_complete,
       count(*) FILTER (WHERE Pressure_Torr_avg IS NOT NULL AND RF_Power_W_avg IS NOT NULL
                          AND Gas_Flow_sccm_avg IS NOT NULL) / count(*) AS complete_share
FROM m GROUP BY 1, 2
"""

"""Yield facts and yield reports.

The yield feed may carry one row per step with the running yield; yield
never rises during a run, so a run's final yield is its lowest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions import floor_at_zero, is_failed
from waferline.operators.common import whole_table_window


def nulls_last_key(*names):
    """Sort-key fields for a struct ``min``: each value after a NULL flag,
    so NULLs sort after every value."""
    fields = []
    for n in names:
        fields += [F.col(n).isNull().alias(f"{n}_null"), F.col(n).alias(f"{n}_key")]
    return fields


def fact_wafer_yield(yield_results: DataFrame) -> DataFrame:
    """One final yield row per (dt, wafer_id).

    The kept row has the lowest yield (NULLs last), ties broken by reason
    then batch (NULLs last).  This is a ``min`` over a struct rather than a
    ranking window, so it aggregates partially before the shuffle and a run
    with very many repeated rows never piles up in one task.
    """
    best = F.min(F.struct(*nulls_last_key("final_yield_percentage", "failure_reason_code",
                                       "batch_id"))).alias("best")
    return (yield_results.groupBy("dt", "wafer_id").agg(best)
            .select("dt", "wafer_id",
                    F.col("best.batch_id_key").alias("batch_id"),
                    F.col("best.final_yield_percentage_key").alias("final_yield_percentage"),
                    F.col("best.failure_reason_code_key").alias("failure_reason_code")))


def stamp_run_date(yield_results: DataFrame, run_date) -> DataFrame:
    """The yield rows of one feed file as they are, with the run date the
    file was filed under: no filter and no de-duplication."""
    return yield_results.select("wafer_id", "batch_id", "final_yield_percentage",
                                "failure_reason_code",
                                F.lit(str(run_date)).cast("date").alias("dt"))


def yield_ledger(step_losses: DataFrame) -> DataFrame:
    """Running yield of each run after each step, with the reason of the
    latest anomalous step so far.

    Exact repeated rows count once.  Losses are totalled per step first, so
    the running window sees one row per step of a run.
    """
    sl = step_losses.distinct()
    per_step = (sl.groupBy("dt", "wafer_id", "step_id")
                .agg(F.coalesce(F.sum("loss"), F.lit(0.0)).alias("step_loss"),
                     F.min("step_name").alias("step_name"),
                     F.max((F.col("loss") > 0).cast("int")).alias("anomalous")))
    base = sl.groupBy("dt", "wafer_id").agg(F.max("base_yield").alias("base"))
    w = (Window.partitionBy("dt", "wafer_id").orderBy("step_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_anomaly = F.max(F.when(F.col("anomalous") == 1,
                                F.struct("step_id", "step_name"))).over(w)
    j = per_step.join(base, ["dt", "wafer_id"])
    return j.select(
        "dt", "wafer_id", "step_id", "step_name",
        floor_at_zero(F.col("base") - F.sum("step_loss").over(w)).alias("yield_after"),
        F.when(last_anomaly.isNull(), F.lit("None"))
        .otherwise(F.concat(last_anomaly["step_name"], F.lit("_Anomaly")))
        .alias("failure_reason_code"))


def yield_loss_pareto(step_losses: DataFrame) -> DataFrame:
    """Yield lost per step name, wafers affected, and cumulative share.

    The ranking window runs over the per-step totals only (one row per step
    name), never over the raw rows.
    """
    sl = step_losses.distinct().where(F.col("loss") > 0)
    per = (sl.groupBy("step_name")
           .agg(F.count_distinct("dt", "wafer_id").alias("n_wafers"),
                F.sum("loss").alias("total_loss")))
    order = [F.col("total_loss").desc(), F.col("step_name").asc_nulls_last()]
    ranked = whole_table_window(order)
    share = F.col("total_loss") / F.sum("total_loss").over(whole_table_window())
    return (per.withColumn("share", share)
            .withColumn("rank", F.row_number().over(ranked))
            .withColumn("cum_share", F.sum("share").over(
                ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .select("step_name", "n_wafers", "total_loss", "share", "rank", "cum_share"))


def average_wafer_yield(fact: DataFrame) -> DataFrame:
    """Per run date over the yield fact: runs, runs with a yield, mean
    yield and failed runs."""
    y = F.col("final_yield_percentage")
    return (fact.groupBy("dt")
            .agg(F.count(F.lit(1)).alias("n_wafers"), F.count(y).alias("n_with_yield"),
                 F.avg(y).alias("avg_yield"),
                 F.count(F.when(is_failed("failure_reason_code"), 1)).alias("n_failed")))


def lot_yield_summary(fact: DataFrame) -> DataFrame:
    """Per lot and run date: wafers, mean and worst yield, failed wafers
    and the worst wafer (ties to the smallest id)."""
    y = F.col("final_yield_percentage")
    worst = F.min(F.when(y.isNotNull(), F.struct(y.alias("y"), F.col("wafer_id").alias("w"))))
    return (fact.groupBy("dt", "batch_id")
            .agg(F.count(F.lit(1)).alias("n_wafers"), F.avg(y).alias("avg_yield"),
                 F.min(y).alias("min_yield"),
                 F.count(F.when(is_failed("failure_reason_code"), 1)).alias("n_failed"),
                 worst.alias("worst"))
            .select("dt", "batch_id", "n_wafers", "avg_yield", "min_yield", "n_failed",
                    F.col("worst.w").alias("worst_wafer_id")))


def yield_log_mismatch(wafer_logs: DataFrame, yield_results: DataFrame) -> DataFrame:
    """Runs with a log but no yield (``log_only``) or the reverse
    (``yield_only``).  One tagged union and one aggregation: a single
    shuffle on (dt, wafer_id)."""
    tagged = (wafer_logs.select("dt", "wafer_id", F.lit(1).alias("log"), F.lit(0).alias("yld"))
              .unionByName(yield_results.select("dt", "wafer_id", F.lit(0).alias("log"),
                                                F.lit(1).alias("yld"))))
    runs = (tagged.groupBy("dt", "wafer_id")
            .agg(F.max("log").alias("log"), F.max("yld").alias("yld")))
    return (runs.where(F.col("log") != F.col("yld"))
            .select("dt", "wafer_id",
                    F.when(F.col("log") == 1, "log_only").otherwise("yield_only").alias("side")))



# Reference SQL (DuckDB dialect), used by the tests.

FINAL_YIELD_CTE = """
fact_wafer_yield AS (
    SELECT dt, wafer_id, batch_id, final_yield_percentage, failure_reason_code
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dt, wafer_id
            ORDER BY final_yield_percentage ASC NULLS LAST, failure_reason_code ASC NULLS LAST,
                     batch_id ASC NULLS LAST) AS rn
        FROM yield_results
    ) WHERE rn = 1
)"""

FINAL_YIELD_SQL = f"WITH {FINAL_YIELD_CTE} SELECT * FROM fact_wafer_yield"

YIELD_LEDGER_SQL = """
WITH sl AS (SELECT DISTINCT * FROM step_losses),
per_step AS (
    SELECT dt, wafer_id, step_id, coalesce(sum(loss), 0) AS step_loss,
           min(step_name) AS step_name, bool_or(loss > 0) AS anomalous
    FROM sl GROUP BY 1, 2, 3
),
base AS (SELECT dt, wafer_id, max(base_yield) AS base FROM sl GROUP BY 1, 2),
run AS (
    SELECT p.*, b.base,
           sum(step_loss) OVER w AS lost,
           max(CASE WHEN anomalous THEN step_id END) OVER w AS last_step
    FROM per_step p JOIN base b USING (dt, wafer_id)
    WINDOW w AS (PARTITION BY dt, wafer_id ORDER BY step_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.dt, r.wafer_id, r.step_id, r.step_name,
       CASE WHEN r.base - r.lost < 0 THEN 0.0 ELSE r.base - r.lost END AS yield_after,
       CASE WHEN r.last_step IS NULL THEN 'None' ELSE a.step_name || '_Anomaly' END
           AS failure_reason_code
FROM run r LEFT JOIN per_step a
  ON a.dt = r.dt AND a.wafer_id = r.wafer_id AND a.step_id = r.last_step
"""

YIELD_LOSS_PARETO_SQL = """
WITH sl AS (SELECT DISTINCT * FROM step_losses),
per AS (
    SELECT step_name, count(DISTINCT (dt, wafer_id)) AS n_wafers, sum(loss) AS total_loss
    FROM sl WHERE loss > 0 GROUP BY step_name
),
shared AS (SELECT *, total_loss / sum(total_loss) OVER () AS share,
                  row_number() OVER (ORDER BY total_loss DESC, step_name ASC NULLS LAST) AS rank
           FROM per)
SELECT step_name, n_wafers, total_loss, share, rank::INTEGER AS rank,
       sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cum_share
FROM shared
"""

AVERAGE_WAFER_YIELD_SQL = f"""
WITH {FINAL_YIELD_CTE}
SELECT dt, count(*) AS n_wafers, count(final_yield_percentage) AS n_with_yield,
       avg(final_yield_percentage) AS avg_yield,
       count(*) FILTER (WHERE failure_reason_code IS NOT NULL
                          AND failure_reason_code <> 'None') AS n_failed
FROM fact_wafer_yield GROUP BY dt
"""

LOT_YIELD_SUMMARY_SQL = f"""
WITH {FINAL_YIELD_CTE}
SELECT dt, batch_id, count(*) AS n_wafers, avg(final_yield_percentage) AS avg_yield,
       min(final_yield_percentage) AS min_yield,
       count(*) FILTER (WHERE failure_reason_code IS NOT NULL
                          AND failure_reason_code <> 'None') AS n_failed,
       arg_min(wafer_id, (final_yield_percentage, wafer_id))
           FILTER (WHERE final_yield_percentage IS NOT NULL) AS worst_wafer_id
FROM fact_wafer_yield GROUP BY dt, batch_id
"""

YIELD_LOG_MISMATCH_SQL = """
WITH l AS (SELECT DISTINCT dt, wafer_id FROM wafer_logs),
     y AS (SELECT DISTINCT dt, wafer_id FROM yield_results)
SELECT coalesce(l.dt, y.dt) AS dt, coalesce(l.wafer_id, y.wafer_id) AS wafer_id,
       CASE WHEN y.wafer_id IS NULL THEN 'log_only' ELSE 'yield_only' END AS side
FROM l FULL JOIN y ON l.dt = y.dt AND l.wafer_id = y.wafer_id
WHERE l.wafer_id IS NULL OR y.wafer_id IS NULL
"""

"""Reports over the two facts and the equipment dimension.

The yield mart puts each wafer's final yield beside its etch step's tool
type, duration and mean pressure; the KPI, trend, scatter and failure
breakdown are computed from it.  Commonality and chamber matching compare
tools by the outcome of the wafers they processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.functions import format_percent, is_failed
from waferline.operators.common import bounded_broadcast, null_safe_join, whole_table_window
from waferline.operators.sensors import PROCESS_MEASUREMENTS_SQL
from waferline.operators.steps import WAFER_STEPS_CTE
from waferline.operators.yields import FINAL_YIELD_CTE


def join_yield_measurements(fact_yield: DataFrame, fact_measurements: DataFrame) -> DataFrame:
    """Each step measurement beside the final yield of the same wafer run.

    The join is on (dt, wafer_id): a wafer id reused on another date never
    joins across dates.
    """
    return (fact_yield.join(fact_measurements, ["dt", "wafer_id"])
            .select("dt", "wafer_id", "final_yield_percentage", "failure_reason_code",
                    "step_id", "step_name", "equipment_id", "duration_sec",
                    "Pressure_Torr_avg", "RF_Power_W_avg", "Gas_Flow_sccm_avg"))


def join_equipment(steps: DataFrame, dim_equipment: DataFrame) -> DataFrame:
    """Steps with their tool's type and model; unlisted tools are dropped."""
    dim = bounded_broadcast(dim_equipment.select("equipment_id", "tool_type", "model_name"))
    return steps.join(dim, "equipment_id").select(
        "dt", "wafer_id", "step_id", "step_name", "equipment_id", "start_time", "end_time",
        "duration_sec", "tool_type", "model_name")


def yield_mart(fact_yield: DataFrame, fact_measurements: DataFrame,
               dim_equipment: DataFrame, step_name: str | None = "Etch",
               match_dt: bool = True) -> DataFrame:
    """Report rows: one per measurement of ``step_name`` (every step when
    None) with a yield row of the same run and a listed tool.

    ``match_dt=False`` joins on wafer id alone, so a wafer id reused on
    another date mixes runs (kept only to reproduce such reports).
    """
    m = fact_measurements
    if step_name is not None:
        m = m.where(F.col("step_name") == F.lit(step_name))
    dim = bounded_broadcast(dim_equipment.select("equipment_id", "tool_type"))
    if match_dt:
        joined = m.join(fact_yield, ["dt", "wafer_id"])
    else:
        joined = m.join(fact_yield.drop("dt"), "wafer_id")
    return (joined.join(dim, "equipment_id")
            .select("dt", "wafer_id", "final_yield_percentage", "failure_reason_code",
                    "tool_type", "duration_sec", "Pressure_Torr_avg"))


def report_coverage(wafer_logs: DataFrame, fact_yield: DataFrame, mart: DataFrame) -> DataFrame:
    """Runs per run date by the stage at which the etch report loses them, with their
    mean final yield: a report that leaves out the bad runs looks better than the fab.

    Logs, yields and report rows of a run are put together by one aggregation.
    """
    run, yes = ["dt", "wafer_id"], F.lit(True)
    etched = F.coalesce(F.exists("process_flow", lambda s: F.coalesce(s["step_name"] == "Etch", F.lit(False))),
                        F.lit(False))
    found = (wafer_logs.select(*run, yes.alias("log"), etched.alias("etch"))
             .unionByName(fact_yield.select(*run, yes.alias("yield"), "final_yield_percentage"),
                          allowMissingColumns=True)
             .unionByName(mart.select(*run, yes.alias("tool"),
                                      F.col("Pressure_Torr_avg").isNotNull().alias("pressure")),
                          allowMissingColumns=True))
    stages = {"log": "no_log", "yield": "no_yield", "etch": "no_etch", "tool": "unknown_tool",
              "pressure": "no_pressure"}
    status = F.coalesce(*[F.when(~F.coalesce(stage, F.lit(False)), F.lit(lost))
                          for stage, lost in stages.items()], F.lit("complete"))
    return (found.groupBy(*run).agg(*[F.max(stage).alias(stage) for stage in stages],
                                    F.max("final_yield_percentage").alias("final_yield_percentage"))
            .groupBy("dt", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("n_runs"), F.avg("final_yield_percentage").alias("avg_yield")))


def average_yield_kpi(mart: DataFrame) -> DataFrame:
    """The headline figure: mean yield over the rows given (NULL and NaN
    skipped), and the same as text with two decimals and ``%``."""
    y = F.col("final_yield_percentage")
    avg = F.avg(F.when(y.isNotNull() & ~F.isnan(y), y))
    return (mart.agg(F.count(F.lit(1)).alias("n_rows"), avg.alias("avg_yield"))
            .withColumn("yield_text", format_percent("avg_yield")))


def failure_counts(mart: DataFrame) -> DataFrame:
    """Rows per failure reason, most frequent first (ties by reason)."""
    counts = (mart.where(is_failed("failure_reason_code"))
              .groupBy("failure_reason_code").agg(F.count(F.lit(1)).alias("count")))
    order = whole_table_window([F.col("count").desc(), F.col("failure_reason_code").asc()])
    return counts.withColumn("rank", F.row_number().over(order))


def yield_trend(mart: DataFrame, aggregate: bool = True) -> DataFrame:
    """Mean yield per run date and tool type, ordered for a trend chart.

    ``aggregate=False`` returns the mart's own (dt, tool_type, yield) rows
    in the same order, for charts that plot every point.
    """
    if not aggregate:
        return (mart.select("dt", "tool_type", "final_yield_percentage")
                .orderBy(F.col("dt").asc(), F.col("tool_type").asc_nulls_last()))
    return (mart.groupBy("dt", "tool_type")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg("final_yield_percentage").alias("avg_yield"))
            .orderBy(F.col("dt").asc(), F.col("tool_type").asc_nulls_last()))


def pressure_vs_yield(mart: DataFrame, tool_type: str = "Etcher") -> DataFrame:
    """Scatter points for one tool type: mean pressure against yield."""
    return (mart.where(F.col("tool_type") == F.lit(tool_type))
            .select("dt", "wafer_id", "Pressure_Torr_avg", "final_yield_percentage",
                    "failure_reason_code"))


def _correlation(x: str, y: str):
    """Pearson correlation over rows where both are non-NULL; NULL with
    fewer than two pairs or zero variance (never a division error)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    n = F.count(F.when(both, 1))
    vx, vy = F.var_pop(xs), F.var_pop(ys)
    cov = F.covar_pop(xs, ys)
    corr = F.when((n >= 2) & (vx > 0) & (vy > 0), F.try_divide(cov, F.sqrt(vx * vy)))
    return n, corr


def pressure_yield_correlation(joined: DataFrame, dim_equipment: DataFrame,
                               step_name: str = "Etch", tool_type: str = "Etcher") -> DataFrame:
    """Per tool of ``tool_type``: how strongly mean step pressure moves with
    final yield over that tool's ``step_name`` measurements."""
    tools = bounded_broadcast(dim_equipment.where(F.col("tool_type") == F.lit(tool_type))
                              .select("equipment_id").distinct())
    rows = (joined.where(F.col("step_name") == F.lit(step_name))
            .join(tools, "equipment_id", "left_semi"))
    n, corr = _correlation("Pressure_Torr_avg", "final_yield_percentage")
    return rows.groupBy("equipment_id").agg(n.alias("n_pairs"), corr.alias("correlation"))


def tool_yield_comparison(joined: DataFrame, step_name: str = "Etch") -> DataFrame:
    """Chamber matching: per tool, mean yield and mean process conditions of
    the wafers it processed at ``step_name``, and the yield gap to all of
    them.  The overall mean comes from a window over the per-tool totals."""
    rows = joined.where(F.col("step_name") == F.lit(step_name))
    y = F.col("final_yield_percentage")
    per = (rows.groupBy("equipment_id")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(y).alias("avg_yield"),
                F.sum(y).alias("sum_y"), F.count(y).alias("n_y"),
                F.avg("Pressure_Torr_avg").alias("avg_pressure"),
                F.avg("RF_Power_W_avg").alias("avg_rf_power"),
                F.avg("Gas_Flow_sccm_avg").alias("avg_gas_flow")))
    everyone = whole_table_window()
    overall = F.try_divide(F.sum("sum_y").over(everyone), F.sum("n_y").over(everyone))
    return per.select("equipment_id", "n_rows", "avg_yield", "avg_pressure", "avg_rf_power",
                      "avg_gas_flow", (F.col("avg_yield") - overall).alias("yield_gap"))


def chamber_match_drift(fact_measurements: DataFrame, dim_equipment: DataFrame,
                        step_name: str = "Etch", tool_type: str = "Etcher",
                        sensor: str = "Pressure_Torr") -> DataFrame:
    """Chamber matching over time: per run date and tool of ``tool_type``,
    the tool's mean step ``sensor`` level, the fleet median of those means
    that day, the tool's gap to it and the change of the gap since the
    tool's previous day with data.

    Steps are reduced to one mean per tool and day before anything else,
    so the median and the day-to-day window run over a tools-times-days
    table.
    """
    tools = bounded_broadcast(dim_equipment.where(F.col("tool_type") == F.lit(tool_type))
                              .select("equipment_id").distinct())
    level = f"{sensor}_avg"
    daily = (fact_measurements.where((F.col("step_name") == F.lit(step_name))
                                     & F.col(level).isNotNull())
             .join(tools, "equipment_id", "left_semi")
             .groupBy("dt", "equipment_id").agg(F.avg(level).alias("tool_mean")))
    fleet = daily.groupBy("dt").agg(F.median("tool_mean").alias("fleet_median"))
    w = Window.partitionBy("equipment_id").orderBy("dt")
    gap = F.col("tool_mean") - F.col("fleet_median")
    return (daily.join(fleet, "dt").withColumn("gap", gap)
            .withColumn("gap_change", F.col("gap") - F.lag("gap").over(w))
            .select("dt", "equipment_id", "tool_mean", "fleet_median", "gap", "gap_change"))


def tool_commonality(steps: DataFrame, fact_yield: DataFrame) -> DataFrame:
    """Per step and tool: failure rate of the runs it processed against the
    rate of runs processed at that step on any other tool.

    A run counts for "other tools" of tool A unless A is the only tool it
    used at that step, so the other-tool figures are the step's totals less
    the runs that used A alone.  Everything is aggregation: no pairs of
    tools or runs are formed.
    """
    runs = (steps.where(F.col("equipment_id").isNotNull())
            .join(fact_yield.select("dt", "wafer_id", is_failed("failure_reason_code")
                                    .cast("int").alias("failed")), ["dt", "wafer_id"]))
    run_tool = runs.select("step_id", "equipment_id", "dt", "wafer_id", "failed").distinct()
    per_tool = (run_tool.groupBy("step_id", "equipment_id")
                .agg(F.count(F.lit(1)).alias("n_wafers"), F.sum("failed").alias("n_failed")))
    per_run = (run_tool.groupBy("step_id", "dt", "wafer_id")
               .agg(F.count(F.lit(1)).alias("n_tools"), F.min("equipment_id").alias("only_tool"),
                    F.max("failed").alias("failed")))
    per_step = (per_run.groupBy("step_id")
                .agg(F.count(F.lit(1)).alias("step_runs"), F.sum("failed").alias("step_failed")))
    alone = (per_run.where(F.col("n_tools") == 1)
             .groupBy("step_id", F.col("only_tool").alias("equipment_id"))
             .agg(F.count(F.lit(1)).alias("alone_runs"), F.sum("failed").alias("alone_failed")))
    j = null_safe_join(null_safe_join(per_tool, per_step, ["step_id"]), alone,
                       ["step_id", "equipment_id"], "left")
    other_runs = F.col("step_runs") - F.coalesce("alone_runs", F.lit(0))
    other_failed = F.col("step_failed") - F.coalesce("alone_failed", F.lit(0))
    fail_rate = F.col("n_failed") / F.col("n_wafers")
    other_rate = F.when(other_runs > 0, F.try_divide(other_failed, other_runs))
    return j.select("step_id", "equipment_id", "n_wafers",
                    F.col("n_failed").cast("bigint").alias("n_failed"),
                    fail_rate.alias("fail_rate"), other_rate.alias("other_rate"),
                    (fail_rate - other_rate).alias("lift"))


def rework_yield_impact(steps: DataFrame, fact_yield: DataFrame) -> DataFrame:
    """Per step and tool: final yield of the runs that repeated the step
    (rework) against the runs that visited it once.

    A run is reworked at a step when it has two or more step rows for that
    step id (on any tools).  Runs are counted once per tool they used at
    the step.  All aggregation: visits per run and step, then per tool.
    """
    visits = (steps.groupBy("dt", "wafer_id", "step_id")
              .agg(F.count(F.lit(1)).alias("visits")))
    run_tool = (steps.where(F.col("equipment_id").isNotNull())
                .select("dt", "wafer_id", "step_id", "equipment_id").distinct()
                .join(visits, ["dt", "wafer_id", "step_id"])
                .join(fact_yield.select("dt", "wafer_id", "final_yield_percentage"),
                      ["dt", "wafer_id"]))
    rework = F.col("visits") >= 2
    y = F.col("final_yield_percentage")
    per = (run_tool.groupBy("step_id", "equipment_id")
           .agg(F.count(F.lit(1)).alias("n_runs"), F.count(F.when(rework, 1)).alias("n_rework"),
                F.avg(F.when(rework, y)).alias("avg_yield_rework"),
                F.avg(F.when(~rework, y)).alias("avg_yield_single")))
    return per.withColumn("yield_delta", F.col("avg_yield_rework") - F.col("avg_yield_single"))


def top_failing_tools(commonality: DataFrame, min_runs: int = 30, top: int = 10) -> DataFrame:
    """The ``top`` tool/step pairs by failure rate among those with at least
    ``min_runs`` runs.  The limit is the point of the report."""
    order = whole_table_window([F.col("fail_rate").desc(), F.col("n_failed").desc(),
                                F.col("step_id").asc(), F.col("equipment_id").asc()])
    return (commonality.where(F.col("n_wafers") >= min_runs)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("rank", "step_id", "equipment_id", "n_wafers", "n_failed", "fail_rate", "lift"))




# Reference SQL (DuckDB dialect), used by the tests.

REPORT_INPUTS_CTE = f"""
{FINAL_YIELD_CTE},
fact_process_measurements AS ({PROCESS_MEASUREMENTS_SQL})"""

YIELD_MEASUREMENTS_CTE = f"""
{REPORT_INPUTS_CTE},
yield_measurements AS (
    SELECT y.dt, y.wafer_id, y.final_yield_percentage, y.failure_reason_code, m.step_id,
           m.step_name, m.equipment_id, m.duration_sec, m.Pressure_Torr_avg, m.RF_Power_W_avg,
           m.Gas_Flow_sccm_avg
    FROM fact_wafer_yield y JOIN fact_process_measurements m
      ON y.dt = m.dt AND y.wafer_id = m.wafer_id
)"""

YIELD_MEASUREMENTS_SQL = f"WITH {YIELD_MEASUREMENTS_CTE} SELECT * FROM yield_measurements"

STEPS_WITH_EQUIPMENT_SQL = f"""
WITH {WAFER_STEPS_CTE}
SELECT s.dt, s.wafer_id, s.step_id, s.step_name, s.equipment_id, s.start_time, s.end_time,
       s.duration_sec, e.tool_type, e.model_name
FROM wafer_steps s JOIN dim_equipment e ON s.equipment_id = e.equipment_id
"""

ETCH_MART_CTE = f"""
{REPORT_INPUTS_CTE},
yield_mart AS (
    SELECT m.dt, m.wafer_id, y.final_yield_percentage, y.failure_reason_code, e.tool_type,
           m.duration_sec, m.Pressure_Torr_avg
    FROM fact_process_measurements m
    JOIN fact_wafer_yield y ON m.dt = y.dt AND m.wafer_id = y.wafer_id
    JOIN dim_equipment e ON m.equipment_id = e.equipment_id
    WHERE m.step_name = 'Etch'
)"""

ETCH_MART_SQL = f"WITH {ETCH_MART_CTE} SELECT * FROM yield_mart"

REPORT_COVERAGE_SQL = f"""
WITH {ETCH_MART_CTE}, {WAFER_STEPS_CTE},
runs AS (SELECT dt, wafer_id FROM wafer_logs UNION SELECT dt, wafer_id FROM yield_results),
s AS (
    SELECT r.dt, CASE
        WHEN NOT EXISTS (SELECT 1 FROM wafer_logs l WHERE l.dt = r.dt AND l.wafer_id = r.wafer_id) THEN 'no_log'
        WHEN y.dt IS NULL THEN 'no_yield'
        WHEN NOT EXISTS (SELECT 1 FROM wafer_steps w WHERE w.dt = r.dt AND w.wafer_id = r.wafer_id
                           AND w.step_name = 'Etch') THEN 'no_etch'
        WHEN NOT EXISTS (SELECT 1 FROM yield_mart m WHERE m.dt = r.dt AND m.wafer_id = r.wafer_id)
            THEN 'unknown_tool'
        WHEN NOT EXISTS (SELECT 1 FROM yield_mart m WHERE m.dt = r.dt AND m.wafer_id = r.wafer_id
                           AND m.Pressure_Torr_avg IS NOT NULL) THEN 'no_pressure'
        ELSE 'complete' END AS status, y.final_yield_percentage
    FROM runs r LEFT JOIN fact_wafer_yield y ON y.dt = r.dt AND y.wafer_id = r.wafer_id
)
SELECT dt, status, count(*) AS n_runs, avg(final_yield_percentage) AS avg_yield FROM s GROUP BY 1, 2
"""

AVERAGE_YIELD_KPI_SQL = f"""
WITH {ETCH_MART_CTE},
k AS (SELECT count(*) AS n_rows,
             avg(final_yield_percentage) FILTER (WHERE final_yield_percentage IS NOT NULL
                                                   AND NOT isnan(final_yield_percentage))
                 AS avg_yield
      FROM yield_mart)
SELECT n_rows, avg_yield, printf('%.2f', avg_yield) || '%' AS yield_text FROM k
"""

FAILURE_COUNTS_SQL = f"""
WITH {ETCH_MART_CTE},
c AS (SELECT failure_reason_code, count(*) AS count FROM yield_mart
      WHERE failure_reason_code IS NOT NULL AND failure_reason_code <> 'None'
      GROUP BY 1)
SELECT failure_reason_code, count,
       (row_number() OVER (ORDER BY count DESC, failure_reason_code ASC))::INTEGER AS rank
FROM c
"""

YIELD_TREND_SQL = f"""
WITH {ETCH_MART_CTE}
SELECT dt, tool_type, count(*) AS n_rows, avg(final_yield_percentage) AS avg_yield
FROM yield_mart GROUP BY dt, tool_type ORDER BY dt, tool_type NULLS LAST
"""

PRESSURE_VS_YIELD_SQL = f"""
WITH {ETCH_MART_CTE}
SELECT dt, wafer_id, Pressure_Torr_avg, final_yield_percentage, failure_reason_code
FROM yield_mart WHERE tool_type = 'Etcher'
"""

PRESSURE_YIELD_CORRELATION_SQL = f"""
WITH {YIELD_MEASUREMENTS_CTE},
p AS (SELECT equipment_id,
             CASE WHEN Pressure_Torr_avg IS NOT NULL AND final_yield_percentage IS NOT NULL
                  THEN Pressure_Torr_avg END AS x,
             CASE WHEN Pressure_Torr_avg IS NOT NULL AND final_yield_percentage IS NOT NULL
                  THEN final_yield_percentage END AS y
      FROM yield_measurements
      WHERE step_name = 'Etch'
        AND equipment_id IN (SELECT equipment_id FROM dim_equipment WHERE tool_type = 'Etcher'))
SELECT equipment_id, count(x) AS n_pairs,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
           AS correlation
FROM p GROUP BY equipment_id
"""

TOOL_YIELD_COMPARISON_SQL = f"""
WITH {YIELD_MEASUREMENTS_CTE},
e AS (SELECT * FROM yield_measurements WHERE step_name = 'Etch')
SELECT equipment_id, count(*) AS n_rows, avg(final_yield_percentage) AS avg_yield,
       avg(Pressure_Torr_avg) AS avg_pressure, avg(RF_Power_W_avg) AS avg_rf_power,
       avg(Gas_Flow_sccm_avg) AS avg_gas_flow,
       avg(final_yield_percentage) - (SELECT avg(final_yield_percentage) FROM e) AS yield_gap
FROM e GROUP BY equipment_id
"""

TOOL_COMMONALITY_CTE = f"""
{WAFER_STEPS_CTE},
{FINAL_YIELD_CTE},
rt AS (
    SELECT DISTINCT s.step_id, s.equipment_id, s.dt, s.wafer_id,
           (y.failure_reason_code IS NOT NULL AND y.failure_reason_code <> 'None')::INT AS failed
    FROM wafer_steps s JOIN fact_wafer_yield y ON s.dt = y.dt AND s.wafer_id = y.wafer_id
    WHERE s.equipment_id IS NOT NULL
),
tools AS (SELECT step_id, equipment_id, count(*) AS n_wafers, sum(failed) AS n_failed
          FROM rt GROUP BY 1, 2),
other AS (
    SELECT t.step_id, t.equipment_id, count(DISTINCT (o.dt, o.wafer_id)) AS runs,
           count(DISTINCT (o.dt, o.wafer_id)) FILTER (WHERE o.failed = 1) AS failed
    FROM tools t JOIN rt o ON o.step_id IS NOT DISTINCT FROM t.step_id
                          AND o.equipment_id <> t.equipment_id
    GROUP BY 1, 2
),
tool_commonality AS (
    SELECT t.step_id, t.equipment_id, t.n_wafers, t.n_failed::BIGINT AS n_failed,
           t.n_failed / t.n_wafers AS fail_rate,
           CASE WHEN o.runs > 0 THEN o.failed / o.runs END AS other_rate,
           t.n_failed / t.n_wafers - CASE WHEN o.runs > 0 THEN o.failed / o.runs END AS lift
    FROM tools t LEFT JOIN other o ON o.step_id IS NOT DISTINCT FROM t.step_id
                                  AND o.equipment_id = t.equipment_id
)"""

TOOL_COMMONALITY_SQL = f"WITH {TOOL_COMMONALITY_CTE} SELECT * FROM tool_commonality"

TOP_FAILING_TOOLS_SQL = f"""
WITH {TOOL_COMMONALITY_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY fail_rate DESC, n_failed DESC, step_id,
                                             equipment_id) AS rank
      FROM tool_commonality WHERE n_wafers >= 30)
SELECT rank::INTEGER AS rank, step_id, equipment_id, n_wafers, n_failed, fail_rate, lift
FROM r WHERE rank <= 10
"""

REWORK_YIELD_IMPACT_SQL = f"""
WITH {WAFER_STEPS_CTE},
{FINAL_YIELD_CTE},
v AS (SELECT dt, wafer_id, step_id, count(*) AS visits FROM wafer_steps GROUP BY 1, 2, 3),
rt AS (SELECT DISTINCT s.dt, s.wafer_id, s.step_id, s.equipment_id FROM wafer_steps s
       WHERE s.equipment_id IS NOT NULL),
j AS (SELECT rt.*, v.visits, y.final_yield_percentage AS y FROM rt
      JOIN v ON rt.dt = v.dt AND rt.wafer_id = v.wafer_id AND rt.step_id = v.step_id
      JOIN fact_wafer_yield y ON rt.dt = y.dt AND rt.wafer_id = y.wafer_id)
SELECT step_id, equipment_id, count(*) AS n_runs, count(*) FILTER (WHERE visits >= 2) AS n_rework,
       avg(y) FILTER (WHERE visits >= 2) AS avg_yield_rework,
       avg(y) FILTER (WHERE visits < 2) AS avg_yield_single,
       avg(y) FILTER (WHERE visits >= 2) - avg(y) FILTER (WHERE visits < 2) AS yield_delta
FROM j GROUP BY 1, 2
"""

CHAMBER_MATCH_DRIFT_SQL = f"""
WITH {REPORT_INPUTS_CTE},
d AS (SELECT dt, equipment_id, avg(Pressure_Torr_avg) AS tool_mean
      FROM fact_process_measurements
      WHERE step_name = 'Etch' AND Pressure_Torr_avg IS NOT NULL
        AND equipment_id IN (SELECT equipment_id FROM dim_equipment WHERE tool_type = 'Etcher')
      GROUP BY 1, 2),
f AS (SELECT dt, median(tool_mean) AS fleet_median FROM d GROUP BY 1)
SELECT d.dt, d.equipment_id, d.tool_mean, f.fleet_median, d.tool_mean - f.fleet_median AS gap,
       (d.tool_mean - f.fleet_median)
         - lag(d.tool_mean - f.fleet_median) OVER (PARTITION BY d.equipment_id ORDER BY d.dt)
           AS gap_change
FROM d JOIN f USING (dt)
"""

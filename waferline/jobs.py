"""Ready-to-run jobs: each reads the tables it needs from a folder of
Parquet tables and returns its result as a lazy DataFrame.

``root`` is a folder holding ``<table>.parquet`` for the feeds
(``sensor_readings``, ``wafer_logs``, ``yield_results``, ``step_losses``),
the dimensions (``dim_equipment``, ``dim_process_steps``) and the
landing listing (``landed_files``).  Every job here has the signature
``job(spark, root) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waferline import functions, schemas, session
from waferline.operators import (approx, containment, control_charts, diagnosis, excursions,
                                 intervals, models, quality, reports, sensors, steps, traces, yields)
from waferline.plans import daily_etl as daily
from waferline.plans import backfill, raw_files
from waferline.sources import arrivals, facts, feeds, landing, revisions
from waferline.sources import tables as t


# --- steps -------------------------------------------------------------------

def wafer_steps(spark: SparkSession, root: str) -> DataFrame:
    """Flat, de-duplicated process steps of every wafer run."""
    return steps.wafer_steps(t.wafer_logs(spark, root))


def nest_wafer_logs(spark, root):
    """Steps folded back into one nested log per wafer run."""
    logs = t.wafer_logs(spark, root)
    return steps.nest_wafer_logs(steps.wafer_steps(logs), logs)


def rework_visits(spark, root):
    """Runs that visited one step more than once."""
    return steps.rework_visits(wafer_steps(spark, root))


def duplicate_log_records(spark, root):
    """Log records delivered more than once."""
    return steps.duplicate_log_records(t.wafer_logs(spark, root))


def wafer_id_reuse(spark, root):
    """Wafer ids filed under several run dates."""
    return steps.wafer_id_reuse(t.wafer_logs(spark, root))


def wafer_cycle_time(spark, root):
    """Cycle, processing and waiting time per wafer run."""
    return steps.wafer_cycle_time(wafer_steps(spark, root))


def tool_utilization(spark, root):
    """Busy time per tool and run date."""
    return steps.tool_utilization(wafer_steps(spark, root))


def tool_idle_gaps(spark, root):
    """Idle gaps between each tool's busy periods per run date."""
    return steps.tool_idle_gaps(wafer_steps(spark, root))


def step_duration_vs_target(spark, root):
    """Actual step durations against the planned ones."""
    return steps.step_duration_vs_target(wafer_steps(spark, root), t.dim_process_steps(spark, root))


# --- readings and steps ------------------------------------------------------

def interval_join_readings(spark, root):
    """Each reading with the steps that contain it."""
    return intervals.interval_join_readings(t.sensor_readings(spark, root),
                                            wafer_steps(spark, root))


def boundary_double_counts(spark, root):
    """Readings counted in two or more steps."""
    return intervals.boundary_double_counts(t.sensor_readings(spark, root),
                                            wafer_steps(spark, root))


def unmatched_readings(spark, root):
    """Readings in no step, per date, tool and cause."""
    return intervals.unmatched_readings(t.sensor_readings(spark, root), wafer_steps(spark, root))


def late_readings(spark, root):
    """Readings filed under a later date than their step."""
    return intervals.late_readings(t.sensor_readings(spark, root), wafer_steps(spark, root))


def step_sensor_stats(spark, root):
    """Long-form statistics per step and sensor."""
    return sensors.step_sensor_stats(interval_join_readings(spark, root))


def pivot_sensor_stats(spark, root):
    """Wide statistics per step for the main sensors."""
    return sensors.pivot_sensor_stats(step_sensor_stats(spark, root))


def fact_process_measurements(spark, root):
    """The process-measurement fact (flagship)."""
    return sensors.fact_process_measurements(t.sensor_readings(spark, root),
                                             t.wafer_logs(spark, root))


# --- yields ------------------------------------------------------------------

def fact_wafer_yield(spark, root):
    """The yield fact: one final yield per wafer run."""
    return yields.fact_wafer_yield(t.yield_results(spark, root))


def yield_ledger(spark, root):
    """Running yield per run after each step."""
    return yields.yield_ledger(t.step_losses(spark, root))


def yield_loss_pareto(spark, root):
    """Yield lost per step name, with cumulative share."""
    return yields.yield_loss_pareto(t.step_losses(spark, root))


def average_wafer_yield(spark, root):
    """Per-date yield figures over the yield fact."""
    return yields.average_wafer_yield(fact_wafer_yield(spark, root))


def lot_yield_summary(spark, root):
    """Per lot and date yield summary."""
    return yields.lot_yield_summary(fact_wafer_yield(spark, root))


def yield_log_mismatch(spark, root):
    """Runs with a log but no yield, or the reverse."""
    return yields.yield_log_mismatch(t.wafer_logs(spark, root), t.yield_results(spark, root))


# --- reports -----------------------------------------------------------------

def join_yield_measurements(spark, root):
    """Step measurements beside the run's final yield."""
    return reports.join_yield_measurements(fact_wafer_yield(spark, root),
                                           fact_process_measurements(spark, root))


def join_equipment(spark, root):
    """Steps with their tool's type and model."""
    return reports.join_equipment(wafer_steps(spark, root), t.dim_equipment(spark, root))


def yield_mart(spark, root):
    """Etch report rows."""
    return reports.yield_mart(fact_wafer_yield(spark, root), fact_process_measurements(spark, root),
                              t.dim_equipment(spark, root))


def report_coverage(spark, root):
    """Runs that the etch report shows or loses, by stage, with their yield."""
    return reports.report_coverage(t.wafer_logs(spark, root), fact_wafer_yield(spark, root),
                                   yield_mart(spark, root))


def average_yield_kpi(spark, root):
    """Headline average yield over the etch report rows."""
    return reports.average_yield_kpi(yield_mart(spark, root))


def failure_counts(spark, root):
    """Failure reasons by frequency over all report rows."""
    return reports.failure_counts(yield_mart(spark, root))


def yield_trend(spark, root):
    """Mean yield per date and tool type."""
    return reports.yield_trend(yield_mart(spark, root))


def pressure_vs_yield(spark, root):
    """Etch pressure against yield, per wafer."""
    return reports.pressure_vs_yield(yield_mart(spark, root))


def pressure_yield_correlation(spark, root):
    """Per etch tool, correlation of etch pressure and yield."""
    return reports.pressure_yield_correlation(join_yield_measurements(spark, root),
                                              t.dim_equipment(spark, root))


def tool_yield_comparison(spark, root):
    """Etch tools compared by yield and process conditions."""
    return reports.tool_yield_comparison(join_yield_measurements(spark, root))


def chamber_match_drift(spark, root):
    """Etch tools' daily pressure gap to the fleet median and its change."""
    return reports.chamber_match_drift(fact_process_measurements(spark, root),
                                       t.dim_equipment(spark, root))


def tool_commonality(spark, root):
    """Failure rate per step and tool against the other tools."""
    return reports.tool_commonality(wafer_steps(spark, root), fact_wafer_yield(spark, root))


def rework_yield_impact(spark, root):
    """Yield of reworked runs against single-visit runs, per step and tool."""
    return reports.rework_yield_impact(wafer_steps(spark, root), fact_wafer_yield(spark, root))


def queue_time_yield(spark, root):
    """Yield and failure rate by the wait before each step."""
    return diagnosis.queue_time_yield(wafer_steps(spark, root), fact_wafer_yield(spark, root))


def failure_signatures(spark, root):
    """Each step's sensor statistics of failed wafers against good ones."""
    return diagnosis.failure_signatures(fact_process_measurements(spark, root),
                                        fact_wafer_yield(spark, root))


def top_failing_tools(spark, root):
    """The ten worst tools by failure rate (at least 30 runs)."""
    return reports.top_failing_tools(tool_commonality(spark, root))


# --- quality and sensor summaries -------------------------------------------

def validate_sensor_feed(spark, root):
    """Each reading checked; valid rows and the quarantine (with reasons)
    are stored, and the stored rows are returned."""
    checked = quality.validate_sensor_feed(t.sensor_readings(spark, root),
                                           t.dim_equipment(spark, root))
    out = session.work_dir(spark, "validated-readings")
    quality.write_validated(checked, out)
    return quality.read_validated(spark, out)


def unknown_equipment(spark, root):
    """Tool ids the equipment dimension does not list."""
    return quality.unknown_equipment(t.sensor_readings(spark, root), wafer_steps(spark, root),
                                     t.dim_equipment(spark, root))


def step_reading_coverage(spark, root):
    """Per date and tool, steps with readings of each main sensor."""
    return quality.step_reading_coverage(fact_process_measurements(spark, root))


def sensor_outlier_flags(spark, root):
    """Readings beyond three deviations of their tool's and sensor's mean."""
    return quality.sensor_outlier_flags(t.sensor_readings(spark, root))


def step_spc_violations(spark, root):
    """Where a tool's per-step sensor means break the control-chart rules."""
    return control_charts.spc_violations(interval_join_readings(spark, root))


def excursion_containment(spark, root):
    """Wafer runs to hold after a tool went out of control, measured or not."""
    return containment.excursion_containment(interval_join_readings(spark, root), wafer_steps(spark, root),
                                             t.wafer_logs(spark, root), fact_wafer_yield(spark, root))


def trace_deviation(spark, root):
    """How each step's sensor course differs from that of good wafers."""
    return traces.trace_deviation(interval_join_readings(spark, root), fact_wafer_yield(spark, root))


def sensor_daily_drift(spark, root):
    """Daily sensor means per tool and their day-to-day change."""
    return quality.sensor_daily_drift(t.sensor_readings(spark, root))


def iterative_outlier_trim(spark, root):
    """Robust per-tool sensor baselines by repeated trimming."""
    return quality.iterative_outlier_trim(t.sensor_readings(spark, root), checkpoint_values=False)


def approx_sensor_quantiles(spark, root):
    """Approximate sensor percentiles per tool."""
    return approx.approx_sensor_quantiles(t.sensor_readings(spark, root))


def approx_distinct_wafers(spark, root):
    """Approximate distinct wafers per tool and date."""
    return approx.approx_distinct_wafers(t.sensor_readings(spark, root))


def reading_sample(spark, root):
    """A one-percent sample of the readings."""
    return approx.reading_sample(t.sensor_readings(spark, root))


def format_iso_timestamp(spark, root):
    """Reading timestamps as ISO-8601 text."""
    return t.sensor_readings(spark, root).select(
        "timestamp", functions.format_iso_timestamp("timestamp").alias("ts_text"))


# --- landing area ------------------------------------------------------------

def land_raw_feeds(spark, root):
    """Target and replace policy of every landed path."""
    return landing.landing_plan(t.landed_files(spark, root))


def feed_completeness(spark, root):
    """Per run date, whether all feeds landed."""
    return landing.feed_completeness(t.landed_files(spark, root))


def feed_arrival_lateness(spark, root):
    """How late each feed's files arrived."""
    return landing.feed_arrivals(t.landed_files(spark, root))


def run_date_keys(spark, root):
    """Run dates and keys read from landed paths."""
    return landing.run_date_keys(t.landed_files(spark, root))


def land_file_contents(spark, root):
    """Arriving raw files written to a new lake, and read back."""
    return arrivals.land_and_read_back(t.file_arrivals(spark, root),
                                       session.work_dir(spark, "lake"))


def equipment_history(spark, root):
    """Every version of each tool's row with its time, stored as table ``equipment_history``."""
    return revisions.store_equipment_history(t.file_arrivals(spark, root), "equipment_history",
                                             session.work_dir(spark, "equipment-history"))


def resent_file_review(spark, root):
    """Refused feed files: what they would have added to the stored ones, or lost."""
    return revisions.resent_file_review(t.file_arrivals(spark, root)).select(
        "arrival_id", "target", "stored_arrival_id", "stored_readable", "sent_readable",
        "n_gained", "n_lost")


def raw_files_to_report(spark, root):
    """Arriving raw files landed, both facts built for every ready date, and the etch
    report rows taken from them."""
    out = session.work_dir(spark, "raw-files")
    return raw_files.report_from_raw_files(t.file_arrivals(spark, root), f"{out}/lake", f"{out}/facts")


# --- files and the daily batch -----------------------------------------------
# These write under a new folder in the session's shared checkpoint folder
# and return what was stored, read back.

def write_feed_csv(spark, root):
    """The yield feed exported as headered CSV per run date, read back."""
    out = session.work_dir(spark, "yield-csv") + "/yield_results"
    feeds.write_feed_csv(t.yield_results(spark, root), out)
    return feeds.scan_yield_csv(spark, out).select(
        "wafer_id", "batch_id", "final_yield_percentage", "failure_reason_code", "dt")


def write_wafer_json(spark, root):
    """The wafer logs exported as JSON lines per run date, read back."""
    out = session.work_dir(spark, "wafer-json") + "/wafer_logs"
    feeds.write_wafer_json(t.wafer_logs(spark, root), out)
    return feeds.scan_wafer_json(spark, out, framing="lines")


def daily_etl(spark, root):
    """Both facts built for every run date and stored; returns the stored
    process-measurement rows."""
    out = session.work_dir(spark, "daily-etl")
    return daily.run_daily_etl(t.sensor_readings(spark, root), t.wafer_logs(spark, root),
                               t.yield_results(spark, root), out)


def backfill_late_feeds(spark, root):
    """Both facts built and stored, late rows moved to their own run dates and those
    dates rebuilt; returns the stored measurements beside the stored final yields."""
    out = session.work_dir(spark, "backfill")
    feeds_ = (t.sensor_readings(spark, root), t.wafer_logs(spark, root), t.yield_results(spark, root))
    daily.run_daily_etl(*feeds_, out)
    backfill.backfill_late_feeds(*feeds_, out)
    return reports.join_yield_measurements(
        facts.read_fact(spark, f"{out}/fact_wafer_yield", schemas.FACT_WAFER_YIELD),
        facts.read_fact(spark, f"{out}/fact_process_measurements", schemas.FACT_PROCESS_MEASUREMENTS))


# --- models and excursions ---------------------------------------------------

def yield_regression(spark, root):
    """Final yield predicted from step statistics (train up to 2025-03-23)."""
    return models.yield_regression(fact_wafer_yield(spark, root),
                                   fact_process_measurements(spark, root))


def failure_step_classifier(spark, root):
    """Failure reason predicted from step statistics (train up to 2025-03-23)."""
    return models.failure_step_classifier(fact_wafer_yield(spark, root),
                                          fact_process_measurements(spark, root))


def sensor_profile_clusters(spark, root):
    """Etch steps clustered by sensor profile."""
    return models.sensor_profile_clusters(fact_process_measurements(spark, root))


def step_anomaly_scores(spark, root):
    """Every step scored for unusual sensor behaviour."""
    return excursions.step_anomaly_scores(fact_process_measurements(spark, root))


def tool_yield_changepoints(spark, root):
    """Dates where a tool's mean run yield shifts."""
    return excursions.tool_yield_changepoints(wafer_steps(spark, root),
                                              fact_wafer_yield(spark, root))

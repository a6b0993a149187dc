"""Move late rows to the run date they belong to, and rebuild what that changes.

A feed that arrives days late carries the run date of the file it came in.  Its rows
then miss the wafer log they belong to, and the facts of both dates are wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.operators.intervals import (readings_of_earlier_steps, readings_outside_steps,
                                            usable_steps)
from waferline.operators.steps import wafer_steps
from waferline.plans.daily_etl import run_daily_etl
from waferline.session import stored

READING_KEY = ["dt", "wafer_id", "equipment_id", "timestamp"]


def possibly_late_readings(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Readings of the (dt, wafer, tool) whose time range meets that of the same wafer's
    and tool's steps under earlier run dates; no late reading is missing.

    These few keys are found by one ordered pass over the time ranges, so that the
    other readings need not be shuffled.
    """
    key = ["dt", "wafer_id", "equipment_id"]
    taken = (readings.groupBy(*key)
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    ranges = taken.unionByName(usable_steps(steps).groupBy(*key).agg(
        F.min("start_time").alias("start"), F.max("end_time").alias("end")), allowMissingColumns=True)
    earlier = (Window.partitionBy("wafer_id", "equipment_id").orderBy(F.unix_date("dt"))
               .rangeBetween(Window.unboundedPreceding, -1))
    late = (ranges.withColumns({"start": F.min("start").over(earlier), "end": F.max("end").over(earlier)})
            .where((F.col("start") <= F.col("last")) & (F.col("end") >= F.col("first"))))
    return readings.join(stored(late.select(*key), "late-runs"), key, "left_semi")


def reading_moves(readings: DataFrame, wafer_logs: DataFrame) -> DataFrame:
    """New run dates of late readings: their key and ``new_dt``.

    A reading moves if no step of its own date contains it but one of an earlier date
    does, to the latest such date.  Readings with one key move alike.
    """
    steps = wafer_steps(wafer_logs)
    late = readings_of_earlier_steps(readings, steps)
    return readings_outside_steps(late, steps).select(*READING_KEY, F.col("log_dt").alias("new_dt"))


def yield_moves(yield_results: DataFrame, wafer_logs: DataFrame) -> DataFrame:
    """New run dates of late yield rows: ``dt``, ``wafer_id`` and ``new_dt``.

    A row moves if its wafer has no log on its date but has one before, to the latest
    such date.
    """
    logs = wafer_logs.select("dt", "wafer_id").distinct()
    late = (yield_results.select("dt", "wafer_id").distinct()
            .join(logs, ["dt", "wafer_id"], "left_anti"))
    earlier = logs.withColumnRenamed("dt", "log_dt")
    return (late.join(earlier, "wafer_id").where("log_dt < dt").groupBy("dt", "wafer_id")
            .agg(F.max("log_dt").alias("new_dt")))


def moved(rows: DataFrame, moves: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with the run dates that ``moves`` gives them; none is dropped or merged."""
    return (rows.join(moves, key, "left")
            .select(*[F.coalesce("new_dt", "dt").alias("dt") if c == "dt" else F.col(c)
                      for c in rows.columns]))


def backfill_late_feeds(readings: DataFrame, wafer_logs: DataFrame, yield_results: DataFrame,
                        out_root: str) -> tuple[DataFrame, DataFrame]:
    """Re-date late rows and rebuild both stored facts under ``out_root`` for exactly
    the run dates that rows left or joined.

    Returns the readings and yield rows with their new dates, to be stored in place of
    the old ones.  Running it on those changes nothing.
    """
    candidates = possibly_late_readings(readings, wafer_steps(wafer_logs))
    late_readings = stored(reading_moves(candidates, wafer_logs), "late-readings")
    late_yields = stored(yield_moves(yield_results, wafer_logs), "late-yields")
    dates = sorted({date for moves in (late_readings, late_yields)
                    for row in moves.select("dt", "new_dt").distinct().collect() for date in row})
    # A row's old date is among them if it moves, so other dates are never read.
    touched = F.col("dt").isin(dates)
    if dates:
        # No step of its old date contains a late reading, so what is left of it there
        # adds nothing to the facts.
        joined = (candidates.join(late_readings, READING_KEY).withColumn("dt", F.col("new_dt"))
                  .select(*readings.columns))
        run_daily_etl(readings.where(touched).unionByName(joined),
                      wafer_logs, moved(yield_results.where(touched), late_yields, ["dt", "wafer_id"]),
                      out_root, dates)
    return (moved(readings, late_readings, READING_KEY),
            moved(yield_results, late_yields, ["dt", "wafer_id"]))

"""The daily batch: three raw feeds to the two date-partitioned facts.

For each run date processed, ``fact_wafer_yield`` and
``fact_process_measurements`` are rebuilt from that date's feed rows and
replace exactly that date in storage; other dates are left alone, a rerun
with the same input changes nothing, and a date that now has no rows is
emptied.  Many dates are processed in one pass: the run date is a join key
of every step, so dates never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline import schemas
from waferline.operators.sensors import fact_process_measurements
from waferline.operators.yields import fact_wafer_yield
from waferline.sources import feeds
from waferline.sources.facts import read_fact, write_partitioned_fact


def feed_dates(*feeds: DataFrame) -> list:
    """Every run date present in any of the feeds (one small aggregation
    per feed; the list of dates is small)."""
    dates = None
    for f in feeds:
        d = f.select("dt").distinct()
        dates = d if dates is None else dates.union(d)
    return sorted({r.dt for r in dates.distinct().collect() if r.dt is not None})


def run_daily_etl(readings: DataFrame, wafer_logs: DataFrame, yield_results: DataFrame,
                  out_root: str, dates=None) -> DataFrame:
    """Build and store both facts for ``dates`` (default: every date in any
    feed) under ``out_root``, and return the stored process-measurement
    rows of those dates."""
    spark = readings.sparkSession
    if dates is None:
        dates = feed_dates(readings, wafer_logs, yield_results)
    dates = sorted(dates)
    keep = F.col("dt").isin(dates)
    out = out_root.rstrip("/")
    yields = fact_wafer_yield(yield_results.where(keep))
    measurements = fact_process_measurements(readings.where(keep), wafer_logs.where(keep))
    write_partitioned_fact(yields.select(*schemas.FACT_WAFER_YIELD.fieldNames()),
                           f"{out}/fact_wafer_yield", dates)
    write_partitioned_fact(measurements, f"{out}/fact_process_measurements", dates)
    return (read_fact(spark, f"{out}/fact_process_measurements",
                      schemas.FACT_PROCESS_MEASUREMENTS, dates)
            .select(*schemas.FACT_PROCESS_MEASUREMENTS_COLUMNS))


def run_daily_etl_from_files(spark, raw_root: str, out_root: str, dates,
                             layout: str = "lake", framing: str = "lines") -> DataFrame:
    """The daily batch from raw feed files: the sensor and yield CSV files
    and the wafer-log JSON files of ``dates``, in the flat or the dated
    lake layout under ``raw_root``, to both stored facts under
    ``out_root``."""
    read = {feed: feeds.scan_dated_feeds(spark, raw_root, dates, layout, feed, framing)
            for feed in ("sensor", "wafer", "yield")}
    return run_daily_etl(read["sensor"], read["wafer"], read["yield"], out_root, dates)

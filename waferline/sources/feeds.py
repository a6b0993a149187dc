"""Raw feed files: headered CSV for readings and yields, JSON for logs.

Readers use declared schemas (no inference pass) and bind CSV columns by
header name, so a file whose header is renamed or reordered is rejected
rather than silently shifted.  Writers keep text exactly as it is
(Spark's CSV writer trims spaces unless told not to) and write timestamps
as ISO-8601 with six fraction digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline import schemas
from waferline.functions import date_key
from waferline.sources.facts import read_dated

ISO_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Feed name in the lake layout -> (file prefix, extension, schema).
FEEDS = {
    "sensor": ("sensor_readings", "csv", schemas.SENSOR_READINGS),
    "yield": ("yield_results", "csv", schemas.YIELD_RESULTS),
    "wafer": ("wafer_logs", "json", schemas.WAFER_LOGS),
}

_CSV_READ = {"header": "true", "enforceSchema": "false", "mode": "PERMISSIVE",
             "quote": '"', "escape": '"'}
CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": ISO_TS,
              "quote": '"', "escape": '"'}


def _with_dt(schema):
    return schemas.with_dt(schema)


def scan_csv_feed(spark: SparkSession, path: str, schema, dates=None) -> DataFrame:
    """Headered CSV with a declared schema; ``dt`` comes from ``dt=``
    folders under ``path``, all or those of ``dates``.  A header that does not match
    the schema fails the read; a field that does not parse is NULL and its row is
    kept."""
    reader = spark.read.format("csv").options(**_CSV_READ).schema(_with_dt(schema))
    return read_dated(reader, path, dates)


def scan_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sensor feed from headered CSV under ``dt=`` folders."""
    return scan_csv_feed(spark, path, schemas.SENSOR_READINGS)


def scan_yield_csv(spark: SparkSession, path: str) -> DataFrame:
    """The yield feed from headered CSV under ``dt=`` folders; the text
    ``None`` stays text."""
    return scan_csv_feed(spark, path, schemas.YIELD_RESULTS)


def scan_wafer_json(spark: SparkSession, path: str, framing: str = "lines",
                    dates=None) -> DataFrame:
    """Nested wafer logs from JSON with the fixed log schema.

    ``framing`` is ``"lines"`` (one record per line) or ``"array"`` (one
    indented array per file).  It is explicit because each reader silently
    misreads the other framing: line mode turns an array file into NULL
    rows, and multi-line mode keeps only the first record of a lines file.
    """
    if framing not in ("lines", "array"):
        raise ValueError(f"framing must be 'lines' or 'array', not {framing!r}")
    reader = (spark.read.format("json").schema(_with_dt(schemas.WAFER_LOGS))
              .option("multiLine", "true" if framing == "array" else "false")
              .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
    return read_dated(reader, path, dates)


def scan_dated_feed(spark: SparkSession, root: str, date: str, layout: str = "lake",
                    feed: str = "sensor", framing: str = "lines") -> DataFrame:
    """One run date of a feed, from either layout.  A date without files gives no
    rows."""
    return scan_dated_feeds(spark, root, [date], layout, feed, framing)


def scan_dated_feeds(spark: SparkSession, root: str, dates, layout: str = "lake",
                     feed: str = "sensor", framing: str = "lines") -> DataFrame:
    """Several run dates of a feed in one scan, from either layout.

    ``lake``: ``<root>/transactional/<feed>/dt=<date>/``; only the folders of
    ``dates`` are opened.  ``flat``: one read whose file-name filter names every date's
    file (``prefix_{d1,d2,...}.ext``); each row's ``dt`` comes from the
    name of the file it was read from.
    """
    prefix, ext, schema = FEEDS[feed]
    if layout == "lake":
        base = f"{root.rstrip('/')}/transactional/{feed}"
        if ext == "csv":
            return scan_csv_feed(spark, base, schema, dates)
        return scan_wafer_json(spark, base, framing, dates)
    if layout != "flat":
        raise ValueError(f"layout must be 'lake' or 'flat', not {layout!r}")
    keys = ",".join(sorted(str(d).replace("-", "") for d in dates))
    reader = spark.read.option("pathGlobFilter", f"{prefix}_{{{keys}}}.{ext}").schema(schema)
    if ext == "csv":
        df = reader.options(**_CSV_READ).csv(root)
    else:
        df = reader.option("multiLine", "true" if framing == "array" else "false").json(root)
    key = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{8})\.", 1)
    return df.withColumn("dt", F.to_date(key, "yyyyMMdd"))


def _dated_writer(df: DataFrame):
    # Rebalance on dt: each date's rows go to few tasks (few files per
    # folder), and adaptive execution splits a date that is much larger
    # than the others instead of writing it from one task.
    return df.hint("rebalance", "dt").write.partitionBy("dt")


def write_feed_csv(df: DataFrame, path: str, mode: str = "errorifexists",
                   compression: str = "none") -> None:
    """Headered CSV, one ``dt=`` folder per run date; NULL is an empty
    field, text keeps its spaces, doubles are written so they read back to
    the same value.  The readers also take files with ``compression="gzip"``."""
    _dated_writer(df).mode(mode).options(**CSV_WRITE_OPTIONS, compression=compression).csv(path)


def write_wafer_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Nested logs as JSON, one record per line, one ``dt=`` folder per run
    date, timestamps as ISO-8601 with six fraction digits."""
    _dated_writer(df).mode(mode).option("timestampNTZFormat", ISO_TS).json(path)


def flat_file_name(feed: str, date_col="dt"):
    """The flat-layout file name of a feed for a date column."""
    prefix, ext, _ = FEEDS[feed]
    return F.concat(F.lit(prefix + "_"), date_key(F.col(date_col)), F.lit("." + ext))


# Reference SQL (DuckDB dialect): an exact round trip returns the table.
YIELD_FEED_ROWS_SQL = """
SELECT wafer_id, batch_id, final_yield_percentage, failure_reason_code, dt FROM yield_results
"""
WAFER_LOG_ROWS_SQL = """
SELECT wafer_id, batch_id, start_time, end_time, process_flow, dt FROM wafer_logs
"""
SENSOR_FEED_ROWS_SQL = """
SELECT timestamp, equipment_id, wafer_id, sensor_name, sensor_value, dt FROM sensor_readings
"""

"""The whole run from arriving raw files to the report rows.

Files are landed in the lake, every run date whose three feeds have arrived is read
from there, both facts are built and stored for those dates, and the report is taken
from the stored facts.  A damaged file is left out whole, reported and listed under
``<out_root>/skipped_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline import schemas
from waferline.functions import parse_run_date
from waferline.operators.reports import yield_mart
from waferline.plans.daily_etl import run_daily_etl
from waferline.session import stored
from waferline.sources import feeds
from waferline.sources.arrivals import land_files
from waferline.sources.facts import read_dated, read_fact, stored_dates
from waferline.sources.filetexts import read_csv_texts, read_json_texts
from waferline.sources.warehouse import report_skipped

DATE_FOLDER = r"/dt=(\d{4}-\d{2}-\d{2})/"


def whole_files(files: DataFrame) -> DataFrame:
    """Files read as bytes: ``file_path``, its ``dt`` folder and ``content`` as text."""
    return files.select(F.col("path").alias("file_path"),
                        parse_run_date(F.regexp_extract("path", DATE_FOLDER, 1)).alias("dt"),
                        F.col("content").cast("string").alias("content"))


def ready_dates(spark: SparkSession, lake_root: str) -> list:
    """Run dates with a file that isn't empty in the folder of each feed."""
    present = [stored_dates(spark, f"{lake_root}/transactional/{feed}") for feed in feeds.FEEDS]
    return sorted(set.intersection(*present))


def read_landed_feed(spark: SparkSession, lake_root: str, feed: str, dates) -> DataFrame:
    """The files of ``dates`` of one feed, parsed: ``file_path``, ``dt``,
    ``readable`` and ``rows``."""
    _, extension, schema = feeds.FEEDS[feed]
    files = read_dated(spark.read.format("binaryFile"), f"{lake_root}/transactional/{feed}", dates)
    parse = read_csv_texts if extension == "csv" else read_json_texts
    return stored(parse(whole_files(files), schema).drop("content"), f"parsed-{feed}")


def read_landed_equipment(spark: SparkSession, lake_root: str) -> DataFrame:
    """The stored equipment dimension, parsed like a feed; no row if none is stored."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "dim_equipment.csv")
             .load(f"{lake_root}/dimensions"))
    return read_csv_texts(whole_files(files), schemas.DIM_EQUIPMENT, by_position=True).drop("content")


def rows_of(parsed: DataFrame, *columns: str) -> DataFrame:
    """The rows of all readable files, beside ``columns`` of their file."""
    return parsed.select(*columns, F.explode("rows").alias("row")).select("row.*", *columns)


def report_from_raw_files(arrivals: DataFrame, lake_root: str, out_root: str) -> DataFrame:
    """Land ``arrivals`` under ``lake_root``, build and store both facts under
    ``out_root`` for every ready date, and return the etch report rows.

    Running it again, or with more arrivals that are refused, changes nothing.
    """
    spark, lake, out = arrivals.sparkSession, lake_root.rstrip("/"), out_root.rstrip("/")
    land_files(arrivals, lake)
    dates = ready_dates(spark, lake)
    parsed = {feed: read_landed_feed(spark, lake, feed, dates) for feed in feeds.FEEDS}
    equipment = read_landed_equipment(spark, lake)

    skipped = equipment.where("NOT readable").select("file_path")
    for files in parsed.values():
        skipped = skipped.union(files.where("NOT readable").select("file_path"))
    skipped.write.mode("overwrite").parquet(f"{out}/skipped_files")
    report_skipped(spark.read.schema("file_path string").parquet(f"{out}/skipped_files"), lake)

    run_daily_etl(rows_of(parsed["sensor"], "dt"), rows_of(parsed["wafer"], "dt"),
                  rows_of(parsed["yield"], "dt"), out, dates)
    return yield_mart(
        read_fact(spark, f"{out}/fact_wafer_yield", schemas.FACT_WAFER_YIELD, dates),
        read_fact(spark, f"{out}/fact_process_measurements", schemas.FACT_PROCESS_MEASUREMENTS, dates),
        rows_of(equipment))

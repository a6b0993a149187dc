"""Date-partitioned fact tables stored as Parquet.

Writing replaces exactly the run dates written and keeps every other
date (dynamic partition overwrite).  A date that was processed but now has
no rows is replaced by an empty partition, so it reads back empty instead
of keeping stale rows.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException



def write_partitioned_fact(df: DataFrame, path: str, dates=None,
                           overwrite: str = "dynamic") -> list:
    """Write ``df`` partitioned by ``dt``, replacing only the dates present.

    ``dates`` lists the run dates this write is responsible for; those
    without rows are emptied.  The dates actually written are observed
    during the same pass (no extra job) and returned.
    ``overwrite="static"`` replaces the whole path instead.
    """
    obs = Observation("dates_written")
    observed = df.observe(obs, F.collect_set("dt").alias("dates"))
    (observed.hint("rebalance", "dt").write.mode("overwrite")
     .option("partitionOverwriteMode", overwrite).partitionBy("dt").parquet(path))
    written = set(obs.get.get("dates") or [])
    if dates is not None:
        spark = df.sparkSession
        stale = stored_dates(spark, path, dates=set(_as_dates(dates)) - written)
        data_schema = T.StructType([f for f in df.schema.fields if f.name != "dt"])
        for d in sorted(stale):
            (spark.createDataFrame([], data_schema).coalesce(1).write.mode("overwrite")
             .parquet(f"{path.rstrip('/')}/dt={d.isoformat()}"))
    return sorted(written)


def read_dated(reader: DataFrameReader, path: str, dates=None, column: str = "dt") -> DataFrame:
    """What ``reader``, given a format and a schema, finds under ``path``.

    With ``dates`` only the ``column=<date>`` folders of those dates are opened or
    listed, however many others there are.  Dates without a folder give no rows.
    """
    if dates is None:
        return reader.load(path)
    names = ",".join(sorted({d.isoformat() for d in _as_dates(dates)}))
    try:
        return (reader.option("basePath", path)
                .load(f"{path.rstrip('/')}/{column}={{{names}}}"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # The reader keeps its options, and a base path has to exist.
        return reader.option("basePath", "/").load([])


def stored_dates(spark: SparkSession, path: str, column: str = "dt", dates=None) -> set:
    """Dates of the ``column=<date>`` folders under ``path`` that hold a file that
    isn't empty, among ``dates`` if given.

    Read from a listing with the ``binaryFile`` source, which needs no schema, so any
    file format works.  Contents aren't read, and only the dates reach the driver.
    """
    try:
        listing = read_dated(spark.read.format("binaryFile"), path, dates, column)
    except AnalysisException:
        return set()
    folder = rf"/{re.escape(column)}=(\d{{4}}-\d{{2}}-\d{{2}})/"
    rows = (listing.where(F.col("length") > 0)
            .select(F.regexp_extract("path", folder, 1).alias("date")).where("date != ''").distinct())
    return {_dt.date.fromisoformat(r.date) for r in rows.collect()}


def read_fact(spark: SparkSession, path: str, schema: T.StructType, dates=None) -> DataFrame:
    """Read a partitioned fact; with ``dates`` only their folders are read."""
    return (read_dated(spark.read.format("parquet").schema(schema), path, dates)
            .select(*schema.fieldNames()))


def _as_dates(dates):
    return [d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)) for d in dates]

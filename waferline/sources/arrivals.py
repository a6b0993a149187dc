"""Land arriving raw files, with their contents, in the lake.

An arrival is one raw file sent for a run date: ``arrival_id``, ``run_date``,
``file_name``, ``arrived_at`` and ``content``.  Its name tells where it belongs::

    dimensions/<name>                            a name that contains ``dim_``
    transactional/<feed>/dt=<run date>/<name>    any other; the feed is the text before ``_``

A dimension file is sent whole each day and replaces the one stored.  A feed file
is written once: what arrives for the same target later is refused.

Which arrival stands is settled by one aggregation per target, so each file has one
writer.  The executors write the files under hidden names and publish them whole.
A task that runs again finds its own file, equal to the byte, and leaves it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.session import stored


def is_dimension(file_name="file_name") -> Column:
    return F.contains(file_name, F.lit("dim_"))


def target_of(file_name="file_name", run_date="run_date") -> Column:
    """Where a file belongs in the lake, relative to its root."""
    return F.when(is_dimension(F.col(file_name)), F.concat(F.lit("dimensions/"), file_name)).otherwise(
        F.concat(F.lit("transactional/"), F.substring_index(file_name, "_", 1), F.lit("/dt="),
                 F.date_format(run_date, "yyyy-MM-dd"), F.lit("/"), file_name))


def chosen_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per target: the arrival that stands (the first of a feed file, the
    last of a dimension; equal times go by id) and the number of arrivals."""
    place = F.struct("arrived_at", "arrival_id")
    return (arrivals.withColumns({"target": target_of(), "replace": is_dimension(F.col("file_name"))})
            .groupBy("target", "replace")
            .agg(F.min(place).alias("first"), F.max(place).alias("last"),
                 F.count(F.lit(1)).alias("n_arrivals"))
            .select("target", "replace", "n_arrivals",
                    F.when(F.col("replace"), F.col("last.arrival_id"))
                    .otherwise(F.col("first.arrival_id")).alias("arrival_id")))


def open_store(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system that a Spark path names, and the path in it."""
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def store_file(store: pafs.FileSystem, path: str, content: bytes, replace: bool) -> bool:
    """Write a file whole, and tell whether ``path`` now holds ``content``.

    Without ``replace`` a file that is there stays.  The local file system creates
    the name only if it is free, even for writers at the same moment; elsewhere the
    name is checked before it is taken, so run one landing job at a time.
    """
    there = store.get_file_info(path).type != pafs.FileType.NotFound
    if replace or not there:
        folder, name = path.rsplit("/", 1)
        store.create_dir(folder, recursive=True)
        part = f"{folder}/.{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(part) as out:
            out.write(content)
        if replace or not isinstance(store, pafs.LocalFileSystem):
            store.move(part, path)
            return True
        try:
            os.link(part, path)
            return True
        except FileExistsError:
            pass
        finally:
            os.unlink(part)
    with store.open_input_stream(path) as kept:
        return kept.read() == content


def land_files(arrivals: DataFrame, lake_root: str) -> DataFrame:
    """Write every arrival that stands to its target under ``lake_root``.

    Returns one row per target: ``target``, ``arrival_id`` of the arrival whose
    content is stored (null if the lake held another file already), ``n_arrivals``,
    ``n_refused`` and ``n_bytes`` stored.  Landing the same arrivals again changes
    nothing, and their order does not matter.  A null content counts as empty.
    """
    chosen = chosen_arrivals(arrivals)
    files = (chosen.join(arrivals.select("arrival_id", "content"), "arrival_id")
             .select("target", "replace", F.coalesce("content", F.lit("")).cast("binary").alias("content"),
                     "arrival_id", "n_arrivals"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(lake_root)
        for batch in batches:
            targets, replace, contents, *counts = batch.columns
            held = [store_file(store, f"{root.rstrip('/')}/{target}", content, over)
                    for target, over, content in zip(targets.to_pylist(), replace.to_pylist(),
                                                     contents.to_pylist())]
            yield pa.RecordBatch.from_arrays([targets, replace, *counts, pa.array(held, pa.bool_())],
                                             ["target", "replace", "arrival_id", "n_arrivals", "held"])

    receipts = stored(files.mapInArrow(
        write, "target string, replace boolean, arrival_id long, n_arrivals long, held boolean"),
        "landing-receipts")
    refused = (F.when(F.col("replace"), F.lit(0)).when(F.col("held"), F.col("n_arrivals") - 1)
               .otherwise(F.col("n_arrivals")))
    return receipts.select("target", F.when(F.col("held"), F.col("arrival_id")).alias("arrival_id"),
                           "n_arrivals", refused.cast("long").alias("n_refused"))


def stored_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every file of the lake that isn't empty: ``target`` and its ``content``."""
    _, root = open_store(lake_root)
    after = F.instr("path", root.rstrip("/") + "/") + len(root.rstrip("/")) + 1
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(lake_root)
            .select(F.substring("path", after, F.length("path")).alias("target"),
                    F.col("content").cast("string").alias("content")))


def land_and_read_back(arrivals: DataFrame, lake_root: str) -> DataFrame:
    """Land the arrivals and return each target with the text that it now holds."""
    receipts = land_files(arrivals, lake_root)
    # Spark lists no empty files: a target without a listed file holds nothing.
    return (receipts.join(stored_files(arrivals.sparkSession, lake_root), "target", "left")
            .select("target", "arrival_id", F.coalesce("content", F.lit("")).alias("content"),
                    "n_arrivals", "n_refused"))


# Reference SQL (DuckDB dialect), used by the tests.

LANDED_CONTENTS_SQL = """
WITH a AS (
    SELECT *, contains(file_name, 'dim_') AS dim,
           CASE WHEN contains(file_name, 'dim_') THEN 'dimensions/' || file_name
                ELSE 'transactional/' || split_part(file_name, '_', 1) || '/dt='
                     || strftime(run_date, '%Y-%m-%d') || '/' || file_name END AS target
    FROM file_arrivals
),
o AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY arrived_at, arrival_id) AS place,
           count(*) OVER (PARTITION BY target) AS n_arrivals
    FROM a
)
SELECT target, arrival_id, content, n_arrivals,
       CASE WHEN dim THEN 0 ELSE n_arrivals - 1 END AS n_refused
FROM o WHERE place = CASE WHEN dim THEN n_arrivals ELSE 1 END
"""

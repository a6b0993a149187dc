"""Read the library's tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table (a file or a directory of
part files).  Tables are read with their declared schema, so a column that
changed type fails at once and no inference pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waferline import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def sensor_readings(spark, root):
    return read_table(spark, root, "sensor_readings")


def wafer_logs(spark, root):
    return read_table(spark, root, "wafer_logs")


def yield_results(spark, root):
    return read_table(spark, root, "yield_results")


def step_losses(spark, root):
    return read_table(spark, root, "step_losses")


def dim_equipment(spark, root):
    return read_table(spark, root, "dim_equipment")


def dim_process_steps(spark, root):
    return read_table(spark, root, "dim_process_steps")


def landed_files(spark, root):
    return read_table(spark, root, "landed_files")


def file_arrivals(spark, root):
    return read_table(spark, root, "file_arrivals")

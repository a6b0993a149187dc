"""Streams over the sensor readings: de-duplication and pressure alarms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.schemas import READING_COLUMNS
from waferline.sources.facts import read_dated
from waferline.streaming.common import (batch_values, run_until_caught_up, upsert_rows,
                                        use_rocksdb_state)

NO_DATE = dt.date(1970, 1, 1)


def unseen_rows(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Each distinct row of ``rows`` that ``before`` lacks, once; NULLs are equal.  One
    grouping, so one shuffle, finds the repeats in both."""
    return (rows.withColumn("stored", F.lit(False))
            .unionByName(before.withColumn("stored", F.lit(True)))
            .groupBy(*rows.columns).agg(F.max("stored").alias("stored"))
            .where(~F.col("stored")).drop("stored"))


def dedupe_reading_stream(readings: DataFrame, sink: str, checkpoint: str) -> None:
    """Pass each distinct reading (all six columns equal, NULLs equal) on
    once, whatever the order or batching of arrival.

    The run date is part of what must be equal, so a batch is compared only with
    what ``sink`` holds for its own run dates, and no state is kept beside the sink.
    Rows lie under ``filed=<run date>/batch=<id>``: a batch that runs again replaces
    its own rows.  Readings without a run date lie under ``NO_DATE``.
    """
    spark = readings.sparkSession

    def pass_on(batch: DataFrame, epoch: int) -> None:
        rows = (batch.select(*READING_COLUMNS)
                .withColumn("filed", F.coalesce("dt", F.lit(NO_DATE))).persist())
        try:
            stored_rows = spark.read.format("parquet").schema(
                T.StructType([*rows.schema.fields, T.StructField("batch", T.LongType())]))
            before = read_dated(stored_rows, sink, batch_values(rows, "filed"), "filed")
            unseen = unseen_rows(rows, before.where(F.col("batch") != epoch).drop("batch"))
            (unseen.withColumn("batch", F.lit(epoch)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("filed", "batch").parquet(sink))
        finally:
            rows.unpersist()

    run_until_caught_up(readings.writeStream.foreachBatch(pass_on)
                        .option("checkpointLocation", checkpoint))


def pressure_alarm_stream(readings: DataFrame, sink: str, checkpoint: str,
                          level: float = 60.0, window: str = "10 minutes",
                          state_partitions: int | None = None) -> None:
    """Per tool and ten-minute window (aligned to the hour): pressure
    readings, those above ``level`` and the largest value.

    Counts live in the state store and every micro-batch emits the windows
    it changed (update mode); ``foreachBatch`` merges them into the sink by
    (tool, window), rewriting only the days touched.  Late readings simply
    update their window.
    """
    use_rocksdb_state(readings.sparkSession)
    p = readings.where((F.col("sensor_name") == "Pressure_Torr") & F.col("timestamp").isNotNull()
                       & F.col("sensor_value").isNotNull())
    counts = (p.groupBy("equipment_id", F.window("timestamp", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("n_readings"),
                   F.count(F.when(F.col("sensor_value") > F.lit(level), 1)).alias("n_high"),
                   F.max("sensor_value").alias("max_value"))
              .select("equipment_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "n_readings", "n_high", "max_value",
                      F.to_date(F.col("w.start")).alias("day")))

    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert_rows(batch, sink, ["equipment_id", "window_start"], "day")

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(merge)
                        .option("checkpointLocation", checkpoint), readings.sparkSession,
                        state_partitions)


def read_pressure_alarms(spark, sink: str) -> DataFrame:
    """Windows with at least one reading above the level."""
    return (spark.read.parquet(sink).where(F.col("n_high") > 0)
            .select("equipment_id", "window_start", "window_end", "n_readings", "n_high",
                    "max_value"))

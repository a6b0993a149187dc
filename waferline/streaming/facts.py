"""Streams that build per-date results from several feeds.

Rows of different feeds for one run date arrive in any order: a reading
may land before the log holding its step.  These jobs stage every
micro-batch as it arrives.  The facts of the run dates that it touched are
then rebuilt from everything staged for them, with the same batch operators
the daily ETL uses; step statistics are only added to.  What a batch stages or
adds lies under its own batch id and is written with overwrite, and a rebuilt
date replaces its partition, so replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline import schemas
from waferline.operators.common import null_safe_join
from waferline.operators.intervals import interval_join_readings, readings_of_logged_runs
from waferline.operators.sensors import merged_step_stats, partial_step_stats
from waferline.operators.steps import wafer_steps
from waferline.plans.daily_etl import run_daily_etl
from waferline.schemas import STEP_COLUMNS
from waferline.sources import feeds
from waferline.sources.facts import read_fact, stored_dates
from waferline.streaming.common import batch_values, run_until_caught_up

FEED_SCHEMAS = {
    "sensor_readings": schemas.DATED["sensor_readings"],
    "wafer_logs": schemas.DATED["wafer_logs"],
    "yield_results": schemas.DATED["yield_results"],
}
STAGED_SCHEMAS = {**FEED_SCHEMAS,
                  "steps": T.StructType([T.StructField("dt", T.DateType()), T.StructField("wafer_id", T.StringType()),
                                         *schemas.STEP_STRUCT.fields])}
PARTIAL_STEP_STATS = (T.StructType().add("dt", "date").add("wafer_id", "string").add("step_id", "integer")
                      .add("equipment_id", "string").add("sensor_name", "string").add("n", "long")
                      .add("mean", "double").add("squares", "double").add("low", "double")
                      .add("high", "double"))


def tagged_union(streams: dict) -> DataFrame:
    """Several feed streams as one, each row tagged with its feed name;
    columns a feed lacks are NULL."""
    out = None
    for name, df in streams.items():
        tagged = df.withColumn("_feed", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def stage_batch(batch: DataFrame, epoch: int, staging: str, feeds) -> list:
    """Write a micro-batch's rows per feed under
    ``<staging>/<feed>/dt=<date>/batch=<epoch>/`` (replacing that batch's
    folder if it ran before) and return the run dates it touched."""
    for name in feeds:
        write_batch(batch.where(F.col("_feed") == name).select(*FEED_SCHEMAS[name].fieldNames()),
                    epoch, f"{staging}/{name}")
    return batch_values(batch, "dt")


def write_batch(rows: DataFrame, epoch: int, path: str) -> None:
    """Write what a micro-batch adds to the table at ``path``, replacing what it wrote if
    it ran before.

    Files are sorted by wafer, step, tool and time: like rows side by side take less
    room, here and in the shuffles of every later read."""
    order = [c for c in ("wafer_id", "step_id", "equipment_id", "timestamp") if c in rows.columns]
    (rows.withColumn("batch", F.lit(epoch)).sortWithinPartitions("dt", "batch", *order)
     .write.mode("overwrite").option("compression", "zstd")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "batch").parquet(path))


def read_staged(spark: SparkSession, staging: str, feed: str, dates) -> DataFrame:
    """Every staged row of ``feed`` for ``dates`` (partition-pruned)."""
    return read_fact(spark, f"{staging}/{feed}", FEED_SCHEMAS[feed], dates)


def staged_around(spark: SparkSession, staging: str, feed: str, dates,
                  epoch: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``feed`` for ``dates`` staged before batch ``epoch``, and by it."""
    schema = STAGED_SCHEMAS[feed]
    rows = read_fact(spark, f"{staging}/{feed}",
                     T.StructType([*schema.fields, T.StructField("batch", T.LongType())]), dates)
    return (rows.where(F.col("batch") < epoch).drop("batch"),
            rows.where(F.col("batch") == epoch).drop("batch"))


def step_stats_stream(readings: DataFrame, wafer_logs: DataFrame, staging: str, sink: str,
                      checkpoint: str) -> None:
    """Keep per-step sensor statistics current as readings and logs stream in, in any
    relative order; ``read_step_stats`` returns them.

    A batch adds the pairs of reading and step that it completes: its readings in all
    steps known by then, and earlier readings in the steps that it is the first to
    name.  Of both, only readings of runs that have such steps are shuffled: as a rule
    each reading once, however many batches its date comes in.  The pairs go to
    ``sink`` as partial statistics under the batch's own id, so nothing stored before
    is rewritten, and a batch that runs again replaces what it wrote.
    """
    spark = readings.sparkSession
    feeds = ("sensor_readings", "wafer_logs")
    union = tagged_union({"sensor_readings": readings, "wafer_logs": wafer_logs})

    def pairs_with(some_readings: DataFrame, steps: DataFrame) -> DataFrame:
        return interval_join_readings(readings_of_logged_runs(some_readings, steps), steps)

    def add(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            dates = stage_batch(batch, epoch, staging, feeds)
        finally:
            batch.unpersist()
        if not dates:
            return
        old_readings, new_readings = staged_around(spark, staging, feeds[0], dates, epoch)
        _, new_logs = staged_around(spark, staging, feeds[1], dates, epoch)
        old_steps, _ = staged_around(spark, staging, "steps", dates, epoch)
        write_batch(null_safe_join(wafer_steps(new_logs), old_steps, STEP_COLUMNS, "left_anti"),
                    epoch, f"{staging}/steps")
        _, new_steps = staged_around(spark, staging, "steps", dates, epoch)
        pairs = pairs_with(new_readings, old_steps.unionByName(new_steps))
        if not new_steps.isEmpty():
            pairs = pairs.unionByName(pairs_with(old_readings, new_steps))
        write_batch(partial_step_stats(pairs), epoch, sink)

    run_until_caught_up(union.writeStream.foreachBatch(add)
                        .option("checkpointLocation", checkpoint))


def read_step_stats(spark: SparkSession, sink: str, dates=None) -> DataFrame:
    """The statistics that ``step_stats_stream`` keeps, as ``step_sensor_stats`` has them."""
    return merged_step_stats(read_fact(spark, sink, PARTIAL_STEP_STATS, dates))


def lake_feed_reader(spark: SparkSession, lake_root: str, framing: str = "lines"):
    """A reader of feed rows for given dates straight from the dated lake
    layout (``<lake_root>/transactional/<feed>/dt=<date>/``): only the folders of
    those dates are opened."""
    folders = {"sensor_readings": "sensor", "wafer_logs": "wafer", "yield_results": "yield"}

    def read(feed: str, dates) -> DataFrame:
        return (feeds.scan_dated_feeds(spark, lake_root, dates, "lake", folders[feed], framing)
                .select(*FEED_SCHEMAS[feed].fieldNames()))

    def dates_present(feed: str, dates) -> set:
        return stored_dates(spark, f"{lake_root.rstrip('/')}/transactional/{folders[feed]}",
                            dates=dates)

    return read, dates_present


def incremental_etl_stream(readings: DataFrame, wafer_logs: DataFrame, yields: DataFrame,
                           staging: str, out_root: str, checkpoint: str,
                           lake_root: str | None = None, framing: str = "lines") -> None:
    """Build each run date's two facts once all three feeds have delivered
    rows for it, and rebuild the date whenever more of its rows arrive.

    Readiness is read from storage: a date is ready when each feed has a
    partition for it.  Dates a batch touched that are ready are rebuilt by
    the daily ETL from everything stored for them.

    By default every micro-batch is staged under ``staging`` (any file
    layout works).  When the feeds already land in the dated lake layout,
    pass ``lake_root`` (the streams then read the lake's feed folders):
    nothing is copied, the streams only say which dates changed, and each
    rebuild reads those dates' folders in place.
    """
    spark = readings.sparkSession
    names = tuple(FEED_SCHEMAS)
    union = tagged_union({"sensor_readings": readings, "wafer_logs": wafer_logs,
                          "yield_results": yields})
    if lake_root is not None:
        read, dates_present = lake_feed_reader(spark, lake_root, framing)
    else:
        def read(feed, dates):
            return read_staged(spark, staging, feed, dates)

        def dates_present(feed, dates):
            return stored_dates(spark, f"{staging}/{feed}", dates=dates)

    def rebuild(batch: DataFrame, epoch: int) -> None:
        if lake_root is not None:
            touched = batch_values(batch, "dt")
        else:
            batch.persist()
            try:
                touched = stage_batch(batch, epoch, staging, names)
            finally:
                batch.unpersist()
        present = [dates_present(f, touched) for f in names]
        ready = sorted(set(touched).intersection(*present))
        if not ready:
            return
        run_daily_etl(read("sensor_readings", ready), read("wafer_logs", ready),
                      read("yield_results", ready), out_root, dates=ready)

    run_until_caught_up(union.writeStream.foreachBatch(rebuild)
                        .option("checkpointLocation", checkpoint))

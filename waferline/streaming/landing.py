"""Watch the landing listing and mark run dates ready as their feeds land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions import parse_run_date
from waferline.sources.landing import FEED_PREFIXES, qualifying_feed_files
from waferline.streaming.common import run_until_caught_up, upsert_rows, use_rocksdb_state


def feed_readiness_stream(landed: DataFrame, sink: str, checkpoint: str,
                          feeds=tuple(FEED_PREFIXES), state_partitions: int | None = None) -> None:
    """Per run date: the first qualifying arrival of each feed (state-store
    ``min``), and from it readiness, missing feeds and the moment the date
    became ready.  Each micro-batch upserts the dates it changed."""
    use_rocksdb_state(landed.sparkSession)
    dated = F.regexp_extract(F.col("path"), r"^transactional/.*?dt=(\d{4}-\d{2}-\d{2})", 1)
    dates = (landed.select(parse_run_date(dated).alias("dt"),
                           F.lit(None).cast("string").alias("feed"), F.col("landed_at"))
             .where(F.col("dt").isNotNull()))
    files = qualifying_feed_files(landed).select("dt", "feed", "landed_at") \
        .where(F.col("dt").isNotNull())
    firsts = (dates.unionByName(files).groupBy("dt")
              .agg(*[F.min(F.when(F.col("feed") == f, F.col("landed_at"))).alias(f"first_{f}")
                     for f in feeds]))
    missing = F.array_compact(F.array(*[F.when(F.col(f"first_{f}").isNull(), F.lit(f))
                                        for f in sorted(feeds)]))
    ready = F.size(missing) == 0
    status = firsts.select("dt", ready.alias("ready"), missing.alias("missing"),
                           F.when(ready, F.greatest(*[F.col(f"first_{f}") for f in feeds]))
                           .alias("ready_at"))

    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert_rows(batch, sink, ["dt"], "dt")

    run_until_caught_up(status.writeStream.outputMode("update").foreachBatch(merge)
                        .option("checkpointLocation", checkpoint), landed.sparkSession,
                        state_partitions)


def read_feed_readiness(spark, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("dt", "ready", "missing", "ready_at")

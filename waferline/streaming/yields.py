"""Per-date yield figures kept current as yield rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.operators.yields import nulls_last_key, average_wafer_yield
from waferline.streaming.common import (batch_values, replace_partitions, run_until_caught_up,
                                        upsert_rows, use_rocksdb_state)


def yield_kpi_stream(yields: DataFrame, runs_path: str, kpi_path: str, checkpoint: str,
                     state_partitions: int | None = None) -> None:
    """Maintain each run's final yield and the per-date KPI.

    The final row of a run (lowest yield, as the yield fact picks it) is a
    streaming ``min`` over a struct kept in the state store, so rows of one
    run may arrive in separate batches.  Each micro-batch upserts the runs
    it changed and recomputes the KPI of the dates it touched from the
    stored runs of those dates only.
    """
    spark = yields.sparkSession
    use_rocksdb_state(spark)
    best = F.min(F.struct(*nulls_last_key("final_yield_percentage", "failure_reason_code",
                                       "batch_id"))).alias("best")
    finals = (yields.groupBy("dt", "wafer_id").agg(best)
              .select("dt", "wafer_id", F.col("best.batch_id_key").alias("batch_id"),
                      F.col("best.final_yield_percentage_key").alias("final_yield_percentage"),
                      F.col("best.failure_reason_code_key").alias("failure_reason_code")))

    def merge(batch: DataFrame, _epoch: int) -> None:
        dates = batch_values(batch, "dt")
        if not dates:
            return
        upsert_rows(batch, runs_path, ["dt", "wafer_id"], "dt")
        runs = spark.read.parquet(runs_path).where(F.col("dt").isin(dates))
        replace_partitions(average_wafer_yield(runs), kpi_path, "dt")

    run_until_caught_up(finals.writeStream.outputMode("update").foreachBatch(merge)
                        .option("checkpointLocation", checkpoint), spark, state_partitions)


def read_yield_kpi(spark, kpi_path: str) -> DataFrame:
    return spark.read.parquet(kpi_path).select("dt", "n_wafers", "n_with_yield", "avg_yield",
                                               "n_failed")

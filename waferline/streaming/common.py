"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from waferline.operators.common import null_safe_join
from waferline.session import reliable_checkpoint
from waferline.sources.facts import read_dated, stored_dates
from waferline.sources.warehouse import session_conf

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Files landing under ``path`` as a stream, read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk of each executor,
    snapshotted to the checkpoint) unless the session chose a provider:
    large state then does not live on the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run_until_caught_up(writer, spark: SparkSession | None = None,
                        state_partitions: int | None = None) -> None:
    """Start a stream that processes everything available, then stops.

    ``state_partitions`` sizes the state store of a stateful query (the
    shuffle partitions of its aggregation or de-duplication).  It is fixed
    when the query first starts and kept in the checkpoint, and adaptive
    execution cannot coalesce it, so it should follow the size of the state
    rather than the session's default.  It is applied only while the query
    starts; a restart takes it from the checkpoint.
    """
    if spark is not None and state_partitions:
        with session_conf(spark, "spark.sql.shuffle.partitions", str(state_partitions)):
            query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column of a micro-batch (such
    as its run dates); a small list on the driver."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the ``partition_col`` partitions present in ``df`` under
    ``path`` (dynamic overwrite); other partitions are kept."""
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def upsert_rows(updates: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Merge ``updates`` into the table at ``path``: rows whose keys appear
    in ``updates`` are replaced (NULL keys equal), the rest of their
    partitions kept.

    ``partition_col`` is a date column.  Only the partitions the updates
    touch are read and rewritten.  The
    merged partitions are checkpointed first, because a job may not
    overwrite the files it is reading.
    """
    spark = updates.sparkSession
    parts = batch_values(updates, partition_col)
    if not parts:
        return
    if stored_dates(spark, path, partition_col, parts):
        existing = (read_dated(spark.read.format("parquet").schema(updates.schema), path, parts,
                               partition_col).select(*updates.columns))
        kept = null_safe_join(existing, updates.select(*keys), keys, "left_anti")
        merged = reliable_checkpoint(kept.unionByName(updates))
    else:
        merged = updates
    replace_partitions(merged, path, partition_col)


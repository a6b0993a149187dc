"""Loading files into catalog tables, safely on reruns.

Dimensions are loaded from headered CSV by column position and replace
the table whole.  Facts are loaded from date-partitioned Parquet by column
name (case ignored), each loaded date replacing only itself.  Files that
cannot be read cleanly are skipped whole and reported.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.session import reliable_checkpoint
from waferline.sources.facts import read_dated, stored_dates

log = logging.getLogger(__name__)
# File names that one log message lists.
NAMES_LOGGED = 20


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it.

    ``insertInto`` ignores the writer's ``partitionOverwriteMode`` option,
    so dynamic overwrite of a table must be set on the session.
    """
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def report_skipped(bad_files: DataFrame, target: str) -> int:
    """Log how many files were skipped and the first of their names."""
    n = bad_files.count()
    if n:
        names = [r.file_path for r in bad_files.orderBy("file_path").limit(NAMES_LOGGED).collect()]
        log.warning("%s: skipped %d damaged files, among them %s", target, n, ", ".join(names))
    return n


def read_dimension_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headered dimension CSV bound to ``schema`` by position: the header
    line is skipped whatever its names, and double-quoted fields (inner
    quotes doubled) may hold commas."""
    return (spark.read.schema(schema)
            .option("header", "true").option("enforceSchema", "true")
            .option("quote", '"').option("escape", '"').option("multiLine", "true")
            .csv(path))


def load_dimension_csv(spark: SparkSession, path: str, table: str, schema: T.StructType,
                       location: str | None = None) -> DataFrame:
    """Load a dimension CSV into ``table``, replacing its rows.

    ``location`` makes it an external table stored there; otherwise it is
    stored in the warehouse.  Returns the table.
    """
    rows = read_dimension_csv(spark, path, schema)
    writer = rows.coalesce(1).write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return spark.table(table)


def align_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` taken from ``df`` by name with case ignored;
    extra columns are dropped and missing ones are NULL."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        col = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(col.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def ensure_partitioned_table(spark: SparkSession, table: str, schema: T.StructType,
                             location: str | None = None) -> None:
    """Create a Parquet table partitioned by ``dt`` unless it exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
              f"PARTITIONED BY (dt){loc}")


def load_fact_by_name(spark: SparkSession, root: str, table: str, schema: T.StructType,
                      dates=None, location: str | None = None,
                      skip_bad_files: bool = True) -> DataFrame:
    """Load ``dt=`` partitions of Parquet under ``root`` into ``table``.

    Columns are matched by name with case ignored; ``dt`` comes from the
    folder name.  Each loaded date replaces only that date in the table.
    A file that cannot be read to its end is skipped whole and logged; a date
    without a good file keeps its rows.  Returns the table.
    """
    ensure_partitioned_table(spark, table, schema, location)
    if not stored_dates(spark, root, dates=dates):
        return spark.table(table)
    # Merging footers reads the schema of every file loaded (in parallel), so files
    # that gained or lost columns still line up by name and a corrupt file is
    # never the one the schema is taken from.
    reader = spark.read.format("parquet").option("mergeSchema", "true")
    if skip_bad_files:
        reader = reader.option("ignoreCorruptFiles", "true")
    raw = read_dated(reader, root, dates)
    target = spark.table(table).schema
    if skip_bad_files:
        aligned = _whole_files(spark, raw, root, target, table, dates)
    else:
        aligned = align_by_name(raw, target)
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        aligned.hint("rebalance", "dt").write.insertInto(table, overwrite=True)
    return spark.table(table)


def _whole_files(spark: SparkSession, raw: DataFrame, root: str, target: T.StructType,
                 table: str, dates=None) -> DataFrame:
    """Rows of the files that yield as many rows as their footers promise.

    Spark keeps what it read of a damaged file before the damage, so the rows
    are stored first and counted per file.  A read of the file name alone
    takes its counts from the footers.
    """
    name = F.col("_metadata.file_path").alias("_file")
    rows = reliable_checkpoint(align_by_name(
        raw.select("*", name), T.StructType([*target.fields, T.StructField("_file", T.StringType())])))
    promised = raw.select(name).groupBy("_file").agg(F.count(F.lit(1)).alias("promised"))
    read = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("n_read"))
    counts = reliable_checkpoint(promised.join(read, "_file", "left"))
    short = counts.where(~F.col("promised").eqNullSafe(F.col("n_read"))).select("_file")
    listed = read_dated(spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet"), root, dates)
    opened = read_dated(spark.read.format("parquet").option("ignoreCorruptFiles", "true")
                        .schema("_none int"), root, dates)
    unreadable = (listed.select(name, F.col("length"))
                  .join(opened.select(name).distinct(), "_file", "left_anti").select("_file"))
    report_skipped(short.union(unreadable).toDF("file_path"), table)
    return rows.join(short, "_file", "left_anti").drop("_file")


def _wrong_headers(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files whose first line does not name the columns of ``schema`` in order,
    folder columns (``name=value``) left out."""
    first = (spark.read.text(path)
             .select(F.col("_metadata.file_path").alias("_file"), "value",
                     F.col("_metadata.file_block_start").alias("at"))
             # One task reads the start of a file, in order.
             .where("at = 0").groupBy("_file").agg(F.first("value").alias("header")))
    names = F.filter(F.array(*[F.lit(n) for n in schema.fieldNames()]),
                     lambda n: ~F.contains(F.col("_file"), F.concat(F.lit("/"), n, F.lit("="))))
    header = F.translate("header", '"\r\ufeff', "")
    return first.where(F.lower(header) != F.lower(F.array_join(names, ","))).select("_file")


def load_csv_skipping_bad_files(spark: SparkSession, path: str, schema: T.StructType,
                                options: dict | None = None):
    """Headered CSV files where a file with any malformed line, or with other
    columns in its header, is skipped whole.  Returns ``(rows, bad_files)``.
    With the option ``enforceSchema`` columns bind by position and any header
    will do.

    Lines are parsed permissively with a corrupt-record column.  The parsed
    rows are checkpointed to the shared checkpoint folder (Spark will not
    query the corrupt-record column straight from raw files, and this way
    each file is parsed once); the files holding a corrupt line are found by
    one aggregation per file and removed with an anti-join on the path.
    """
    corrupt = "_corrupt_record"
    read_schema = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType())])
    by_position = (options or {}).get("enforceSchema") == "true"
    opts = {"header": "true", "enforceSchema": "true", "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": corrupt, "quote": '"', "escape": '"', **(options or {})}
    parsed = reliable_checkpoint(spark.read.options(**opts).schema(read_schema).csv(path)
                                 .withColumn("_file", F.col("_metadata.file_path")))
    bad_files = (parsed.groupBy("_file")
                 .agg(F.count(F.lit(1)).alias("lines"), F.count(F.col(corrupt)).alias("bad_lines"))
                 .withColumn("bad_header", F.lit(False)))
    if not by_position:
        wrong = reliable_checkpoint(_wrong_headers(spark, path, schema))
        bad_files = (bad_files.drop("bad_header")
                     .join(wrong.withColumn("bad_header", F.lit(True)), "_file", "left"))
    bad_files = (bad_files.where((F.col("bad_lines") > 0) | F.col("bad_header"))
                 .select(F.col("_file").alias("file_path"), "lines", "bad_lines"))
    rows = (parsed.join(bad_files.select(F.col("file_path").alias("_file")), "_file", "left_anti")
            .drop(corrupt, "_file"))
    return rows, bad_files


def append_dimension_rows(dim: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New dimension rows appended by column name; columns the new rows lack
    are NULL, their values are cast to the dimension's types, and nothing
    is removed or merged."""
    aligned = align_by_name(new_rows, dim.schema)
    return dim.unionByName(aligned)

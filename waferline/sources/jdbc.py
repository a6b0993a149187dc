"""External SQL databases over JDBC.

The yield fact is written to a database table (replacing its content) and
read back in parallel slices of a numeric or date column, one query per
slice, so no single connection carries the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                num_connections: int = 8) -> None:
    """Replace ``table`` with the rows of ``df`` (truncating it when it
    exists, so its definition and grants are kept)."""
    (df.repartition(num_connections).write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))


def read_table_slices(spark: SparkSession, url: str, table: str, column: str,
                      lower, upper, num_slices: int = 8,
                      properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_slices`` parallel range queries on
    ``column``.  The bounds only shape the slices: rows outside them land
    in the first or last slice, so nothing is lost or read twice."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_slices, properties=properties or {})

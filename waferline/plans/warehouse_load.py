"""Load the dimensions and both facts into catalog tables.

Dimensions come from headered CSV, bound by position and replacing the
table; facts come from the date-partitioned Parquet the daily ETL writes,
bound by column name (case ignored), each date replacing only itself.
Files that cannot be read cleanly are skipped whole and logged; a dimension
without a good file keeps its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline import schemas
from waferline.sources.warehouse import (load_csv_skipping_bad_files, load_fact_by_name,
                                         report_skipped)

DIMENSIONS = {"dim_equipment": schemas.DIM_EQUIPMENT,
              "dim_process_steps": schemas.DIM_PROCESS_STEPS}
FACTS = {"fact_wafer_yield": schemas.FACT_WAFER_YIELD,
         "fact_process_measurements": schemas.FACT_PROCESS_MEASUREMENTS}


def load_warehouse(spark: SparkSession, dimension_csvs: dict, fact_roots: dict,
                   database: str, location: str) -> DataFrame:
    """Load every dimension CSV and fact root into ``database`` (created at
    ``location`` if needed) and return one row per table with its count.

    ``dimension_csvs`` maps dimension names to CSV paths and ``fact_roots``
    maps fact names to the folders holding their ``dt=`` partitions.
    """
    loc = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{loc}'")
    names = []
    for name, path in dimension_csvs.items():
        rows, bad = load_csv_skipping_bad_files(
            spark, path, DIMENSIONS[name], {"enforceSchema": "true", "multiLine": "true"})
        names.append(name)
        skipped = report_skipped(bad, name)
        if skipped and rows.isEmpty() and spark.catalog.tableExists(f"{database}.{name}"):
            continue
        (rows.coalesce(1).write.mode("overwrite").format("parquet")
         .option("path", f"{loc}/{name}").saveAsTable(f"{database}.{name}"))
    for name, root in fact_roots.items():
        load_fact_by_name(spark, root, f"{database}.{name}", FACTS[name],
                          location=f"{loc}/{name}")
        names.append(name)
    counts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result

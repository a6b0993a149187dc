"""What raw files sent again would have changed.

The lake keeps one file per name.  A dimension file replaces the one before, so the
table forgets what a tool used to be; ``equipment_history`` puts that together from
the files.  A feed file that is sent again is refused; ``resent_file_review`` compares
it with the stored one, to tell a repair from a loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline import schemas
from waferline.operators.common import whole_table_window
from waferline.session import stored
from waferline.sources.arrivals import chosen_arrivals, target_of
from waferline.sources.feeds import FEEDS
from waferline.sources.filetexts import read_csv_texts, read_json_texts

EQUIPMENT_FILE = "dim_equipment.csv"


def equipment_history(arrivals: DataFrame) -> DataFrame:
    """Every version of each tool's row, with the time for which it was valid.

    A version lasts while each list that arrives holds the same row; ``valid_to`` is the
    arrival of the first list without it, null if there is none.  Of lists that arrive
    at the same moment the one with the largest id counts.  Damaged lists are left out.
    """
    lists = stored(read_csv_texts(arrivals.where(F.col("file_name") == EQUIPMENT_FILE),
                                  schemas.DIM_EQUIPMENT, by_position=True)
                   .where("readable").select("arrived_at", "arrival_id", "rows"), "equipment-lists")
    # One row per list sent, about one a day: their order is small enough for one task.
    in_time = whole_table_window([F.col("arrived_at")])
    order = (lists.groupBy("arrived_at").agg(F.max("arrival_id").alias("arrival_id"))
             .withColumns({"place": F.row_number().over(in_time),
                           "next_at": F.lead("arrived_at").over(in_time)}))
    tool = schemas.DIM_EQUIPMENT.fieldNames()
    held = (lists.drop("arrived_at").join(order, "arrival_id")
            .select("arrived_at", "place", "next_at", F.explode(F.array_distinct("rows")).alias("tool"))
            .select("tool.*", "arrived_at", "place", "next_at"))
    series = F.col("place") - F.row_number().over(Window.partitionBy(*tool).orderBy("place"))
    return (held.withColumn("series", series).groupBy(*tool, "series")
            .agg(F.min("arrived_at").alias("valid_from"), F.max_by("next_at", "place").alias("valid_to"))
            .drop("series"))


def store_equipment_history(arrivals: DataFrame, table: str, location: str) -> DataFrame:
    """Replace ``table``, stored under ``location``, by the equipment history; returns it."""
    (equipment_history(arrivals).write.mode("overwrite").format("parquet")
     .option("path", location).saveAsTable(table))
    return arrivals.sparkSession.table(table)


def resent_file_review(arrivals: DataFrame) -> DataFrame:
    """One row per refused feed file: whether it and the stored file can be read, and
    how many rows it would have added (``n_gained``) or lost (``n_lost``).

    Repeated rows count, and neither the order of rows nor the kind of line ends
    matters.  Only files that were sent more than once are parsed.  Their rows are
    spread out and counted: plus one for each in the refused file, minus one for each
    in the stored file.
    """
    feed = F.regexp_extract("target", "^transactional/([^/]*)/", 1)
    again = (chosen_arrivals(arrivals).where(~F.col("replace") & (F.col("n_arrivals") > 1))
             .select("target", F.col("arrival_id").alias("stored_arrival_id")))
    sent = (arrivals.select("arrival_id", "content", target_of().alias("target")).join(again, "target")
            .withColumn("feed", feed))
    return reduce(DataFrame.unionByName, [
        _reviewed(sent.where(F.col("feed") == name), name) for name in FEEDS])


def _reviewed(sent: DataFrame, feed: str) -> DataFrame:
    """``resent_file_review`` for one feed, whose files share a schema."""
    _, extension, schema = FEEDS[feed]
    parse = read_csv_texts if extension == "csv" else read_json_texts
    files = stored(parse(sent, schema).drop("content", "feed"), f"resent-{feed}")
    is_stored = F.col("arrival_id") == F.col("stored_arrival_id")
    kept = files.where(is_stored).select("stored_arrival_id", F.col("readable").alias("stored_readable"),
                                         F.col("rows").alias("stored_rows"))
    pairs = files.where(~is_stored).join(kept, "stored_arrival_id")
    surplus = (pairs.select("arrival_id", F.explode("rows").alias("row"), F.lit(1).alias("copies"))
               .unionByName(pairs.select("arrival_id", F.explode("stored_rows").alias("row"),
                                         F.lit(-1).alias("copies")))
               .groupBy("arrival_id", "row").agg(F.sum("copies").alias("copies"))
               .groupBy("arrival_id").agg(F.sum(F.greatest("copies", F.lit(0))).alias("n_gained"),
                                          F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("n_lost")))
    return (pairs.select("arrival_id", "target", "stored_arrival_id", "stored_readable",
                         F.col("readable").alias("sent_readable"))
            .join(surplus, "arrival_id", "left").fillna(0, ["n_gained", "n_lost"]))

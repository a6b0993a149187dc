"""Read feed files held as whole texts, with one verdict per file.

A file is one row, so whether it can be read is settled where it lies: no line of
a damaged file gets through, and nothing is shuffled to find out.  Files come in
chunks that one task holds easily.

Fields are read as text and then converted, so that a value that isn't a valid
number, date or timestamp is NULL and its row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_END = "\u001e"


def as_text(kind: T.DataType) -> T.DataType:
    """``kind`` with every plain value as text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, as_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(as_text(kind.elementType))
    return T.StringType()


def from_text(value: Column, kind: T.DataType) -> Column:
    """Convert what was read by ``as_text(kind)``; unreadable values are NULL."""
    if isinstance(kind, T.StructType):
        fields = [from_text(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: from_text(item, kind.elementType))
    return value if isinstance(kind, T.StringType) else value.try_cast(kind)


def read_csv_texts(files: DataFrame, schema: T.StructType, by_position: bool = False,
                   text: str = "content") -> DataFrame:
    """Add ``readable`` and ``rows`` (null unless readable) to files of headered CSV.

    A file can be read if its header names the columns of ``schema`` in order and
    every record has one field for each.  ``by_position`` takes any header.  Fields in
    double quotes may hold commas, line ends and doubled quotes.  An empty field is
    NULL.  An empty file has no header and can't be read.
    """
    names = schema.fieldNames()
    options = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "_bad"}
    fields = F.lit(", ".join(f"`{name}` string" for name in [*names, "_bad"]))
    # What lies between the quotes of a pair keeps its line ends.
    outside = F.transform("_parts", lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, "\r?\n", RECORD_END)).otherwise(part))
    first = F.from_csv(F.get("_records", F.lit(0)), fields, options)
    header = F.lit(True) if by_position else first["_bad"].isNull() & F.coalesce(
        F.array(*[first[name] for name in names]) == F.array(*map(F.lit, names)), F.lit(False))
    row = lambda record: F.struct(*[
        from_text(F.nullif(record[f.name], F.lit("")), f.dataType).alias(f.name)
        for f in schema.fields])
    return (files.withColumn("_parts", F.split(F.coalesce(F.col(text), F.lit("")), '"'))
            .withColumn("_closed", F.size("_parts") % 2 == 1)
            .withColumn("_records", F.split(F.regexp_replace(F.array_join(outside, '"'),
                                                             RECORD_END + "$", ""), RECORD_END))
            .withColumn("_body", F.slice("_records", 2, F.size("_records")))
            .withColumn("_header", header & (F.get("_records", F.lit(0)) != ""))
            .withColumn("_blank", F.array_contains("_body", ""))
            .withColumn("_fields", F.transform("_body", lambda r: F.from_csv(
                r, fields, options)))
            .withColumn("readable", F.col("_closed") & F.col("_header") & ~F.col("_blank")
                        & ~F.exists("_fields", lambda r: r["_bad"].isNotNull()))
            .withColumn("rows", F.when(F.col("readable"), F.transform("_fields", row)))
            .drop("_parts", "_closed", "_records", "_body", "_header", "_blank", "_fields"))


def read_json_texts(files: DataFrame, schema: T.StructType, text: str = "content") -> DataFrame:
    """Add ``readable`` and ``rows`` (null unless readable) to files of JSON.  A file
    can be read if it is one complete array."""
    # As a field of an object, an array that is cut short or goes on is an error.
    whole = T.StructType([T.StructField("records", T.ArrayType(as_text(schema)))])
    return (files.withColumn("_records", F.from_json(
                F.concat(F.lit('{"records":'), F.col(text), F.lit("}")), whole)["records"])
            .withColumn("readable", F.col("_records").isNotNull())
            .withColumn("rows", from_text(F.filter("_records", lambda r: r.isNotNull()),
                                          T.ArrayType(schema)))
            .drop("_records"))

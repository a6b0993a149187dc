"""Turn a folder's ``documents`` into packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns the documents it keeps; the last returns sequences.
Between stages the documents are written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.llm import jobs, quality, rules, similar, spans
from waferline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    forest = quality.train(docs, jobs.training_labels(read_table(spark, sf_dir, "labels")))
    score = quality.quality_score(forest, F.col("text"))
    return docs.where(score >= jobs.LEAST_QUALITY)


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    trusted = jobs.trusted_labels(read_table(spark, sf_dir, "labels"))
    return rules.quality_rules(docs, trusted).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of near duplicates."""
    first = similar.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; other texts stay as they are."""
    text = F.when(F.col("parsed.n_removed") > 0, F.col("parsed.kept")).otherwise(F.col("text"))
    return (spans.without_repeats(docs).withColumn("text", text)
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences."""
    return jobs.packed(docs)


STAGES = [("quality classifier", keep_good), ("quality rules", keep_regular),
          ("near duplicates", keep_one_of_each), ("repeated passages", cut_repeats),
          ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = similar.stored(stage(spark, docs, sf_dir), "corpus")
    return docs

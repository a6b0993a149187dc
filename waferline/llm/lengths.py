"""Token counts of a corpus at every context limit, from one histogram.

The histogram has one row per distinct length, so everything after the first
aggregation is small whatever the corpus holds.  Running sums from the short
end answer, for a context limit equal to the row's length, how many texts
would be cut and how many tokens would be left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.llm.similar import stored

# Lengths per block of the running sums: each block is summed on its own and
# only the blocks' totals are summed in one task.
BLOCK = 4096


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Totals by context limit.

    One row per distinct length, which also serves as the limit: ``n_docs`` of
    that length, ``n_longer`` texts beyond it, ``share_within`` (the length is
    the quantile of that share), ``total_tokens`` of texts within the limit and
    ``truncated_total``, the tokens left when every text is cut at it.  Between
    two rows, ``truncated_total`` grows by ``n_longer`` per token.  Null lengths
    are left out; an empty input gives no rows.
    """
    # Stored, because it is read twice and lengths may be costly to find.
    counts = (stored(lengths.select(F.col(length).cast("long").alias("length"))
                     .where("length IS NOT NULL").groupBy("length").agg(F.count("*").alias("n_docs")),
                     "lengths")
              .withColumns({"tokens": F.col("length") * F.col("n_docs"),
                            "block": F.floor(F.col("length") / BLOCK)}))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (counts.groupBy("block").agg(F.sum("n_docs").alias("docs"),
                                          F.sum("tokens").alias("block_tokens"))
              .select("block",
                      F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
                      F.coalesce(F.sum("block_tokens").over(before), F.lit(0))
                      .alias("tokens_before"),
                      F.sum("docs").over(everything).alias("all_docs")))
    upto = Window.partitionBy("block").orderBy("length")
    within = F.col("docs_before") + F.sum("n_docs").over(upto)
    return (counts.join(blocks, "block")
            .withColumns({"within": within,
                          "total_tokens": F.col("tokens_before") + F.sum("tokens").over(upto)})
            .withColumn("n_longer", F.col("all_docs") - F.col("within"))
            .select("length", "n_docs", "n_longer",
                    (F.col("within") / F.col("all_docs")).alias("share_within"), "total_tokens",
                    (F.col("total_tokens") + F.col("length") * F.col("n_longer"))
                    .alias("truncated_total")))

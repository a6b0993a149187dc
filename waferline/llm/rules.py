"""Quality rules: simple counts, and how much a text reads like trusted ones.

Every pair of neighbouring words falls into one of a fixed number of hash
buckets.  A bucket's weight is the log of how much more frequent it is in
trusted texts than in the whole corpus, and a text's likelihood ratio is the
mean weight of its pairs, so long and short texts compare.

Everything is a DataFrame expression on the row's own text.  Only the bucket
counts are aggregated over the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
BUCKETS = 1 << 15
# The prior count of a bucket, as a share of all pairs in trusted texts.
PRIOR_SHARE = 1e-4
# A text is dropped when it is this much less likely under the trusted texts.
LEAST_RATIO = -0.1
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50


def once(column: Column) -> Column:
    """``column``, computed once per row.  Spark copies the definition of a column
    to wherever it is used, into loops over an array too, unless it depends on the
    row's place; this condition always holds."""
    return F.when(F.monotonically_increasing_id() >= 0, column)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null or blank one."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def buckets_of(hashes: Column, buckets: int) -> Column:
    """Bucket of every pair of neighbouring words; the last word stands alone."""
    return F.transform(hashes, lambda x, i: x.bitwiseXOR(
        F.coalesce(F.shiftleft(F.get(hashes, i + 1), 1), F.lit(0)))
        .bitwiseAND(F.lit(buckets - 1)).cast("short"))


def word_hashes(texts: DataFrame, text: str) -> DataFrame:
    """``row``, the whole input row, its ``words`` and their ``hashes``."""
    return (texts.select(F.struct("*").alias("row"), words_of(F.col(text)).alias("words"))
            .withColumn("hashes", once(F.transform("words", lambda word: F.xxhash64(word)))))


def likelihood_weights(corpus: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
                       key: str = "doc_id", text: str = "text") -> Column:
    """Weight of every bucket, as one constant array: the log of its share in
    trusted texts over its share in ``corpus``.  Both are drawn together by a prior
    count, so a rare pair says little and a text isn't judged by its own pairs.  It
    grows with the texts, so that the weights don't depend on how many there are.

    ``trusted`` holds the keys of trusted texts.  They and the corpus are counted
    whole.  The corpus is counted where it lies; texts meet the keys as two bytes a
    word, whatever their number.  Only the counts of ``buckets`` buckets reach the
    driver.  ``buckets`` is a power of two, 32,768 at most.
    """
    keys = trusted.select(F.col(key).alias("key")).where("key IS NOT NULL").distinct()
    grams = (word_hashes(corpus, text)
             .select(F.col(f"row.`{key}`").alias("key"),
                     once(buckets_of(F.col("hashes"), buckets)).alias("grams")))

    def counts(texts: DataFrame) -> list[int]:
        found = [0] * buckets
        for gram, n in texts.select(F.explode("grams").alias("gram")).groupBy("gram").count().collect():
            found[gram] = n
        return found

    raw, target = counts(grams), counts(grams.join(keys.hint("merge"), "key", "left_semi"))
    part = sum(target) / max(sum(raw), 1)
    prior = max(PRIOR_SHARE * sum(target), 1e-9)
    weights = (f"{math.log((t + prior) / (r * part + prior)):.5f}"
               for t, r in zip(target, raw))
    return F.split(F.lit(",".join(weights)), ",").cast("array<double>")


def quality_rules(texts: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO,
                  buckets: int = BUCKETS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every text by counts and by its likelihood under trusted texts, whose
    keys ``trusted`` holds.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in runs of three
    that occur twice or more in the text), ``base_failed`` (under 50 words, or over
    half of them in repeated runs), ``likelihood_ratio`` and ``kept``.  Columns of
    those names are replaced; every row is judged by itself and stays, a null text
    as an empty one.
    """
    weights = likelihood_weights(texts, trusted, buckets, key=key, text=text)
    body = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(NOT_SPACE))

    # Equal runs lie side by side once they are sorted, each with its position.
    def same(run: Column, at: Column) -> Column:
        return F.coalesce(run["hash"] == F.get("sorted", at)["hash"], F.lit(False))

    judged = (word_hashes(texts, text)
              .withColumn("runs", F.transform(
                  F.slice("hashes", 3, F.greatest(F.size("hashes") - 2, F.lit(0))),
                  lambda x, i: x.bitwiseXOR(
                      F.shiftleft(F.get("hashes", i + 1), 1)
                      .bitwiseXOR(F.shiftleft(F.get("hashes", i), 2)))))
              .withColumn("sorted", F.when(
                  F.size(F.array_distinct("runs")) < F.size("runs"),
                  F.sort_array(F.transform("runs", lambda x, i: F.struct(
                      x.alias("hash"), i.alias("at"))))))
              .withColumn("repeated", F.sort_array(F.transform(
                  F.filter("sorted", lambda x, i: same(x, i + 1) | same(x, i - 1)),
                  lambda x: x["at"])))
              .withColumn("grams", buckets_of(F.col("hashes"), buckets))
              .withColumn("lines", lines))
    covered = F.transform("repeated", lambda at, i: F.least(
        F.lit(3), F.coalesce(F.get("repeated", i + 1) - at, F.lit(3))))
    total = F.aggregate("grams", F.lit(0.0), lambda sum_, gram: sum_ + F.get(weights, gram))
    repeats = F.aggregate(covered, F.lit(0), lambda sum_, n: sum_ + n)
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(repeats, F.lit(0))}
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    added = [*measures, "base_failed", "likelihood_ratio", "kept"]
    return (judged.select("row", *[value.cast("long").alias(name)
                                   for name, value in measures.items()],
                          once(F.coalesce(total / F.nullif(F.size("grams"), F.lit(0)), F.lit(0.0)))
                          .alias("likelihood_ratio"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("likelihood_ratio") >= least_ratio))
            .select(*[f"row.`{c}`" for c in texts.columns if c not in added], *added))

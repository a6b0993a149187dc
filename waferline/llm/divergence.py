"""How far the sources of a language differ in their words.

Every source is a distribution over the terms of its language.  Two sources are
compared by a task of their own: it merges their sorted arrays of term ids, finds the
shared terms by searching the shorter array in the longer one, and prices shared,
one-sided and absent terms in both directions.  The vocabulary is dealt into blocks, so
that no array grows with it.

All figures are whole numbers, so results don't depend on the order of sums.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.llm.similar import stored

# Letters in UTF-8: those of ASCII in lower case, and every byte of any other character.
TERM = re.compile(rb"[a-z\x80-\xff]+")
LEAST_DOCS = 3
WHOLE = 1_000_000_000
MOST_TERMS = 200
# Terms counted by a worker before it hands them on, and rows of a vocabulary block.
COUNTED_TERMS, BLOCK_ROWS = 500_000, 1_000_000
# Counts below this can be multiplied by WHOLE in 64 bits.
NARROW = 9_000_000_000
GROUP = ["lang", "source"]


def term_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of every term in every group of
    ``lang`` and ``source``.  Every group has a row with the empty term, which no text
    holds, so that groups without terms are known too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in counts.items():
                terms = [b"", *n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *n.values()], pa.int64()),
                     pa.array([docs[term] for term in terms], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*[column.to_pylist() for column in batch.columns]):
                n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                terms = TERM.findall(text.encode().lower())
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in counts.values()) > COUNTED_TERMS:
                yield from flush()
        yield from flush()

    rows = texts.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in (("lang", "lang"), ("source", "source"), (text, "text"))])
    return (rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share of its total, in billionths, rounded down, plus one."""
    wide = lambda column: column.cast("decimal(25,0)")
    return 1 + F.when(count < NARROW, F.call_function("div", (count + 1) * WHOLE, total + terms)).otherwise(
        F.call_function("div", wide(count + 1) * WHOLE, wide(total + terms)))


def price(p, q):
    """What a share ``p`` costs where ``q`` was expected."""
    return (p - q) * (p - q) // q


def price_column(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def merge(ours: np.ndarray, our_shares: np.ndarray, our_rest: int, theirs: np.ndarray,
          their_shares: np.ndarray, their_rest: int) -> tuple[int, int, int]:
    """Merge two sorted arrays of distinct term ids with their shares; ``*_rest`` is the
    share of a term that a source lacks.  Returns how many terms either has, and what
    they cost in each direction."""
    if len(ours) > len(theirs):
        n, back, forth = merge(theirs, their_shares, their_rest, ours, our_shares, our_rest)
        return n, forth, back
    at = np.searchsorted(theirs, ours)
    shared = np.zeros(len(ours), bool)
    inside = at < len(theirs)
    shared[inside] = theirs[at[inside]] == ours[inside]
    alone = np.ones(len(theirs), bool)
    alone[at[shared]] = False
    p = np.concatenate([our_shares, np.full(alone.sum(), our_rest, np.int64)])
    q = np.concatenate([np.full(len(ours), their_rest, np.int64), their_shares[alone]])
    q[:len(ours)][shared] = their_shares[at[shared]]
    return len(p), int(price(p, q).sum()), int(price(q, p).sum())


def compared_pairs(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """Every ordered pair of a language's sources: ``lang``, ``source``, ``item`` (the
    other source) and ``value``, the cost of all terms.

    ``groups`` has each group's ``total`` and its language's number of ``terms``;
    ``terms`` has a row per group and ``term`` that it holds, with its ``share``.
    """
    blocks = max(1, -(-terms.count() // BLOCK_ROWS))
    place = Window.partitionBy("lang", "block").orderBy("term")
    terms = (terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
             .select(*GROUP, "block", F.dense_rank().over(place).alias("id"), "share"))
    rest = groups.select(*GROUP, "terms", share(F.lit(0), F.col("total"), F.col("terms")).alias("rest"))
    other = rest.select("lang", F.col("source").alias("b"), F.col("rest").alias("rest_b"))
    pairs = (rest.withColumnsRenamed({"source": "a", "rest": "rest_a"}).join(other, "lang")
             .where("a < b"))
    arrays = stored(terms.groupBy(*GROUP, "block")
                    .agg(F.array_sort(F.collect_list(F.struct("id", "share"))).alias("held"))
                    .select(*GROUP, "block", F.col("held.id").alias("ids"),
                            F.col("held.share").alias("shares")), "term-arrays")
    columns = ["lang", "a", "b", "block", "rest_a", "rest_b", "ids", "shares"]
    side = lambda name: (pairs.select("lang", "a", "b", "rest_a", "rest_b")
                         .join(arrays.withColumnRenamed("source", name), ["lang", name])
                         .select(*columns).toDF(*columns))
    fields = ["lang", "a", "b", "n", "forth", "back"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        known = (left if len(left) else right).slice(0, 1).to_pylist()[0]
        held = [part for table in (left, right) for part in (
            (table["ids"][0].values.to_numpy(), table["shares"][0].values.to_numpy()) if len(table)
            else (np.zeros(0, np.int32), np.zeros(0, np.int64)))]
        found = merge(*held[:2], known["rest_a"], *held[2:], known["rest_b"])
        row = {**known, **dict(zip(fields[3:], found))}
        return pa.table({name: [row[name]] for name in fields})

    key = ["lang", "a", "b", "block"]
    merged = (side("a").groupBy(*key).cogroup(side("b").groupBy(*key))
              .applyInArrow(run, "lang string, a string, b string, n long, forth long, back long")
              .groupBy("lang", "a", "b").agg(*[F.sum(c).alias(c) for c in fields[3:]]))
    absent = F.col("terms") - F.coalesce("n", F.lit(0))
    cost = lambda found, p, q: (F.coalesce(found, F.lit(0))
                                + absent * price_column(F.col(p), F.col(q))).alias("value")
    both = F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item"), cost("forth", "rest_a", "rest_b")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item"), cost("back", "rest_b", "rest_a")))
    return (pairs.join(merged, ["lang", "a", "b"], "left")
            .select("lang", F.explode(both).alias("pair")).select("lang", "pair.*"))


def source_divergence(texts: DataFrame, text: str = "text") -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    A term is a run of letters, ASCII ones in lower case; a language keeps those in at
    least three of its documents.  Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``.  Part ``pair`` has every other source of the language;
    part ``term`` the 200 terms that most exceed their share in the language.  Ranks
    go by value, ties by item.

    A null text, language or source counts as empty.  Repeated rows count each.  Groups
    without a kept term are compared too; an empty table gives no rows.  Columns other
    than ``lang``, ``source`` and the text are not read.
    """
    term = Window.partitionBy("lang", "term")
    counts = stored(term_counts(texts, text).withColumns(
        {"docs": F.sum("docs").over(term), "lang_n": F.sum("n").over(term),
         "once": F.when(F.row_number().over(term.orderBy("source")) == 1, 1)})
        .where((F.col("docs") >= LEAST_DOCS) | (F.col("term") == "")).drop("docs"), "term-counts")
    held = counts.where("term != ''")
    languages = held.groupBy("lang").agg(F.count("once").alias("terms"), F.sum("n").alias("lang_total"))
    groups = stored(counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
                    .join(languages, "lang", "left").na.fill(0), "groups")
    shares = held.join(groups, GROUP).withColumn(
        "share", share(F.col("n"), F.col("total"), F.col("terms")))
    # Without kept terms there is nothing to differ in, and no share to compute.
    none = groups.where("terms = 0")
    others = none.select("lang", F.col("source").alias("item"))
    pairs = (compared_pairs(groups.where("terms > 0"), shares).select(*GROUP, "item", "value")
             .union(none.join(others, "lang").where("source != item")
                    .select(*GROUP, "item", F.lit(0).cast("long").alias("value"))))
    expected = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = (shares.withColumn("expected", expected).where("share > expected")
             .select(*GROUP, F.col("term").alias("item"),
                     price_column(F.col("share"), F.col("expected")).alias("value")))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select(*GROUP, F.lit(part).alias("part"), "item", "value",
                                            F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").union(ranked(terms, "term").where(F.col("rank") <= MOST_TERMS))


# Reference SQL (DuckDB dialect), used by the tests.

SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM documents
),
w AS (SELECT doc, lang, source, unnest(words) AS term FROM d),
kept AS (SELECT lang, term FROM w GROUP BY 1, 2 HAVING count(DISTINCT doc) >= 3),
v AS (SELECT lang, count(*) AS v FROM kept GROUP BY 1),
g AS (SELECT DISTINCT lang, source, false AS whole FROM d
      UNION ALL SELECT DISTINCT lang, '', true FROM d),
c AS (SELECT lang, source, false AS whole, term, count(*) AS n FROM w GROUP BY 1, 2, 4
      UNION ALL SELECT lang, '', true, term, count(*) FROM w GROUP BY 1, 4),
full_counts AS (
    SELECT g.lang, g.source, g.whole, k.term, coalesce(c.n, 0)::HUGEINT AS n
    FROM g JOIN kept k USING (lang) LEFT JOIN c USING (lang, source, whole, term)
),
p AS (
    SELECT f.*, 1 + (1000000000 * (n + 1)) // (sum(n) OVER (PARTITION BY lang, source, whole) + v.v)::HUGEINT AS p
    FROM full_counts f JOIN v USING (lang)
),
pairs AS (
    SELECT a.lang, a.source, b.source AS item,
           coalesce((SELECT sum(((x.p - y.p) * (x.p - y.p)) // y.p) FROM p x JOIN p y USING (lang, term)
                     WHERE NOT x.whole AND NOT y.whole AND x.lang = a.lang AND x.source = a.source
                       AND y.source = b.source), 0)::BIGINT AS value
    FROM g a JOIN g b USING (lang) WHERE NOT a.whole AND NOT b.whole AND a.source <> b.source
),
terms AS (
    SELECT x.lang, x.source, x.term AS item, (((x.p - y.p) * (x.p - y.p)) // y.p)::BIGINT AS value
    FROM p x JOIN p y USING (lang, term) WHERE NOT x.whole AND y.whole AND x.n > 0 AND x.p > y.p
),
r AS (
    SELECT lang, source, 'pair' AS part, item, value,
           row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank FROM pairs
    UNION ALL
    SELECT lang, source, 'term', item, value,
           row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) FROM terms
)
SELECT lang, source, part, item, value, rank::INTEGER AS rank FROM r WHERE part = 'pair' OR rank <= 200
"""

"""Find texts that share most of their word runs, by MinHash banding.

A text stands for the set of its runs of five words.  Texts whose sets overlap
enough agree in at least one band of MinHash values with the chosen recall; every
pair found that way is then verified on the whole sets.

Texts of the same words are represented by one of them.  All others that share a
bucket are compared with each other, each pair in the first band that both share:
in small buckets pair by pair, in large ones block by block.  A block returns how
many links each text has and what it is connected to, not the links themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from waferline.llm.textarrays import Slice, mix, run_hashes, slices, word_hashes, words
from waferline.session import work_dir

RUN_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
MOST_HASHES = 128
# Texts compared with as many others in one task.
BLOCK_TEXTS = 1000
# Up to so many texts in a bucket are compared pair by pair.
FEW_TEXTS = 8
# Runs counted at a time when a block's texts are compared.
RUNS_AT_ONCE = 4096


def choose_bands(similarity: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows that find a pair of this similarity with this recall: the
    most rows, and so the fewest chance pairs, that ``most`` hashes allow."""
    def bands(rows: int) -> int:
        return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))

    rows = max((r for r in range(1, 32) if r * bands(r) <= most), default=1)
    return bands(rows), rows


def word_runs(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's runs, and each text's first one.  A text of fewer
    words than a run has one hash for all of them."""
    found = words(part)
    hashes = word_hashes(part, found)
    counts = np.diff(found.first)
    sizes = np.where(counts >= RUN_WORDS, counts - RUN_WORDS + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], sizes)
    every = run_hashes(np.append(hashes, np.zeros(RUN_WORDS, np.uint64)), RUN_WORDS)
    runs = every[at] if len(at) else every[:0]
    for text in np.flatnonzero((counts > 0) & (counts < RUN_WORDS)):
        own = hashes[found.first[text]:found.first[text + 1]]
        runs[first[text]] = run_hashes(own, len(own))[0]
    return runs, first


def signer(bands: int, rows: int, seed: int = 11):
    """Function of a text: a key of all its runs in order, then one per band; none
    for a text without words."""
    factors = np.random.default_rng(seed).integers(0, 1 << 63, bands * rows, np.uint64) * 2 + 1

    def sign(part: Slice) -> list[list[int] | None]:
        runs, first = word_runs(part)
        filled = np.flatnonzero(np.diff(first))
        if not len(filled):
            return [None] * (len(first) - 1)
        starts = first[filled]
        order = np.arange(len(runs)) - np.repeat(starts, np.diff(first)[filled])
        keys = [np.add.reduceat(mix(runs + order.astype(np.uint64)), starts)]
        for band in range(bands):
            key = np.full(len(filled), band, np.uint64)
            for factor in factors[band * rows:(band + 1) * rows]:
                key = mix(key ^ np.minimum.reduceat(runs * factor, starts))
            keys.append(key)
        out: list[list[int] | None] = [None] * (len(first) - 1)
        for text, row in zip(filled.tolist(), np.column_stack(keys).view(np.int64).tolist()):
            out[text] = row
        return out

    @F.arrow_udf(ArrayType(LongType()))
    def signature(texts: pa.Array) -> pa.Array:
        found = [row for part in slices(texts) for row in sign(part)]
        return pa.array(found, pa.list_(pa.int64()))

    return signature


def run_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity of two texts' sets of word runs."""
    @F.arrow_udf(DoubleType())
    def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
        def sets(texts: pa.Array) -> list[np.ndarray]:
            out = []
            for part in slices(texts):
                runs, first = word_runs(part)
                out += [np.unique(runs[x:y]) for x, y in zip(first, first[1:])]
            return out

        both = [(x, y, len(np.intersect1d(x, y, assume_unique=True)))
                for x, y in zip(sets(a), sets(b))]
        return pa.array([n / max(len(x) + len(y) - n, 1) for x, y, n in both], pa.float64())

    return jaccard(left, right)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that what
    follows neither repeats it nor depends on one executor."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``a``-``b`` links: each node but a component's
    smallest, with that one: ``node``, ``root``.

    Every round hangs each node's neighbours on the smallest of them, first those
    above it and then those below, until nothing changes.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")

    # The larger end comes first.
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a <> b").distinct()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        above = (smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
        up = edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a").select("a", "least")
        down = smallest(above.union(up.toDF("a", "b")).distinct())
        edges = stored(down.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(down.select("a", "least")).where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now


def common_runs(sets: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """How many runs each of the texts ``rows`` has in common with every text."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, run, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A run that a single text has is common to none.
    place = np.cumsum(count > 1) - 1
    order = np.flatnonzero(count[run] > 1)
    order = order[np.argsort(place[run[order]], kind="stable")]
    owner, run = owner[order], place[run[order]]
    common = np.zeros((len(rows), len(sets)), np.float32)
    for start in range(0, int(run[-1]) + 1 if len(run) else 0, RUNS_AT_ONCE):
        x, y = np.searchsorted(run, [start, start + RUNS_AT_ONCE])
        held = np.zeros((len(sets), RUNS_AT_ONCE), np.float32)
        held[owner[x:y], run[x:y] - start] = 1
        common += held[rows] @ held.T
    return common


def connected(alike: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest of the ``nodes`` that each is connected to, by a symmetric matrix."""
    roots, left = nodes.copy(), alike.any(axis=1)
    while left.any():
        reached, new = np.zeros(len(nodes), bool), np.zeros(len(nodes), bool)
        new[np.argmax(left)] = True
        while new.any():
            reached |= new
            new = alike[new].any(axis=0) & ~reached
        roots[reached] = nodes[reached].min()
        left &= ~reached
    return roots


def _compare_in_blocks(placed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``node``, ``root`` and ``links`` of the texts in large buckets, once for each
    pair of blocks in which a text has links.

    A bucket's texts are dealt into blocks, and every pair of blocks is compared in a
    group of its own.  A link counts once for each copy of the other text.
    """
    def compare(found: pa.Table) -> pa.Table:
        nodes, block = found["node"].to_numpy(), found["block"].to_numpy()
        band, keys = found["band"][0].as_py(), np.array(found["keys"].to_pylist(), np.int64)
        # Two blocks are compared with each other, a single one with itself.
        open_ = (block[:, None] != block) if found["low"][0] != found["high"][0] \
            else ~np.eye(len(nodes), dtype=bool)
        for earlier in keys.T[:band]:
            open_ &= earlier[:, None] != earlier
        # Rows that cover every open pair: texts with many, and those of the pairs left.
        many = 2 * open_.sum(axis=1) > len(nodes)
        rows = np.flatnonzero(many | (open_ & ~many).any(axis=1))
        alike = np.zeros(open_.shape, bool)
        if len(rows):
            sets = [np.unique(runs[x:y]) for runs, first in map(word_runs, slices(found["text"]))
                    for x, y in zip(first, first[1:])]
            sizes = np.array([len(x) for x in sets])
            common = common_runs(sets, rows).astype(float)
            alike[rows] = common / (sizes[rows, None] + sizes - common) >= similarity
            alike = (alike | alike.T) & open_
        links = alike @ found["copies"].to_numpy().astype(float)
        return pa.table({"node": nodes, "root": connected(alike, nodes),
                         "links": links.astype(np.int64)}).filter(pa.array(links > 0))

    blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return (placed.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
            .withColumn("other", other)
            .select("bucket", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"),
                    "node", "block", "band", "keys", "copies")
            .join(texts, "node").groupBy("bucket", "low", "high")
            .applyInArrow(compare, "node long, root long, links long"))


def _compare_pairs(placed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``node``, ``root`` and ``links`` of the texts in small buckets: for each similar
    pair a row for either text, with the number of the other's copies."""
    left, right = (placed.select("bucket", "band", F.col("node").alias(name),
                                 F.col("keys").alias(f"{name}_keys"),
                                 F.col("copies").alias(f"{name}_copies")) for name in "ab")
    first = F.array_position(F.zip_with("a_keys", "b_keys", lambda x, y: x == y), True) - 1
    pairs = (left.join(right.drop("band"), "bucket").where("a < b").where(first == F.col("band"))
             .select("a", "b", "a_copies", "b_copies"))
    found = (pairs.join(texts.toDF("b", "right"), "b").join(texts.toDF("a", "left"), "a")
             .withColumn("similarity", run_similarity(F.col("left"), F.col("right")))
             .where(F.col("similarity") >= similarity))
    ends = [F.struct(F.col(x).alias("node"), F.col(y).alias("root"),
                     F.col(f"{y}_copies").alias("links")) for x, y in ("ab", "ba")]
    return found.select(F.inline(F.array(*ends)))


def near_duplicates(texts: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every text: ``key``, ``class_id`` (the smallest key in it) and
    ``n_links``.

    Texts are in one class if a chain of similar pairs connects them.  ``n_links``
    counts the texts that a text is similar to, copies included; it is 0 for a text
    that resembles no other, which includes null and blank texts.  Repeated keys
    share a row each.
    """
    bands, rows = choose_bands(similarity, recall)
    plain = texts.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = stored(plain.select("doc", signer(bands, rows)("text").alias("keys")), "signatures")
    member = signed.select("doc", F.get("keys", 0).alias("node"))

    # One text for each content, in a bucket per band.
    nodes = stored(signed.where("keys IS NOT NULL").groupBy(F.get("keys", 0).alias("node")).agg(
        F.min("doc").alias("first"), F.count("*").alias("copies"),
        F.first(F.slice("keys", 2, bands)).alias("keys")), "contents")
    placed = nodes.select("node", F.posexplode("keys").alias("band", "bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(placed.join(shared, "bucket").join(nodes.select("node", "keys", "copies"),
                                                           "node"), "buckets")
    met = nodes.join(shared.select("node").distinct(), "node", "left_semi")
    bodies = stored(plain.join(met.select(F.col("first").alias("doc")), "doc", "left_semi")
                    .select(F.get(signer(0, 0)("text"), 0).alias("node"), "text")
                    .dropDuplicates(["node"]), "texts")

    few = F.col("n") <= FEW_TEXTS
    found = stored(_compare_pairs(shared.where(few), bodies, similarity)
                   .union(_compare_in_blocks(shared.where(~few), bodies, similarity)), "links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = (nodes.select("node", "first", "copies")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    classes = linked.groupBy("root").agg(F.min("first").alias("class_id"))
    linked = linked.join(classes, "root").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (member.join(linked, "node", "left")
            .select(F.col("doc").alias(key), F.coalesce("class_id", "doc").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))

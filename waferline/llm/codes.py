"""Compress vectors to short codes: one index into a small codebook for each part.

The codebooks are learnt by Lloyd's rounds in whole numbers.  Vectors are held in
blocks, and each block keeps a cover tree of every part position: a node covers the
points of its subtree, which lie side by side, so that running sums give the total of
any subtree.  If a node's nearest entry is nearer than the next by more than the width
of the node, the triangle inequality gives it the whole subtree.  Only other nodes are
opened, down to leaves, whose points are compared one by one.

The trees are built once and stored.  Each round reads them, and only the totals of the
codebooks' entries reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.llm.similar import stored
from waferline.operators.common import null_safe_join
from waferline.sources.warehouse import session_conf

SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2
# Vectors of a block, points of a leaf, and points compared at once.
BLOCK, LEAF, AT_ONCE = 4096, 48, 8192
# Blocks that a worker holds at once.
BLOCKS_READ = 8
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Forest(NamedTuple):
    """The cover trees of a block, one per part position.

    ``points`` lie in tree order and ``place`` tells each one's position, counted
    through all parts.  A node holds the points from ``begin`` to ``end``; the first is
    its centre.  Its ``n_children`` nodes start at ``child``.
    """
    points: np.ndarray
    place: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    child: np.ndarray
    n_children: np.ndarray
    radius: np.ndarray


TYPES = Forest(*[np.int64] * 6, np.float64)


def plant(parts: np.ndarray) -> Forest:
    """Cover trees of ``parts``, an array by part, vector and component.

    Children halve the reach of their parent.  Each starts at a point that no earlier
    child covers, so centres lie apart by more than that reach.
    """
    n_parts, n, width = parts.shape
    points = parts.reshape(-1, width)
    place = np.arange(len(points))
    nodes = [[part * n, (part + 1) * n, 0, 0, 0.0] for part in range(n_parts)]
    for node in nodes:  # grows while it is read
        begin, end = node[:2]
        rest = place[begin:end]
        away = ((points[rest] - points[rest[0]]) ** 2).sum(1)
        node[4] = radius = float(away.max()) ** 0.5
        if end - begin <= LEAF or not radius:
            continue
        node[2], order, reach = len(nodes), [], away.max() / 4
        while len(rest):
            near = away <= reach
            order.append(rest[near])
            nodes.append([begin, begin + len(order[-1]), 0, 0, 0.0])
            begin += len(order[-1])
            node[3] += 1
            rest = rest[~near]
            if len(rest):
                away = ((points[rest] - points[rest[0]]) ** 2).sum(1)
        place[node[0]:end] = np.concatenate(order)
    return Forest(points[place], place, *[np.array(column, kind) for column, kind
                                          in zip(zip(*nodes), TYPES[2:])])


def nearest(points: np.ndarray, part: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each point's nearest entry in the codebook of its part (the lowest, if several),
    its squared distance, and that of the next."""
    found = [np.zeros(len(points), np.int64) for _ in range(3)]
    for at in range(0, len(points), AT_ONCE):
        rows = slice(at, at + AT_ONCE)
        away = np.zeros((len(part[rows]), books.shape[1]), np.int64)
        for i in range(books.shape[2]):
            away += (points[rows, i, None] - books[part[rows], :, i]) ** 2
        every = np.arange(len(away))
        entry = away.argmin(1)
        found[0][rows], found[1][rows] = entry, away[every, entry]
        away[every, entry] = np.iinfo(np.int64).max
        found[2][rows] = away.min(1)
    return tuple(found)


def spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``begin``, one range after the other."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())


def assign(forest: Forest, books: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Give every point to its nearest entry: ranges of points, as ``begin``, ``end``,
    ``part`` and ``entry``."""
    n = len(forest.points) // len(books)
    open_ = np.arange(len(books))
    while len(open_):
        begin, end = forest.begin[open_], forest.end[open_]
        part = begin // n
        entry, away, next_ = nearest(forest.points[begin], part, books)
        # A little more than the width, for what rounding may take off the roots.
        clear = np.sqrt(next_.astype(float)) - np.sqrt(away.astype(float)) > (
            2 * forest.radius[open_] * (1 + 1e-9) + 1e-6 * (1 + np.sqrt(away.astype(float)) * 1e-3))
        yield begin[clear], end[clear], part[clear], entry[clear]
        leaf = ~clear & (forest.n_children[open_] == 0)
        single = spans(begin[leaf], (end - begin)[leaf])
        yield single, single + 1, single // n, nearest(forest.points[single], single // n, books)[0]
        inner = open_[~clear & ~leaf]
        open_ = spans(forest.child[inner], forest.n_children[inner])


def entry_totals(forest: Forest, books: np.ndarray) -> np.ndarray:
    """Sums and number of the points of every entry, by part, entry and component."""
    running = np.zeros((len(forest.points) + 1, books.shape[2] + 1), np.int64)
    np.cumsum(forest.points, axis=0, out=running[1:, :-1])
    running[:, -1] = np.arange(len(running))
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for begin, end, part, entry in assign(forest, books):
        np.add.at(totals, (part, entry), running[end] - running[begin])
    return totals


def encode(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries by vector and part, and every vector's squared distance to them."""
    entries = np.zeros(len(forest.points), np.int64)
    for begin, end, _, entry in assign(forest, books):
        entries[spans(begin, end - begin)] = np.repeat(entry, end - begin)
    n = len(entries) // len(books)
    lost = ((forest.points - books[np.arange(len(entries)) // n, entries]) ** 2).sum(1)
    codes, errors = np.zeros_like(entries), np.zeros_like(lost)
    codes[forest.place], errors[forest.place] = entries, lost
    return codes.reshape(len(books), n).T, errors.reshape(len(books), n).sum(0)


def is_complete(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf"))) & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as whole numbers, by part, vector and component."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)
    return scaled.reshape(len(vectors), parts, -1).swapaxes(0, 1)


def plant_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors with their trees; every array as bytes."""
    ids, tag = vectors.schema["id"].dataType, vectors.schema["tag"].dataType
    names = ["ids", "tags", *Forest._fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = batch.slice(at, BLOCK)
                held = np.array(block.column(2).flatten()).reshape(len(block), -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.column(0).to_pylist()], pa.list_(batch.schema.field(0).type)),
                     pa.array([block.column(1).to_pylist()], pa.list_(batch.schema.field(1).type)),
                     *[pa.array([array.tobytes()], pa.binary())
                       for array in plant(whole_numbers(held, parts))]], names)

    schema = T.StructType([T.StructField("ids", T.ArrayType(ids)), T.StructField("tags", T.ArrayType(tag)),
                           *[T.StructField(name, T.BinaryType()) for name in Forest._fields]])
    return vectors.select("id", "tag", "vector").mapInArrow(run, schema)


def forests(batch: pa.RecordBatch, width: int) -> Iterator[Forest]:
    columns = [batch.column(batch.schema.get_field_index(name)) for name in Forest._fields]
    for row in zip(*columns):
        points, *rest = [np.frombuffer(x.as_buffer(), kind) for x, kind in zip(row, TYPES)]
        yield Forest(points.reshape(-1, width), *rest)


def learn(blocks: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks after some rounds.  An entry becomes the mean of its points, rounded
    down; one without points stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for forest in forests(batch, books.shape[2]):
                totals += entry_totals(forest, books)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.flat[used])], ["cell", "total"])

    for _ in range(rounds):
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        # As many rows as the codebooks have numbers.
        for cell, total in (blocks.mapInArrow(run, "cell long, total long").groupBy("cell")
                            .agg(F.sum("total")).collect()):
            totals.flat[cell] = total
        count = totals[..., -1:]
        books = np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), books)
    return books


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Code every vector by the nearest entries of learnt codebooks.

    Components are scaled to whole numbers, and vectors cut into ``parts`` equal parts,
    each with a codebook that starts as that part of the vectors with the smallest
    keys.  Returns the key, ``code`` (two hex digits a part), ``error`` (the squared
    distance to what the code stands for), ``label_error`` (that of all vectors with
    the same label, nulls together) and ``codebooks_sha256``.

    Vectors that are null, or hold a null or non-finite component, are left out.  The
    length must be a multiple of ``parts``, and components below two million.  Equal
    distances go to the lower entry.  Repeated rows stay; other columns are left out,
    whatever their names; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(is_complete(vector)).select(
        F.col(key).alias("id"), F.col(label).alias("tag"), F.col(vector).alias("vector"))
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    books = (whole_numbers(np.array([row.vector for row in first]), parts) if first
             else np.zeros((parts, 1, 1), np.int64))
    blocks = stored(plant_blocks(rows, parts), "vector-trees")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, forest in enumerate(forests(batch, books.shape[2])):
                codes, errors = encode(forest, books)
                digits = codes.astype(np.uint8).tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at].values, batch.column(1)[at].values,
                     pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]),
                     pa.array(errors)], ["id", "tag", "code", "error"])

    with session_conf(spark, BATCH, str(BLOCKS_READ)):
        books = learn(blocks, books, rounds)
        schema = T.StructType([*rows.schema.fields[:2], T.StructField("code", T.StringType()),
                               T.StructField("error", T.LongType())])
        coded = stored(blocks.mapInArrow(run, schema), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy("tag").agg(F.sum("error").alias("label_error"))
    return null_safe_join(coded, by_label, ["tag"]).select(
        F.col("id").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

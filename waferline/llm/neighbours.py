"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by a fast pseudo-random rotation (random signs and Hadamard
transforms) and hashed to the signed axis that it then lies nearest to.  Near
vectors share an axis more often than distant ones.  Each table takes two rotations
together: a cell holds the vectors with the same axis in both, which is one in many
thousands.  A query looks up its nearest cells in every table, and the vectors found
there are ranked by their exact distance.

The cells of one first axis are compared in one group, so that a query is sent once
for all of them.  Larger tables deal them into more groups by the second axis, and a
group that still has too many vectors or queries is split on both sides.

A query that finds too few vectors that way is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waferline.llm.similar import stored

TABLES = 24
PROBES = 320
TURNS = 3
# Axes of a rotation from which a query's cells are taken.
AXES_TRIED = 32
# Vectors or queries in a group, and queries compared at a time.
GROUP_ROWS = 10_000
QUERIES_AT_ONCE = 1000
# Groups by the second axis, at most.
MOST_SLICES = 128


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, width // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                     axis=2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, rotation: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The signed axes nearest to each vector in a rotation, and how far each falls
    short of the nearest: axis ``i`` is ``2 * i``, its opposite ``2 * i + 1``."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    signs = np.random.default_rng([seed, rotation, width]).choice([-1.0, 1.0], (TURNS, width))
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    for sign in signs:
        turned = hadamard(turned * sign)
    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :AXES_TRIED]
    along = np.take_along_axis(turned, axes, axis=1)
    return 2 * axes + (along < 0), np.abs(along[:, :1]) - np.abs(along)


def nearest_cells(vectors: np.ndarray, table: int, probes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First and second axis of the ``probes`` cells nearest to each vector."""
    first, short = nearest_axes(vectors, 2 * table, seed)
    second, short_too = nearest_axes(vectors, 2 * table + 1, seed)
    if probes == 1:
        return first[:, :1], second[:, :1]
    total = (short ** 2)[:, :, None] + (short_too ** 2)[:, None, :]
    best = np.argsort(total.reshape(len(vectors), -1), axis=1, kind="stable")[:, :probes]
    one, two = np.divmod(best, second.shape[1])
    return np.take_along_axis(first, one, axis=1), np.take_along_axis(second, two, axis=1)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v`` of the vectors that have a direction: not null, not zero,
    every component finite."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull())
            .where(finite & F.exists("v", lambda x: x != 0)))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    values = np.asarray(pc.list_flatten(column), np.float64)
    return values.reshape(size, -1)


def signatures(vectors: DataFrame, tables: int, probes: int, seed: int, slices: int,
               keep: tuple[str, ...] = ("id", "v")) -> DataFrame:
    """Each vector once for every ``bucket`` that holds some of its cells, with their
    second ``axes``.  The width is part of the bucket, so vectors of different widths
    never meet."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = _matrix(rows.column(1), len(rows))
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit = unit / np.sqrt((unit * unit).sum(axis=1, keepdims=True))
                for table in range(tables):
                    first, second = nearest_cells(unit, table, probes, seed)
                    bucket = (((int(size) * tables + table) * 4 * int(size) + first) * slices
                              + second % slices).ravel()
                    row, axes = np.repeat(np.arange(len(rows)), first.shape[1]), second.ravel()
                    order = np.lexsort((axes, bucket, row))
                    row, bucket, axes = row[order], bucket[order], axes[order]
                    starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (bucket[1:] != bucket[:-1])])
                    held = rows.select(list(keep)).take(pa.array(row[starts]))
                    lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(axes)], pa.int32()),
                                                     pa.array(axes, pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [*held.columns, pa.array(bucket[starts], pa.int64()), lists],
                        [*keep, "bucket", "axes"])

    kinds = {"id": "long", "v": vectors.schema["v"].dataType.simpleString()}
    columns = "".join(f"{name} {kinds[name]}, " for name in keep)
    return vectors.select("id", "v").mapInArrow(run, f"{columns}bucket long, axes array<int>")


def _by_axis(lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """The rows whose list holds an axis, for each axis."""
    rows, axes = (np.asarray(part) for part in (pc.list_parent_indices(lists), pc.list_flatten(lists)))
    order = np.argsort(axes, kind="stable")
    found, starts = np.unique(axes[order], return_index=True)
    return dict(zip(found.tolist(), np.split(rows[order], starts[1:])))


def _within(limit: np.ndarray, rough: np.ndarray) -> np.ndarray:
    """Which rough distances may be no more than ``limit``, given their error."""
    return rough <= limit + 1e-9 * (1 + np.abs(limit))


def closest(asked: pa.Table, found: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of ``found`` for each of ``asked`` among those that share one
    of its ``axes``, ties at the end kept."""
    queries, points = _matrix(asked["v"], len(asked)), _matrix(found["v"], len(found))
    squares = (points * points).sum(axis=1)
    cells, rows, columns, roughs = _by_axis(found["axes"].combine_chunks()), [], [], []
    for axis, looking in _by_axis(asked["axes"].combine_chunks()).items():
        here = cells.get(axis)
        if here is None:
            continue
        for start in range(0, len(looking), QUERIES_AT_ONCE):
            some = looking[start:start + QUERIES_AT_ONCE]
            # Squared distance, less the query's own square.
            rough = squares[here] - 2 * queries[some] @ points[here].T
            near = (_within(np.partition(rough, k - 1, axis=1)[:, k - 1:k], rough)
                    if len(here) > k else np.ones(rough.shape, bool))
            row, column = np.nonzero(near)
            rows.append(some[row])
            columns.append(here[column])
            roughs.append(rough[near])
    if not rows:
        return NOTHING_FOUND
    row, column, rough = map(np.concatenate, (rows, columns, roughs))
    order = np.lexsort((rough, row))
    row, column, rough = row[order], column[order], rough[order]
    _, starts, counts = np.unique(row, return_index=True, return_counts=True)
    last = rough[starts + np.minimum(counts, k) - 1]
    near = _within(np.repeat(last, counts), rough)
    row, column = row[near], column[near]
    return pa.table({"query_id": asked["id"].to_numpy()[row], "id": found["id"].to_numpy()[column],
                     "score": np.sqrt(((queries[row] - points[column]) ** 2).sum(axis=1))})


NOTHING_FOUND = pa.table({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64),
                          "score": np.zeros(0)})


def split_groups(asked: DataFrame, points: DataFrame, point_buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``part`` and ``block``: the queries of a crowded bucket are dealt
    into parts and its points into blocks, and every part meets every block.

    There are no more buckets than tables, axes and slices allow, whatever the number
    of vectors, so the crowded ones are broadcast.
    """
    def pieces(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias(name)).where(f"{name} > 1")

    crowded = F.broadcast(stored(pieces(asked.select("bucket"), "parts")
                                 .join(pieces(point_buckets, "blocks"), "bucket", "full"), "crowded"))

    def dealt(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.coalesce(other_count, F.lit(1)).cast("long") - 1)
        return (rows.join(crowded, "bucket", "left")
                .withColumn(own, F.pmod(F.xxhash64("id"), F.coalesce(own_count, F.lit(1)).cast("long")))
                .withColumn(other, F.explode(every)).drop("parts", "blocks"))

    return (dealt(asked, "part", "parts", "block", "blocks"),
            dealt(points, "block", "blocks", "part", "parts"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES,
            probes: int = PROBES, seed: int = 7, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, or all
    if there are fewer.

    Both have ``key`` and ``vector``.  Returns ``query_id``, ``rank`` (from 1),
    the neighbour's ``key`` and ``score``, the Euclidean distance in double
    precision; ties go to the smaller key, and a query never finds its own key.
    Vectors that are null, zero or hold null or non-finite components take no
    part.  Equal vectors are indexed once, so thousands of copies cost no more
    than one; only the ``k + 1`` smallest keys of each can ever be returned.
    """
    everything, asked = usable(vectors, key, vector), usable(queries, key, vector)
    order = Window.partitionBy("v").orderBy("id")
    copies = (everything.withColumn("copy", F.row_number().over(order))
              .where(F.col("copy") <= k + 1)
              .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
              .withColumn("id", F.element_at("ids", 1)))
    slices = min(MOST_SLICES, 1 + vectors.count() // (64 * GROUP_ROWS))
    visits, points = split_groups(
        signatures(asked, tables, probes, seed, slices), signatures(copies, tables, 1, seed, slices),
        signatures(copies, tables, 1, seed, slices, keep=()))

    def compared(asked: DataFrame, points: DataFrame, *group: str) -> DataFrame:
        """The best ``k`` rows of each query in ``asked`` among the points that share
        its ``group``."""
        near = (asked.groupBy(*group).cogroup(points.groupBy(*group))
                .applyInArrow(lambda a, b: closest(a, b, k + 1) if len(a) and len(b) else NOTHING_FOUND,
                              "query_id long, id long, score double"))
        best = Window.partitionBy("query_id").orderBy("score", key)
        return (near.groupBy("query_id", "id").agg(F.min("score").alias("score"))
                .join(copies.select("id", "ids"), "id")
                .select("query_id", "score", F.explode("ids").alias(key))
                .where(F.col("query_id") != F.col(key))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .select("query_id", "rank", key, "score"))

    found = stored(compared(visits, points, "bucket", "part", "block"), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(asked.join(full, "id", "left_anti"), "short")
    if short.isEmpty():
        return found
    blocks = -(-vectors.count() // GROUP_ROWS)
    one_cell = F.array(F.lit(0)).alias("axes")
    every = copies.select("id", "v", F.size("v").alias("width"), one_cell,
                          F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    visits = short.select("id", "v", F.size("v").alias("width"), one_cell, F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    return (found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
            .union(compared(visits, every, "width", "block")))

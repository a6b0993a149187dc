"""Remove long strings that occur more than once, by sorting suffixes.

A string of 400 bytes always holds a block of 100 bytes that is chosen by content.
Blocks that occur once in the corpus rule out most text at little cost.  Around each
other block the text is cut out, as far as a repeated string that holds it can
reach, and equal cut-outs are counted.

Cut-outs that differ are sorted by what follows the start of their block.  Prefix
hashes and binary search give the common extension of two suffixes in a few steps,
which is all that a merge sort needs to compare them.  Neighbours in that order
share the longest extension to the right; what they share to the left is found the
same way.  Where a neighbour does not settle how far the repeat reaches, every
window around the block is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from waferline.llm.similar import stored
from waferline.llm.textarrays import (Slice, inverse_powers, minimisers, mix, prefix_hash,
                                      run_hashes, runs_within, slices, stretch_hash)

LENGTH = 400
BLOCK = 100
REACH = LENGTH - BLOCK  # of a string to the left of its block
# Cut-outs compared in one task.
TASK_CUTS = 4000


def chosen_blocks(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and text of every chosen block of a slice."""
    windows = runs_within(part.offsets, LENGTH)
    if not len(windows):
        return windows, np.zeros(0, np.uint64), windows
    every = run_hashes(part.data, BLOCK)
    starts = np.unique(minimisers(every, windows, REACH + 1))
    return starts, every[starts], np.searchsorted(part.offsets, starts, "right") - 1


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct block of each text, and whether it is there again."""
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for part in slices(batch.column(1)):
            _, key, owner = chosen_blocks(part)
            place = mix(key + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            _, first, count = np.unique(place, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[first].view(np.int64)), pa.array(docs[part.first + owner[first]]),
                 pa.array(count > 1)], ["block", "doc", "again"])


def cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around every repeated block; equal cut-outs of a text share a row."""
    for batch in batches:
        docs, known = batch.column(0).to_numpy(), batch.column(2)
        for part in slices(batch.column(1)):
            starts, key, owner = chosen_blocks(part)
            raw, found = part.data.tobytes(), {}
            repeated = [set(x) for x in known[part.first:part.last].to_pylist()]
            for at, block, text in zip(starts.tolist(), key.view(np.int64).tolist(),
                                       owner.tolist()):
                if block in repeated[text]:
                    low, high = part.offsets[text], part.offsets[text + 1]
                    cut = (text, block, raw[max(low, at - REACH):at], raw[at:min(high, at + LENGTH)])
                    found.setdefault(cut, []).append(at - int(low))
            text, block, left, right = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(block, pa.int64()), pa.array(docs[part.first + np.array(text, np.int64)]),
                 pa.array(left, pa.binary()), pa.array(right, pa.binary()),
                 pa.array(list(found.values()), pa.list_(pa.int64()))],
                ["block", "doc", "left", "right", "starts"])


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray,
                     limit: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share, up to ``limit``."""
    inverse = inverse_powers(len(prefix))
    low, high = np.zeros_like(limit), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = ((prefix[a + middle] - prefix[a]) * inverse[a]
                == (prefix[b + middle] - prefix[b]) * inverse[b])
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, group: np.ndarray, starts: np.ndarray,
                  ends: np.ndarray) -> np.ndarray:
    """Order of the suffixes ``[start, end)`` within each group, by merge sort.

    At every level all suffixes find their place among those of the neighbouring run
    at once, by binary search.
    """
    padded = np.append(data, 0).astype(np.int64)

    def less(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        size_a, size_b = ends[a] - starts[a], ends[b] - starts[b]
        limit = np.where(group[a] == group[b], np.minimum(size_a, size_b), 0)
        shared = common_extension(prefix, starts[a], starts[b], limit)
        next_a = np.where(shared < size_a, padded[starts[a] + shared], -1)
        next_b = np.where(shared < size_b, padded[starts[b] + shared], -1)
        return np.where(group[a] != group[b], group[a] < group[b],
                        (next_a < next_b) | (ties & (next_a == next_b)))

    order, width, place = np.argsort(group, kind="stable"), 1, np.arange(len(group))
    while width < len(order):
        run = place // width
        low = np.minimum((run ^ 1) * width, len(order))
        first, high = low.copy(), np.minimum(low + width, len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            # Equal suffixes of the left run come first.
            after = less(order[middle], order[open_], run[open_] % 2 == 1)
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        merged = np.empty_like(order)
        merged[(run // 2) * 2 * width + place % width + low - first] = order
        order, width = merged, 2 * width
    return order


def reaches(asked: pa.Table, others: pa.Table) -> pa.Table:
    """How far around its block each of ``asked`` repeats in any of ``others``.

    Both hold cut-outs (``block``, ``cut``, ``left``, ``right``), ``others`` perhaps
    those of ``asked`` too, which do not count for themselves.  Returns ``cut``,
    ``to_left`` and ``to_right``; zeros where no string is long enough.
    """
    both = pa.concat_tables([asked.select(["block", "cut", "left", "right"]),
                             others.select(["block", "cut", "left", "right"])])
    n = len(asked)
    cut = both["cut"].to_numpy()
    group = np.unique(both["block"].to_numpy(), return_inverse=True)[1]
    lefts, rights = both["left"].to_pylist(), both["right"].to_pylist()
    data = np.frombuffer(b"".join(x + y for x, y in zip(lefts, rights)), np.uint8)
    size_left = np.array([len(x) for x in lefts], np.int64)
    size_right = np.array([len(x) for x in rights], np.int64)
    begin = np.cumsum(size_left + size_right) - size_left - size_right
    middle, end = begin + size_left, begin + size_left + size_right
    prefix, backward = prefix_hash(data), prefix_hash(data[::-1])
    to_left, to_right = np.zeros(len(cut), np.int64), np.zeros(len(cut), np.int64)

    # A cut-out's own copy is no partner, so the sort takes each once.
    _, single = np.unique(cut, return_index=True)
    order = single[sort_suffixes(data, prefix, group[single], middle[single], end[single])]
    a, b = order[:-1], order[1:]
    a, b = a[group[a] == group[b]], b[group[a] == group[b]]
    right = common_extension(prefix, middle[a], middle[b], np.minimum(size_right[a], size_right[b]))
    left = common_extension(backward, len(data) - middle[a], len(data) - middle[b],
                            np.minimum(size_left[a], size_left[b]))
    raw = data.tobytes()
    for x, y, l, r in zip(a.tolist(), b.tolist(), left.tolist(), right.tolist()):
        if l + r >= LENGTH and (raw[middle[x] - l:middle[x] + r]
                                == raw[middle[y] - l:middle[y] + r]):
            for one in (x, y):
                to_left[one], to_right[one] = max(to_left[one], l), max(to_right[one], r)

    # Another partner may reach further; a window for each place of the block tells.
    mine, theirs = np.arange(n), np.arange(n, len(cut))
    present = np.isin(cut[mine], cut[theirs])
    for before in range(REACH + 1):
        fits = (size_left >= before) & (size_right >= LENGTH - before)
        wanted = mine[fits[mine] & ((to_left[mine] < before) | (to_right[mine] < LENGTH - before))]
        there = theirs[fits[theirs]]
        if not len(wanted) or not len(there):
            continue
        key = np.sort(_window_key(prefix, middle[there] - before, group[there]))
        ask = _window_key(prefix, middle[wanted] - before, group[wanted])
        hits = np.searchsorted(key, ask, "right") - np.searchsorted(key, ask) - present[wanted]
        hit = wanted[hits > 0]
        to_left[hit] = np.maximum(to_left[hit], before)
        to_right[hit] = np.maximum(to_right[hit], LENGTH - before)
    return pa.table({"cut": cut[:n], "to_left": to_left[:n], "to_right": to_right[:n]})


def _window_key(prefix: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    return mix(stretch_hash(prefix, starts, starts + LENGTH) + group.astype(np.uint64))


KEPT = (StructType().add("n_bytes", LongType()).add("n_removed", LongType())
        .add("n_spans", LongType()).add("kept", BinaryType()))


@F.arrow_udf(KEPT)
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove ``spans`` (``start``, ``stop``) from each text's bytes."""
    columns: list[list] = [[], [], [], []]
    for part in slices(texts):
        own = spans[part.first:part.last]
        entries = own.flatten()
        counts = pc.fill_null(pc.list_value_length(own), 0).to_numpy()
        shift = np.repeat(part.offsets[:-1], counts)
        edges = np.zeros(len(part.data) + 1, np.int64)
        np.add.at(edges, entries.field("start").to_numpy() + shift, 1)
        np.add.at(edges, entries.field("stop").to_numpy() + shift, -1)
        gone = np.cumsum(edges)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = part.offsets[:-1][np.diff(part.offsets) > 0]
        opens[heads] = gone[heads]
        for x, y in zip(part.offsets.tolist(), part.offsets[1:].tolist()):
            lost = int(gone[x:y].sum())
            columns[0].append(y - x)
            columns[1].append(lost)
            columns[2].append(int(opens[x:y].sum()) if lost else 0)
            columns[3].append(part.data[x:y][~gone[x:y]].tobytes())
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], KEPT.names)


def without_repeated_strings(texts: DataFrame, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Add ``cut`` to every text: its UTF-8 length (``n_bytes``), the bytes that lie in
    a string of 400 bytes found elsewhere too (``n_removed``), in how many runs
    (``n_spans``), and the remaining bytes (``kept``).

    Elsewhere is any other start, in the same text or another; every copy is removed,
    the first as well.  A null text is empty.  Keys must not repeat.
    """
    plain = texts.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    found = plain.mapInArrow(block_rows, "block long, doc long, again boolean")
    repeated = (found.groupBy("block").agg(F.count("*").alias("n"), F.max("again").alias("again"))
                .where("n > 1 OR again").select("block"))
    known = (found.join(repeated, "block", "left_semi")
             .groupBy("doc").agg(F.collect_list("block").alias("known")))
    cuts = stored(plain.join(known, "doc").select("doc", "text", "known")
                  .mapInArrow(cut_rows, "block long, doc long, left binary, right binary, "
                                        "starts array<long>")
                  .where(F.octet_length("left") + F.octet_length("right") >= LENGTH)
                  .withColumn("cut", F.xxhash64("block", "left", "right")), "cuts")
    kinds = stored(cuts.groupBy("block", "cut").agg(
        F.sum(F.size("starts")).alias("n"), F.min("doc").alias("doc"),
        F.max(F.octet_length("left")).cast("long").alias("to_left"),
        F.max(F.octet_length("right")).cast("long").alias("to_right")), "kinds")

    # Only cut-outs that occur once need comparing with others of their block; one
    # text's copy of each is enough.
    blocks = kinds.groupBy("block").agg(
        F.count("*").alias("kinds"), F.ceil(F.count("*") / TASK_CUTS).alias("parts"),
        F.min("n").alias("least")).where("kinds > 1 AND least = 1").drop("kinds", "least")
    compared = stored(cuts.drop("starts").join(
        kinds.join(blocks, "block").select("block", "cut", "doc", "n", "parts"),
        ["block", "cut", "doc"]), "compared")
    tasks = max(1, -(-kinds.count() // TASK_CUTS))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Blocks share tasks; those of many cut-outs are split, part by part."""
        return (side.select("block", "cut", "left", "right",
                            F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("task"),
                            F.pmod(F.xxhash64("cut"), F.col("parts")).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                            .alias(other))
                .toDF("block", "cut", "left", "right", "task", own, other))

    keys = ["task", "asked", "others"]
    empty = pa.table({c: pa.array([], pa.int64()) for c in ("cut", "to_left", "to_right")})
    reached = (dealt(compared.where("n = 1"), "asked", "others").groupBy(*keys)
               .cogroup(dealt(compared, "others", "asked").groupBy(*keys))
               .applyInArrow(lambda a, b: reaches(a, b) if len(a) and len(b) else empty,
                             "cut long, to_left long, to_right long")
               .groupBy("cut").agg(F.max("to_left").alias("to_left"),
                                   F.max("to_right").alias("to_right")).where("to_right > 0"))
    whole = kinds.where("n > 1").select("cut", "to_left", "to_right")
    spans = (cuts.select("doc", "cut", F.explode("starts").alias("at"))
             .join(whole.union(reached), "cut")
             .groupBy("doc").agg(F.collect_list(F.struct(
                 (F.col("at") - F.col("to_left")).alias("start"),
                 (F.col("at") + F.col("to_right")).alias("stop"))).alias("__spans"))
             .withColumnRenamed("doc", "__doc"))
    rows = texts.drop("cut")
    return (rows.join(spans, rows[key].cast("long") == spans["__doc"], "left")
            .withColumn("cut", cut_spans(F.col(text), F.col("__spans")))
            .select(*rows.columns, "cut"))

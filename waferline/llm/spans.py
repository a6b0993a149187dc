"""Remove passages that occurred earlier, by relative Lempel-Ziv parsing.

The reference is the corpus itself.  Every text is cut into overlapping blocks of
eleven words, chosen by content so that any twenty consecutive words hold one, and
an index gives each block's first occurrence.  A text is parsed greedily: while its
blocks follow one another in the referenced text as they do here, the factor
grows.  Factors of twenty words or more repeat that text whole.  Around the ends of
factors, and where a block first occurs, single windows of twenty words are looked
up as well, so that a passage is found even where it is in no factor.  A text looks
up each of its windows once: where one returns in the same text, it is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from waferline.llm.similar import stored
from waferline.llm.textarrays import (Slice, Words, minimisers, mix, run_hashes, runs_within,
                                      slices, word_hashes, words)

WINDOW_WORDS = 20
BLOCK_WORDS = 11
# Blocks that a window holds: neighbours chosen are at most this far apart, less
# than a block's length, so a chain of them leaves no word unread.
CHOICE = WINDOW_WORDS - BLOCK_WORDS + 1
# Rows from which on a block or window counts as frequent, and how many such are
# looked for; any with a larger share of all rows than one in 7,500 is found.
FREQUENT = 10_000
MOST_FREQUENT = 1000


class Blocks(NamedTuple):
    """Chosen blocks of a slice and the windows that chose them."""
    found: Words
    hashes: np.ndarray  # of every word
    windows: np.ndarray  # start of every window
    chosen: np.ndarray  # start of every chosen block, in order
    block: np.ndarray  # of every window, its block's number in ``chosen``
    key: np.ndarray  # hash of every chosen block
    owner: np.ndarray  # text of every chosen block


def blocks(part: Slice) -> Blocks:
    found = words(part)
    hashes = word_hashes(part, found)
    windows = runs_within(found.first, WINDOW_WORDS)
    if not len(windows):
        none = windows[:0]
        return Blocks(found, hashes, none, none, none, hashes[:0], none)
    every = run_hashes(hashes, BLOCK_WORDS)
    chosen, block = np.unique(minimisers(every, windows, CHOICE), return_inverse=True)
    return Blocks(found, hashes, windows, chosen, block, every[chosen],
                  np.searchsorted(found.first, chosen, "right") - 1)


def _place(owner: np.ndarray, key: np.ndarray) -> np.ndarray:
    """One number for a block's hash and its text's number in the slice."""
    return mix(key + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct block of each text: where it first is, and whether again."""
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for part in slices(batch.column(1)):
            b = blocks(part)
            _, first, count = np.unique(_place(b.owner, b.key), return_index=True,
                                        return_counts=True)
            owner = b.owner[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(b.key[first].view(np.int64)), pa.array(docs[part.first + owner]),
                 pa.array((b.chosen[first] - b.found.first[owner]).astype(np.int32)),
                 pa.array(count > 1)], ["block", "doc", "start", "again"])


def factors(b: Blocks, docs: np.ndarray, known: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Parse a slice.  ``known`` lists each text's repeated blocks with their first
    occurrence (``block``, ``ref``, ``ref_start``).

    Returns which words are in a factor of a window's length or more, and which
    windows are still to be looked up.
    """
    size = len(b.found.starts)
    covered = np.zeros(size, bool)
    entries = known.flatten()
    if not len(b.chosen) or not len(entries):
        return covered, np.zeros(len(b.windows), bool)
    owner = np.repeat(np.arange(len(known)),
                      pc.fill_null(pc.list_value_length(known), 0).to_numpy())
    places = _place(owner, entries.field("block").to_numpy().view(np.uint64))
    order = np.argsort(places)
    wanted = _place(b.owner, b.key)
    at = order[np.minimum(np.searchsorted(places[order], wanted), len(order) - 1)]
    repeated = places[at] == wanted
    ref, ref_start = entries.field("ref").to_numpy()[at], entries.field("ref_start").to_numpy()[at]
    start = b.chosen - b.found.first[b.owner]
    copied = repeated & ~((ref == docs[b.owner]) & (ref_start == start))

    follows = np.zeros(len(b.chosen), bool)
    follows[1:] = (copied[1:] & copied[:-1] & (b.owner[1:] == b.owner[:-1]) & (ref[1:] == ref[:-1])
                   & (ref_start[1:] - ref_start[:-1] == start[1:] - start[:-1]))
    heads = np.flatnonzero(copied & ~follows)
    factor = np.cumsum(copied & ~follows) - 1
    last = np.zeros(len(heads), np.int64)
    np.maximum.at(last, factor[copied], np.flatnonzero(copied))
    begin, end = b.chosen[heads], b.chosen[last] + BLOCK_WORDS
    long_ = end - begin >= WINDOW_WORDS
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, begin[long_], 1)
    np.add.at(edges, end[long_], -1)
    covered = np.cumsum(edges)[:size] > 0

    inside = np.zeros(len(b.windows), bool)
    if len(heads):
        own = np.maximum(factor[b.block], 0)
        inside = (copied[b.block] & (b.windows >= begin[own])
                  & (b.windows + WINDOW_WORDS <= end[own]))
    return covered, repeated[b.block] & ~inside


class OpenWindows(NamedTuple):
    """Windows of a slice that the parse leaves open, in order."""
    starts: np.ndarray
    owner: np.ndarray  # text of every window
    key: np.ndarray  # hash of every window
    new: np.ndarray  # whether it is the first of its kind in its text


def open_windows(b: Blocks, open_: np.ndarray) -> OpenWindows:
    starts = b.windows[open_]
    owner = np.searchsorted(b.found.first, starts, "right") - 1
    key = run_hashes(b.hashes, WINDOW_WORDS)[starts] if len(starts) else b.hashes[:0]
    new = np.zeros(len(starts), bool)
    new[np.unique(_place(owner, key), return_index=True)[1]] = True
    return OpenWindows(starts, owner, key, new)


def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct window of each text that the parse leaves open, where it first is."""
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for part in slices(batch.column(1)):
            b = blocks(part)
            own = slice(part.first, part.last)
            _, open_ = factors(b, docs[own], batch.column(2)[own])
            w = open_windows(b, open_)
            owner = w.owner[w.new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(w.key[w.new].view(np.int64)), pa.array(docs[own][owner]),
                 pa.array((w.starts[w.new] - b.found.first[owner]).astype(np.int32))],
                ["window", "doc", "start"])


KEPT = (StructType().add("n_words", LongType()).add("n_removed", LongType())
        .add("kept", StringType()))


@F.arrow_udf(KEPT)
def remove_repeats(docs: pa.Array, texts: pa.Array, known: pa.Array, more: pa.Array) -> pa.Array:
    """Words of each text, how many of them repeat, and the others joined by spaces."""
    n_words, n_removed, kept = [], [], []
    keys = docs.to_numpy()
    for part in slices(texts):
        own = slice(part.first, part.last)
        b = blocks(part)
        covered, open_ = factors(b, keys[own], known[own])
        again = open_windows(b, open_)
        extra = more[own]
        counts = pc.fill_null(pc.list_value_length(extra), 0).to_numpy()
        starts = np.concatenate([again.starts[~again.new], extra.flatten().to_numpy()
                                 + np.repeat(b.found.first[:-1], counts)])
        edges = np.zeros(len(covered) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW_WORDS, -1)
        gone = covered | (np.cumsum(edges)[:len(covered)] > 0)
        left = np.flatnonzero(~gone)
        raw = part.data.tobytes()
        texts_ = [raw[x:y] for x, y in zip(b.found.starts[left].tolist(),
                                           b.found.ends[left].tolist())]
        first = np.searchsorted(left, b.found.first).tolist()
        kept += [b" ".join(texts_[x:y]).decode() for x, y in zip(first, first[1:])]
        n_words.append(np.diff(b.found.first))
        n_removed.append(np.diff(b.found.first) - np.diff(first))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, np.int64), *n_words])),
         pa.array(np.concatenate([np.zeros(0, np.int64), *n_removed])),
         pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])


def with_first_place(found: DataFrame, key: str) -> DataFrame:
    """``found`` with the first place of every row's ``key`` (``ref``, ``ref_start``)
    and whether the key has other rows (``shared``).

    A sketch finds the keys of so many rows that one task should not sort them all.
    Their first places are aggregated before the shuffle and broadcast, a row for
    each such key; the others are sorted key by key.  Which way a key goes changes
    nothing in its rows.
    """
    top = found.agg(F.call_function("approx_top_k", F.col(key), F.lit(MOST_FREQUENT),
                                     F.lit(10 * MOST_FREQUENT))).first()[0] or []
    frequent = [row["item"] for row in top if row["count"] >= FREQUENT]
    order = Window.partitionBy(key).orderBy("doc", "start")
    sorted_ = (found.where(~F.col(key).isin(frequent)) if frequent else found).select(
        "*", F.first("doc").over(order).alias("ref"), F.first("start").over(order).alias("ref_start"),
        (F.lead("doc").over(order).isNotNull() | F.lag("doc").over(order).isNotNull())
        .alias("shared"))
    if not frequent:
        return sorted_
    often = found.where(F.col(key).isin(frequent))
    first = often.groupBy(key).agg(F.min(F.struct("doc", "start")).alias("first"),
                                   (F.count("*") > 1).alias("shared"))
    return sorted_.union(often.join(F.broadcast(first), key).select(
        *found.columns, "first.doc", "first.start", "shared"))


def without_repeats(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``parsed`` to every text: its words (``n_words``), how many of them lie in
    a run of twenty that occurred earlier (``n_removed``), and the rest joined by one
    space (``kept``).

    Earlier means in a text of smaller key, or further left in the same text; runs
    are judged on the input.  A null text has no words.  Keys must not repeat: the
    rows of a repeated key would count as one another's text.
    """
    plain = texts.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    found = plain.mapInArrow(block_rows, "block long, doc long, start int, again boolean")
    known = stored(with_first_place(found, "block").where("again OR shared")
                   .groupBy("doc").agg(F.collect_list(F.struct("block", "ref", "ref_start"))
                                       .alias("known")), "blocks")
    windows = stored(plain.join(known, "doc").select("doc", "text", "known")
                     .mapInArrow(window_rows, "window long, doc long, start int"), "windows")
    more = (with_first_place(windows, "window").where("doc <> ref OR start <> ref_start")
            .groupBy("doc").agg(F.collect_list("start").alias("more")))
    rows = texts.drop("parsed")
    parse = known.join(more, "doc", "left").toDF("__doc", "__known", "__more")
    return (rows.join(parse, rows[key].cast("long") == parse["__doc"], "left")
            .withColumn("parsed", remove_repeats(F.col(key).cast("long"), F.col(text),
                                                 "__known", "__more"))
            .select(*rows.columns, "parsed"))

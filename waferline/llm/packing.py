"""Pack texts into training sequences of several permitted lengths.

Texts longer than the longest sequence are cut into full sequences and a
rest.  Pieces are dealt into groups of a few thousand, and each group is packed
on its own: longest piece first, into the open sequence that it fills best.
When none has room, a new one is opened.  Which length to open is settled for
all lengths together: a group is packed once for each length as the preferred
one, every sequence is then cut down to the cheapest length that holds its
contents, and the plan of least total cost stays.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pieces per group: enough that unfilled last sequences don't count, few
# enough for one task to hold many times over.
GROUP_PIECES = 2000
SEQUENCES = ("sequence_id string, capacity long, used long, "
             "pieces array<struct<doc_id: long, start: long, length: long>>")


def default_cost(capacity: int) -> float:
    """Cost of training on one sequence: its positions, padding included, and a
    fixed share per sequence."""
    return capacity + 16.0


def best_fit(lengths: list[int], capacities: list[int], costs: list[float],
             preferred: int) -> tuple[float, list[tuple[int, list[int]]]]:
    """Pack ``lengths`` (longest first), opening sequences of the preferred
    length or, for longer pieces, of the shortest that holds them.

    Returns the total cost and each sequence's capacity and pieces.
    """
    room: list[tuple[int, int]] = []  # (space left, sequence), sorted
    contents: list[list[int]] = []
    filled: list[int] = []
    for piece, length in enumerate(lengths):
        at = bisect_left(room, (length, 0))
        if at < len(room):
            space, sequence = room.pop(at)
        else:
            sequence = len(contents)
            space = next(c for c in capacities if c >= max(length, preferred))
            contents.append([])
            filled.append(0)
        contents[sequence].append(piece)
        filled[sequence] += length
        if space > length:
            insort(room, (space - length, sequence))
    total, plan = 0.0, []
    for pieces, used in zip(contents, filled):
        cost, capacity = min((k, c) for c, k in zip(capacities, costs) if c >= used)
        total += cost
        plan.append((capacity, pieces))
    return total, plan


def pack(texts: DataFrame, length: Column, capacities: tuple[int, ...], cost=default_cost,
         key: str = "doc_id", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack every text into sequences.

    ``length`` gives a text's length in the unit of ``capacities`` (words,
    tokens); texts of no length, or a null one, take no room and are left out.
    Returns one row per sequence: ``sequence_id``, its ``capacity``, the length
    ``used`` and its ``pieces``, each with the text's key and the part
    ``[start, start + length)`` of it.  Every part of every text is in exactly one
    sequence.  Rows that repeat a key are packed like others.  An empty input
    gives no rows.
    """
    capacities = sorted(capacities)
    costs = [cost(c) for c in capacities]
    longest = capacities[-1]
    lengths = texts.select(F.col(key).cast("long").alias("doc_id"),
                           length.cast("long").alias("length"))
    groups = max(1, -(-lengths.count() // group_pieces))

    # All full sequences of a long text but the last are rows already packed.
    cuts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(longest).cast("long"))
    pieces = (lengths.where("length > 0").select("doc_id", "length", F.explode(cuts).alias("start"))
              .select("doc_id", "start",
                      F.least(F.lit(longest), F.col("length") - F.col("start")).alias("length"))
              .withColumn("deal", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))))

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        sizes = group["length"].tolist()
        _, best = min((best_fit(sizes, capacities, costs, c) for c in capacities),
                      key=lambda found: found[0])
        docs, starts = group["doc_id"].tolist(), group["start"].tolist()
        name = group["deal"].iat[0] if len(group) else 0
        return pd.DataFrame({
            "sequence_id": [f"{name}-{i}" for i in range(len(best))],
            "capacity": [capacity for capacity, _ in best],
            "used": [sum(sizes[p] for p in inside) for _, inside in best],
            "pieces": [[(docs[p], starts[p], sizes[p]) for p in inside] for _, inside in best]})

    return pieces.groupBy("deal").applyInPandas(plan, SEQUENCES)

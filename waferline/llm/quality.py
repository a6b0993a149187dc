"""Score texts for quality with gradient-boosted trees over simple statistics.

The trees are trained by Spark on a bounded sample of labelled texts, with
features cut into histogram bins.  For scoring they are laid out as arrays, and
all texts of a batch walk down every tree at once in numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from waferline.llm.textarrays import (Slice, mix, prefix_hash, run_hashes, runs_within, slices,
                                      stretch_hash, word_hashes, words)

# Labelled texts to train on; more change the trees little.
SAMPLE_TEXTS = 20_000
TREES, DEPTH, BINS = 20, 4, 64
KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz",
         "digits": b"0123456789", "stops": b".!?", "marks": b",;:'\"()-",
         "symbols": b"#*$%&|<>@=+_~^\\/{}[]", "lines": b"\n", "wide": bytes(range(0x80, 0x100))}
STATISTICS = ("log_bytes", "log_words", "word_length", "distinct_words", "distinct_triples",
              "distinct_lines", *KINDS)


def _distinct_share(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Share of each text's values that are the first of their kind in it."""
    found = np.unique(mix(values + owner.astype(np.uint64)), return_index=True)[1]
    return (np.bincount(owner[found], minlength=texts)
            / np.maximum(np.bincount(owner, minlength=texts), 1))


def statistics(part: Slice) -> np.ndarray:
    """One row of ``STATISTICS`` per text; those of an empty text are zero."""
    texts = len(part.offsets) - 1
    size = np.maximum(np.diff(part.offsets), 1)
    found = words(part)
    n_words = np.diff(found.first)
    hashes = word_hashes(part, found)
    owner = np.repeat(np.arange(texts), n_words)
    triples = runs_within(found.first, 3)
    ends = np.flatnonzero(part.data == KINDS["lines"][0])
    starts = np.union1d(part.offsets[:-1], ends + 1)
    starts = starts[starts < len(part.data)]
    lines = stretch_hash(prefix_hash(part.data), starts, np.append(starts[1:], len(part.data)))
    columns = [np.log1p(np.diff(part.offsets)), np.log1p(n_words),
               np.bincount(owner, found.ends - found.starts, texts) / np.maximum(n_words, 1),
               _distinct_share(hashes, owner, texts),
               _distinct_share(run_hashes(hashes, 3)[triples] if len(triples) else hashes[:0],
                               owner[triples], texts),
               _distinct_share(lines, np.searchsorted(part.offsets, starts, "right") - 1, texts)]
    for characters in KINDS.values():
        chosen = np.zeros(256, np.uint32)
        chosen[list(characters)] = 1
        counts = np.zeros(len(part.data) + 1, np.int64)
        np.cumsum(chosen[part.data], out=counts[1:])
        columns.append(np.diff(counts[part.offsets]) / size)
    return np.column_stack(columns)


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    rows = [statistics(part) for part in slices(texts)]
    return pa.array([row.tolist() for part in rows for row in part], pa.list_(pa.float64()))


class Forest(NamedTuple):
    """Trees as arrays, one row per tree.  A node compares a feature with a
    threshold and goes on to ``below`` or the node after it; a leaf leads to
    itself.  ``value`` holds each leaf's share of the margin."""
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        margin, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, below, value in zip(*self[:4]):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = below[node] + (rows[every, feature[node]] > threshold[node])
            margin += value[node]
        return 1 / (1 + np.exp(-2 * margin))


def flatten(model: GBTClassificationModel) -> Forest:
    """Lay a trained model out as arrays."""
    size = 2 ** (DEPTH + 2)
    feature = np.zeros((len(model.trees), size), np.int64)
    threshold = np.full((len(model.trees), size), np.inf)
    below = np.tile(np.arange(size), (len(model.trees), 1))
    value = np.zeros((len(model.trees), size))
    for row, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        waiting, used = [(tree._call_java("rootNode"), 0)], 1
        while waiting:
            node, at = waiting.pop()
            value[row, at] = weight * node.prediction()
            if node.subtreeDepth():
                split = node.split()
                feature[row, at], threshold[row, at] = split.featureIndex(), split.threshold()
                below[row, at] = used
                waiting += [(node.leftChild(), used), (node.rightChild(), used + 1)]
                used += 2
    return Forest(feature, threshold, below, value, DEPTH)


def train(texts: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS,
          key: str = "doc_id", text: str = "text", label: str = "quality") -> Forest:
    """Train on the texts that ``labels`` marks 1 or 0.

    About ``sample`` labelled texts are used, chosen by a hash of their key, so
    the same input gives the same trees.  Without labels of both kinds every text
    scores 0.5 or the only label's value.
    """
    marked = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")))
    share = min(1.0, sample / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample is bounded, so its keys may go to every task.
    rows = (texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "key")
            .select("label", array_to_vector(text_statistics("text")).alias("features")).cache())
    kinds = [row.label for row in rows.select("label").distinct().collect()]
    if len(kinds) == 2:
        forest = flatten(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.3,
                                       seed=1).fit(rows))
    else:
        margin = {(): 0.0, (0.0,): -9.0, (1.0,): 9.0}[tuple(kinds)]
        forest = Forest(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf),
                        np.zeros((1, 1), np.int64), np.full((1, 1), margin), 1)
    rows.unpersist()
    return forest


def quality_score(forest: Forest, text: Column) -> Column:
    """Probability that a text is good; a null text scores as an empty one."""
    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        found = [forest.score(statistics(part)) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return score(text)

"""Byte-level BPE: encode texts to token ids and decode them again.

Texts are first split into pieces (words with their leading space, numbers,
punctuation, white space, English contractions) and each piece is merged on
its own.  No regular expression is run.  Every character gets a class from a
table, and the one rule that looks back, whether an apostrophe opens a
contraction such as ``'re``, is a small automaton: each character is a
function from state to state, and composing the functions by doubling steps
gives the state everywhere at once.

Ids travel as binary, four little-endian bytes each, so that a column of them
is compact and can be digested without unpacking.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.llm.textarrays import Slice, prefix_hash, slices, stretch_hash

ID = np.dtype("<u4")
NO_RANK = (1 << 31) - 1
# Texts counted at once: the more, the fewer pieces are looked up again.
COUNTED_BYTES = 3 << 20
# Merged pieces kept by one worker, about 200 bytes each, in two halves: when the
# newer is full it replaces the older, and pieces still in use move over again.
CACHED_PIECES = 400_000
# Pieces longer than this are merged alone, with a heap, whose time is near linear.
LONG_PIECE = 48

LETTER, NUMBER, OTHER, SPACE, WHITE = range(5)
# Everything but the space that the split rule counts as white space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
               0x202F, 0x205F, 0x3000]
APOSTROPHE = ord("'")
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    letters = {"L": LETTER, "N": NUMBER}
    table = np.array([letters.get(unicodedata.category(chr(c))[0], OTHER)
                      for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = WHITE
    table[0x20] = SPACE
    return table


# States of the automaton after a character: an apostrophe that follows would
# start a piece, or be part of one; or one or two letters of a contraction are
# still to come.  A function takes two bits per state.
OPEN, JOINED, ONE_LEFT, TWO_LEFT = range(4)


def _function(*targets: int) -> int:
    return sum(t << (2 * s) for s, t in enumerate(targets))


def _constant(target: int) -> int:
    return _function(*[target] * 4)


OF_CLASS = np.zeros(5, np.uint8)
OF_CLASS[LETTER] = _function(OPEN, OPEN, OPEN, ONE_LEFT)
OF_CLASS[[NUMBER, WHITE]] = _constant(OPEN)
OF_CLASS[[OTHER, SPACE]] = _constant(JOINED)
OF_CONTRACTION = {1: _function(ONE_LEFT, JOINED, JOINED, JOINED),
                  2: _function(TWO_LEFT, JOINED, JOINED, JOINED)}
IS_CONSTANT = np.isin(np.arange(256), [_constant(s) for s in range(4)])


@lru_cache(maxsize=1)
def compositions() -> np.ndarray:
    """``[first, second]``: the function that applies one after the other."""
    every = np.arange(256)
    out = np.zeros((256, 256), np.uint8)
    for state in range(4):
        middle = (every >> (2 * state)) & 3
        out |= (((every[None, :] >> (2 * middle[:, None])) & 3) << (2 * state)).astype(np.uint8)
    return out


def states(functions: np.ndarray) -> np.ndarray:
    """State after each character, given that every text's first function is
    constant.  A composition that became constant is final."""
    functions, table, reach = functions.copy(), compositions(), 1
    open_ = np.flatnonzero(~IS_CONSTANT[functions])
    while len(open_):
        functions[open_] = table[functions[open_ - reach], functions[open_]]
        open_ = open_[~IS_CONSTANT[functions[open_]]]
        reach *= 2
    return functions & 3


def contraction_lengths(chars: np.ndarray, ends: np.ndarray) -> dict[int, np.ndarray]:
    """Apostrophes followed by the letters of a contraction, by their number;
    ``ends`` holds the end of each text."""
    marks = np.flatnonzero(chars == APOSTROPHE)
    room = ends[np.searchsorted(ends, marks, "right")] - marks - 1 if len(marks) else marks
    padded = np.append(chars, [0, 0])
    found = {1: np.zeros(len(marks), bool), 2: np.zeros(len(marks), bool)}
    for letters in CONTRACTIONS:
        fits = room >= len(letters)
        for k, letter in enumerate(letters):
            fits = fits & (padded[marks + 1 + k] == ord(letter))
        found[len(letters)] |= fits
    return {n: marks[hit] for n, hit in found.items()}


def piece_starts(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start in the code points of several texts, of which
    ``offsets`` holds the bounds."""
    size = len(chars)
    if not size:
        return np.zeros(0, np.int64)
    classes = character_classes()[chars]
    short = contraction_lengths(chars, offsets[1:])
    functions = OF_CLASS[classes]
    for n, marks in short.items():
        functions[marks] = OF_CONTRACTION[n]
    heads = np.unique(offsets[:-1][np.diff(offsets) > 0])
    functions[heads] = (functions[heads] & 3) * _constant(1)
    after = states(functions)

    white = classes >= SPACE
    starts = np.ones(size + 3, bool)
    before, now = classes[:-1], classes[1:]
    # A word, number or sign goes on with its kind, or joins the space before.
    starts[1:size] = np.where(white[1:], ~white[:-1], (before != now) & (before != SPACE))
    # The last of several white characters stands apart from those before it.
    last = np.flatnonzero(white[:-1] & ~white[1:])
    starts[last] = True
    for n, marks in short.items():
        marks = marks[after[marks] >= ONE_LEFT]
        for k in range(n):
            starts[marks + 1 + k] = False
        starts[marks + 1 + n] = True
    # Each text starts a piece, and what follows it has no say in its last run.
    for head in heads[heads > 0]:
        if white[head - 1] and not white[head]:
            starts[head - 1] = head - 1 in heads or not white[head - 2]
    starts[heads] = True
    return np.flatnonzero(starts[:size])


class Vocabulary:
    """Token ids by their bytes, and the bytes of each id."""

    def __init__(self, ranks: bytes):
        """``ranks``: the text of a rank file, one base64 token and id a line."""
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ids.values(), default=-1) + 1)
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.codes = {token: rank.to_bytes(ID.itemsize, "little")
                      for token, rank in self.ids.items()}
        self.byte_ids = np.array([self.ids.get(bytes([b]), 0) for b in range(256)], np.int64)
        # Every pair of tokens that form a token, sorted, and what they form.
        pairs = sorted((self.ids[token[:i]] << 32 | self.ids[token[i:]], rank)
                       for token, rank in self.ids.items() for i in range(1, len(token))
                       if token[:i] in self.ids and token[i:] in self.ids)
        self.pairs, self.pair_ids = np.array(pairs or [(-1, 0)], np.int64).T.copy()
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of every piece.  New ones are merged together and kept."""
        if len(self.newer) >= CACHED_PIECES // 2:
            self.older, self.newer = self.newer, {}
        newer, new = self.newer, []
        for piece in set(pieces).difference(newer):
            found = self.older.get(piece) or self.codes.get(piece)
            if found is None and len(piece) > LONG_PIECE:
                cuts = self._merge_long(piece)
                found = b"".join([self.codes[piece[a:b]] for a, b in zip(cuts, cuts[1:])])
            if found is None:
                new.append(piece)
            else:
                newer[piece] = found
        if new:
            newer.update(zip(new, self._merge_short(new)))
        return [newer[piece] for piece in pieces]

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Merge many pieces at once.  Each round joins one pair in every piece: that of
        lowest rank, the first if there are several."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ids = self.byte_ids[data]
        piece = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        out: list[bytes] = [b""] * len(pieces)
        ranks = self._ranks(ids, piece, np.arange(len(ids)))
        while len(ids):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), first)
            at, rank = lowest & 0xFFFFFFFF, lowest >> 32
            done = rank == NO_RANK
            ends = np.append(first[1:], len(ids))
            if done.any():
                codes = ids.astype(ID).tobytes()
                for which, a, b in zip(piece[first[done]].tolist(), (first[done] * ID.itemsize).tolist(),
                                       (ends[done] * ID.itemsize).tolist()):
                    out[which] = codes[a:b]
            at = at[~done]
            ids[at] = rank[~done]
            keep = np.repeat(~done, ends - first)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            ids, piece, ranks, at = ids[keep], piece[keep], ranks[keep], place[at]
            # Only the joined pair and the one before it have new neighbours.
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = self._ranks(ids, piece, changed)
        return out

    def _ranks(self, ids: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the token that each id at ``at`` forms with the next of its piece."""
        next_ = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] << 32 | ids[next_]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        joins = (self.pairs[found] == pair) & (next_ > at) & (piece[at] == piece[next_])
        return np.where(joins, self.pair_ids[found], NO_RANK)

    def _merge_long(self, piece: bytes) -> list[int]:
        size = len(piece)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        current: dict[int, int] = {}
        queue: list[tuple[int, int]] = []

        def offer(at: int) -> None:
            current.pop(at, None)
            if at >= 0 and after[at] < size:
                found = self.ids.get(piece[at:after[after[at]]])
                if found is not None:
                    current[at] = found
                    heapq.heappush(queue, (found, at))

        for at in range(size - 1):
            offer(at)
        while queue:
            found, at = heapq.heappop(queue)
            if current.get(at) != found:
                continue
            gone = after[at]
            current.pop(gone, None)
            after[at] = after[gone]
            before[after[at]] = at
            offer(at)
            offer(before[at])
        cuts = [0]
        while cuts[-1] < size:
            cuts.append(after[cuts[-1]])
        return cuts

    @staticmethod
    def cut(part: Slice, raw: bytes) -> np.ndarray:
        """Where the pieces of a slice start, in bytes."""
        chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        where = np.zeros(len(chars) + 1, np.int64)
        np.cumsum(1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000), out=where[1:])
        return where[piece_starts(chars, np.searchsorted(where, part.offsets))]

    def count(self, part: Slice) -> np.ndarray:
        """Number of tokens of every text of a slice.  Pieces of equal hash are equal, so
        that each distinct one is looked up once."""
        raw = part.data.tobytes()
        starts = self.cut(part, raw)
        ends = np.append(starts[1:], len(raw))[:len(starts)]
        hashes = stretch_hash(prefix_hash(part.data), starts, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        codes = self.look_up([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // ID.itemsize
        total = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(sizes[which], out=total[1:])
        return np.diff(total[np.searchsorted(starts, part.offsets)])

    def encode(self, part: Slice) -> list[bytes]:
        """Ids of every text of a slice."""
        raw = part.data.tobytes()
        starts = self.cut(part, raw)
        cuts = [*starts.tolist(), len(raw)]
        codes = self.look_up([raw[a:b] for a, b in zip(cuts, cuts[1:])])
        first = np.searchsorted(starts, part.offsets).tolist()
        return [b"".join(codes[a:b]) for a, b in zip(first, first[1:])]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, ID).tolist()))


@lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """A rank file's text; ``folder`` defaults to ``$TOKENIZER_DIR``.  It is read
    where the job is planned and sent to the workers: its size is fixed."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode(texts: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: ``key`` and ``ids`` (binary).

    A null text counts as empty and has no ids.  Other columns are left out,
    whatever their names; repeated rows are encoded like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            for part in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.last - part.first),
                     pa.array(vocabulary.encode(part), pa.binary())], ["key", "ids"])

    rows = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary").withColumnRenamed("key", key)


def count_tokens(texts: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens of every text: ``key`` and ``n_tokens``, as ``encode`` would
    give them, without building the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            for part in slices(batch.column(1), COUNTED_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.last - part.first),
                     pa.array(vocabulary.count(part))], ["key", "n_tokens"])

    rows = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_tokens long").withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            texts = [None if x is None else vocabulary.decode(x) for x in column.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return kept.mapInArrow(run, ", ".join([*fields, "decoded binary"]))


def token_count(ids: str = "ids"):
    return F.octet_length(ids).cast("long") / F.lit(ID.itemsize)

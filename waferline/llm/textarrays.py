"""Words, hashes and minimisers of many texts at once, with numpy.

Spark hands Python an Arrow batch whose texts already lie in one buffer.
The helpers below treat a slice of that buffer as one long array, so the
cost per text stays small however short the texts are.  A slice always
holds whole texts.

Hashes are prefix polynomials modulo 2**64: after one running sum, the hash
of any stretch takes two look-ups.  ``mix`` spreads them over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds the
# memory of a task unless a single text is longer.
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Slice(NamedTuple):
    """Whole texts ``first`` up to ``last`` of a batch: their bytes, and where
    each begins (one offset more than texts)."""
    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut an Arrow string column into slices; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, data = texts.buffers()
    offsets = (np.frombuffer(where, kind)[texts.offset:texts.offset + len(texts) + 1]
               .astype(np.int64) if len(texts) else np.zeros(1, np.int64))
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Byte bounds of every word of a slice, and each text's first word."""
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(part: Slice) -> Words:
    """Find the words of a slice; none runs over the end of its text."""
    inside = np.ones(len(part.data) + 1, bool)
    inside[:-1] = ~IS_SPACE[part.data]
    edge = np.zeros(len(part.data) + 1, bool)
    edge[part.offsets] = True
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero((inside & (edge | ~before))[:-1])
    ends = np.flatnonzero((before & (edge | ~inside))[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


_known_powers: dict[int, np.ndarray] = {}


def powers(size: int, base: int = BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for every i below ``size``."""
    known = _known_powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(1 << max(size, SLICE_BYTES).bit_length(), base, np.uint64)
        steps[0] = 1
        _known_powers[base] = known = np.multiply.accumulate(steps)
    return known[:size]


def inverse_powers(size: int) -> np.ndarray:
    return powers(size, pow(BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial of ``values``, one entry longer than they are."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values)), out=out[1:])
    return out


def stretch_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``[start, end)``, the same wherever it lies."""
    return mix((prefix[ends] - prefix[starts]) * inverse_powers(len(prefix))[starts])


def word_hashes(part: Slice, found: Words) -> np.ndarray:
    return stretch_hash(prefix_hash(part.data), found.starts, found.ends)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` values, by its start."""
    prefix = prefix_hash(values)
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((prefix[length:] - prefix[:n]) * inverse_powers(n))


def runs_within(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` values that stay inside one text;
    ``first`` holds each text's first value and their number."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    skipped = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(counts.sum()) + skipped


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling the reach."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


PLACE_BITS = 24


def minimisers(hashes: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` neighbouring hashes, by its start, where its
    smallest lies (the leftmost, if several).

    The choice depends on the window's content alone, so equal windows choose
    the same place wherever they occur.
    """
    low = np.uint64((1 << PLACE_BITS) - 1)
    packed = (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)
    least = window_minimum(packed, width)[windows] & low
    return windows + ((least.astype(np.int64) - windows) & int(low))

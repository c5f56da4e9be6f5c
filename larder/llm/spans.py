"""Rolling hashes and minimisers over many texts at once, in numpy.

A *window* is a run of ``width`` consecutive units (words or bytes) of one
text. Every window is assigned to its *anchor*, the unit k-mer with the
smallest hash inside it (the leftmost on ties). The choice depends on the
window's content alone, so equal windows have equal anchors at equal offsets.
Consecutive windows with the same anchor form a *path*; there are about
``2 / (width - kmer)`` paths per unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the control characters 0x09 to 0x0D.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: Units of one block; also the range of a position packed beside a hash.
BLOCK = 1 << 19
_POSITION = np.uint64((1 << 20) - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Rolling:
    """Hashes of any run of units in constant time, from one prefix sum."""

    def __init__(self, units: np.ndarray):
        self.back = _powers(_INVERSE, len(units) + 1)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * _powers(_BASE, len(units) + 1)[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def each(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` units, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n] + np.uint64(length))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row boundaries; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a row boundary also ends a word."""
    solid = np.zeros(len(raw) + 2, bool)
    solid[1:-1] = ~WHITE[raw]
    start, end = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    cut = ends[(ends > 0) & (ends < len(raw))]
    cut = cut[solid[cut] & solid[cut + 1]]
    start[cut] = end[cut] = True
    return np.flatnonzero(start), np.flatnonzero(end)


@dataclass
class Units:
    """The units of some rows: a value for each unit and the rows' boundaries.

    A unit value may look ahead of its unit: the value of a byte covers
    ``reach`` bytes, so a run is hashed from all but its last ``reach - 1``.
    """

    values: np.ndarray
    bounds: np.ndarray
    reach: int


def byte_units(raw: np.ndarray, bounds: np.ndarray) -> Units:
    """Each byte stands for the eight bytes from it on."""
    gram = np.concatenate([raw, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        gram = (gram[:-step] << np.uint64(8 * step)) | gram[step:]
    return Units(mix(gram + _BASE), bounds, 8)


def word_units(raw: np.ndarray, bounds: np.ndarray) -> Units:
    """Each word stands for a hash of its bytes."""
    start, end = word_bounds(raw, bounds)
    values = Rolling(mix(raw.astype(np.uint64) + _BASE)).of(start, end)
    return Units(values, np.searchsorted(start, bounds), 1)


@dataclass
class Paths:
    """Paths of some rows: ``row``, first window ``lo`` and window count ``n``
    (units from the row's start), ``anchor`` and ``content`` hashes, and
    ``at``, the first window's place in the units they were cut from."""

    row: np.ndarray
    lo: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    at: np.ndarray


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def paths(units: Units, rolling: Rolling, width: int, kmer: int) -> Paths:
    """Cut the windows of every row into paths. Holds at most a few blocks beside the units."""
    total, less = len(units.values), units.reach - 1
    found = []
    first = np.arange(0, max(0, total - width + 1), BLOCK)
    keys = rolling.each(kmer - less)
    row_end = np.repeat(units.bounds[1:], np.diff(units.bounds))
    row_of = np.repeat(np.arange(len(units.bounds) - 1), np.diff(units.bounds))
    for a in first:
        b = min(a + BLOCK, total - width + 1)
        part = keys[a:b + width - kmer]
        packed = (part & ~_POSITION) | np.arange(len(part), dtype=np.uint64)
        anchor = a + (_least(packed, width - kmer + 1) & _POSITION).astype(np.int64)
        inside = np.arange(a, b) + width <= row_end[a:b]
        new = inside.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (row_of[a + 1:b] != row_of[a:b - 1])
        lo = np.flatnonzero(new)
        size = np.add.reduceat(inside, lo) if len(lo) else lo
        found.append((a + lo, size.astype(np.int64), anchor[lo]))
    if not found:
        found = [(np.zeros(0, np.int64),) * 3]
    at, n, anchor = (np.concatenate(x) for x in zip(*found, strict=True))
    content = rolling.of(at, at + n + width - 1 - less) ^ mix(((anchor - at) * 4096 + n).astype(np.uint64))
    row = row_of[at] if total else at
    return Paths(row, at - units.bounds[row], n, keys[anchor] if total else at.astype(np.uint64), content, at)


def slices(batch: pa.RecordBatch, text: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each part holds about ``limit`` bytes of text, or one row."""
    column = batch.column(text).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end

"""Vectorised access to the bytes of many texts at once, for use inside Arrow tasks.

Texts arrive as Arrow string columns.  They are read as one run of UTF-8 bytes
with offsets, in blocks of a few megabytes, so that words, lines and word
sequences of thousands of texts are found and hashed by a few array operations.
A text longer than a block forms a block of its own: no text is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

#: Separators between words: space and the control characters 9 to 13.
SEPARATORS = (0x20, *range(0x09, 0x0E))

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole result."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 77)
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def _first_powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, dtype=np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def _factors(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Two short lists: base**i is low[i % 1024] * high[i // 1024] modulo 2**64, for i up to n.

    They are made anew for every block.  A table as long as a block, kept between calls,
    would take memory from all later work of the same process.
    """
    return _first_powers(base, 1024), _first_powers(pow(base, 1024, 1 << 64), n // 1024 + 1)


@dataclass
class Block:
    """Neighbouring texts: rows first .. first+len(offsets)-1 of a column, as bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block in order: byte positions, hashes, and where each text's words start."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column in blocks of at most ``limit`` bytes; null reads as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        lo, hi = offsets[first], offsets[last]
        yield Block(first, raw[lo:hi], offsets[first: last + 1] - lo)
        first = last


def prefix_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    low, high = _factors(_MULTIPLIER, len(data))
    terms = np.multiply.outer(high, low).ravel()[:len(data)]
    terms *= (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    np.cumsum(terms, out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes give equal values wherever they stand."""
    low, high = _factors(_INVERSE, len(running))
    return mix((running[ends] - running[starts]) * high[starts >> 10] * low[starts & 1023])


def words(block: Block, lower: bool = False) -> Words:
    """All maximal runs of non-separator bytes; a word never spans two texts."""
    n = len(block.data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(block) + 1, dtype=np.int64))
    inside = _IS_WORD[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = np.zeros(n + 1, dtype=bool)
    stops[1:n] = inside[:-1] & ~inside[1:]
    stops[n] = inside[-1]
    edges = np.unique(block.offsets)
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges]
    stops[edges] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = span_hash(prefix_hash(block.data, lower), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``width`` words within a text: hashes, runs per text, index of the first word.

    A text of fewer words, but at least one, has a single run: the whole sequence.
    """
    counts = found.counts
    total = len(found.hashes)
    if total == 0:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), np.zeros(len(counts), dtype=np.int64), none
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    padded = np.concatenate([found.hashes, np.zeros(width, dtype=np.uint64)])
    combined = np.zeros(total, dtype=np.uint64)
    factor = 1
    for j in range(width):
        factor = factor * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
        combined += padded[j: j + total] * np.uint64(factor)
    for t in np.flatnonzero((counts > 0) & (counts < width)):
        lo, hi = found.bounds[t], found.bounds[t + 1]
        value = int(hi - lo)
        for h in found.hashes[lo:hi].tolist():
            value = (value * 0xD6E8FEB86659FD93 + h) & 0xFFFFFFFFFFFFFFFF
        combined[lo] = value
    keep = np.repeat(found.bounds[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
    return mix(combined[keep]), runs, keep


def distinct_windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of each text, ascending, one text after the other, and their numbers."""
    hashes, runs, _ = windows(found, width)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo > 1:
            hashes[lo:hi].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][runs > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return hashes[fresh], np.diff(kept[bounds])

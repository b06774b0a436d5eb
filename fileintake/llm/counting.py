"""Fixed-size summaries of the hashes that occur in a whole corpus.

Tasks pack 64-bit hashes by their leading bits into a few hundred slices, each slice
is summed up in one place, and the slices together form a table of fixed size that can be
sent to every task: a bitmap of the hashes that occur more than once, a bitmap
of given ids, or a histogram.  The tables only ever steer work: a hash that shares its
leading bits with another is looked at more closely than needed, never less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fileintake.llm.textbytes import mix

SLICE_BITS = 9
#: A bitmap has 2**FILTER_BITS bits: 16 MB.
FILTER_BITS = 27
#: A histogram has 2**HISTOGRAM_BITS counters.
HISTOGRAM_BITS = 21

_PACKED = "slice int, packed binary"
_REST_BYTES = 5
_FLUSH = 1 << 20


def pack(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows (slice, packed): the 40 bits after the leading ones of every hash."""
    waiting: list[np.ndarray] = []
    size = 0

    def flush() -> pa.RecordBatch:
        keys = np.sort(np.concatenate(waiting))
        rest = (keys >> np.uint64(64 - SLICE_BITS - 8 * _REST_BYTES)).astype("<u8")
        data = np.ascontiguousarray(rest.view(np.uint8).reshape(-1, 8)[:, :_REST_BYTES]).tobytes()
        bounds = np.searchsorted(keys >> np.uint64(64 - SLICE_BITS), np.arange((1 << SLICE_BITS) + 1, dtype=np.uint64)) * _REST_BYTES
        rows = [(i, data[a:b]) for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if a < b]
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int32()), pa.array([d for _, d in rows], pa.binary())],
                                          names=["slice", "packed"])

    for part in parts:
        waiting.append(part)
        size += len(part)
        if size >= _FLUSH:
            yield flush()
            waiting, size = [], 0
    if size:
        yield flush()


def _summary(least: int, frequent: int) -> Callable[[pa.Table], pa.Table]:
    def summarise(rows: pa.Table) -> pa.Table:
        raw = np.frombuffer(b"".join(rows["packed"].to_pylist()), dtype=np.uint8).reshape(-1, _REST_BYTES)
        rest = np.zeros((len(raw), 8), dtype=np.uint8)
        rest[:, :_REST_BYTES] = raw
        keys = np.sort(rest.view("<u8").ravel())
        often = np.unique(keys[frequent - 1:][keys[frequent - 1:] == keys[: max(0, len(keys) - frequent + 1)]]) if frequent else keys[:0]
        if least > 1:
            keys = keys[1:][keys[1:] == keys[:-1]]
        bits = np.zeros(1 << (FILTER_BITS - SLICE_BITS), dtype=bool)
        bits[(keys >> np.uint64(8 * _REST_BYTES - (FILTER_BITS - SLICE_BITS))).astype(np.int64)] = True
        return pa.table({"slice": rows["slice"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()),
                         "often": pa.array([often.tobytes()], pa.binary())})

    return summarise


def _summarise(source: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], least: int, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    packed = source.mapInArrow(lambda batches: pack(map(hashes, batches)), _PACKED)
    bitmap = np.zeros((1 << SLICE_BITS, 1 << (FILTER_BITS - SLICE_BITS - 3)), dtype=np.uint8)
    often = [np.zeros(0, dtype=np.uint64)]
    for row in packed.groupBy("slice").applyInArrow(_summary(least, frequent), "slice int, bits binary, often binary").collect():
        bitmap[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
        often.append(np.frombuffer(row["often"], dtype=np.uint64) | np.uint64(row["slice"] << 8 * _REST_BYTES))
    return bitmap.ravel(), np.concatenate(often)


def hash_filter(source: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], least: int = 1) -> np.ndarray:
    """A bitmap of the hashes that ``hashes`` finds in the rows at least ``least`` (1 or 2) times."""
    return _summarise(source, hashes, least, 0)[0]


def frequent_hashes(source: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], often: int) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of the hashes that occur twice or more, and the leading 49 bits of those that occur ``often``."""
    return _summarise(source, hashes, 2, often)


def in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the bitmap; never false for one that is."""
    at = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def histogram(source: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Counts of all hashes by their leading bits, over all rows."""
    width = 1 << (HISTOGRAM_BITS - 6)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << HISTOGRAM_BITS, dtype=np.int64)
        for batch in batches:
            total += np.bincount((hashes(batch) >> np.uint64(64 - HISTOGRAM_BITS)).astype(np.int64), minlength=len(total))
        codec = pa.Codec("zstd")
        for i in range(64):
            part = total[i * width: (i + 1) * width]
            if part.any():
                data = codec.compress(part.tobytes(), asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([data], pa.binary())], names=["slice", "packed"])

    def add(rows: pa.Table) -> pa.Table:
        total, codec = np.zeros(width, dtype=np.int64), pa.Codec("zstd")
        for data in rows["packed"].to_pylist():
            total += np.frombuffer(codec.decompress(data, width * 8, asbytes=True), dtype=np.int64)
        return pa.table({"slice": rows["slice"][:1], "packed": pa.array([codec.compress(total.tobytes(), asbytes=True)], pa.binary())})

    out = np.zeros(1 << HISTOGRAM_BITS, dtype=np.int64)
    for row in source.mapInArrow(count, _PACKED).groupBy("slice").applyInArrow(add, _PACKED).collect():
        out[row["slice"] * width: (row["slice"] + 1) * width] = np.frombuffer(
            pa.Codec("zstd").decompress(row["packed"], width * 8, asbytes=True), dtype=np.int64)
    return out


def rare_first_levels(counts: np.ndarray) -> np.ndarray:
    """For each counter a small number that grows with how far it stands above the usual."""
    mean = counts.sum() / max(len(counts), 1)
    above = counts - (mean + 4 * np.sqrt(mean) + 1)
    return np.where(above > 0, 1 + np.floor(2 * np.log2(np.maximum(above, 1))), 0).astype(np.uint8)


def ids_of(column: str) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Reads a column of integer ids as hashes; null reads as 0."""
    return lambda batch: mix(pc.fill_null(batch.column(column).cast(pa.int64()), 0).to_numpy(zero_copy_only=False).view(np.uint64), 41)

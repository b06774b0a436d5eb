"""Removes byte strings that an earlier document holds too, found by sorting suffixes.

A byte goes when it is covered by a string of 50 bytes that also starts in a document
with a smaller id.  Only suffixes that can be repeated are sorted, and each only
as deep as 50 bytes:

- Every 50-byte string is labelled by the smallest hash of the 14-byte strings in it.  Equal strings
  have equal labels, and neighbouring strings mostly share one, so a text falls into runs of
  about twenty starts.  Runs whose label occurs once in the corpus are done.
- The other runs are dealt out by label.  A task sorts the suffixes that start in its
  runs, first by multikey quicksort to a shallow depth of 16 bytes; groups that agree
  so far are ordered by blind tries, which look only at the place where a group parts.
- Suffixes that agree in 50 bytes form a class; all but those of its smallest document go.

Labels of very common passages are split by document.  What such a part cannot settle
alone, the smallest document of each class, is compared across parts by a digest of the string.
Whole copies of a text are settled by their digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fileintake.llm.counting import frequent_hashes, hash_filter, ids_of, in_filter
from fileintake.llm.textbytes import Block, blocks, mix, prefix_hash, span_hash
from fileintake.session import materialize

LENGTH = 50
GRAM = 14
#: Runs with one label that are sorted together; more are split by document.
TOGETHER = 20_000
#: Parts that the documents with such a label are split into.
SPREAD = 1024
#: Suffixes that are sorted at once, as a rule; never more than twice as many beside the distinct ones.
CHUNK = 400_000


def label_runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring 50-byte strings with one label: label, text, first start in the block, number."""
    n = len(block.data)
    if n < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    at = np.arange(n - GRAM + 1)
    low = span_hash(prefix_hash(block.data), at, at + GRAM)
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span:])
    owner = np.repeat(np.arange(len(block)), np.diff(block.offsets))[: len(low)]
    fits = np.arange(len(low)) + LENGTH <= block.offsets[1:][owner]
    new = np.ones(len(low), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    number = np.add.reduceat(fits.astype(np.int64), first)
    first, number = first[number > 0], number[number > 0]
    # The smallest of many hashes is small itself, so it is hashed once more.
    return mix(low[first], 21), owner[first], first, number


def sort_suffixes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orders rows of 50 bytes; returns the order and, along it, the class of equal rows."""
    n = len(strings)
    words = np.zeros((n, 56), dtype=np.uint8)
    words[:, :LENGTH] = strings
    words = words.view(">u8").astype(np.uint64)
    # Shallow: multikey quicksort on the first two words of eight bytes.
    order = np.argsort(words[:, 0])
    group = np.concatenate([[0], np.cumsum(np.diff(words[order, 0]) != 0)])
    order = order[np.lexsort((words[order, 1], group))]
    shallow = words[order, :2]
    parts = np.ones(n, dtype=bool)
    parts[1:] = (shallow[1:] != shallow[:-1]).any(axis=1)
    # Deep: one blind trie per group. A node skips what its suffixes share and branches where the first of them parts.
    place = np.arange(n)
    while len(place):
        group = np.cumsum(parts[place]) - 1
        heads = np.flatnonzero(parts[place])
        sizes = np.diff(np.concatenate([heads, [len(place)]]))
        many = (sizes > 1)[group]
        if not many.any():
            break
        place = place[many]
        heads = np.flatnonzero(parts[place])
        group = np.cumsum(parts[place]) - 1
        rest = words[order[place], 2:]
        unlike = rest != rest[heads][group]
        depth = np.minimum.reduceat(np.where(unlike.any(axis=1), unlike.argmax(axis=1), rest.shape[1]), heads)
        branching = (depth < rest.shape[1])[group]
        place, rest, group = place[branching], rest[branching], group[branching]
        if not len(place):
            break
        key = rest[np.arange(len(place)), depth[group]]
        moved = np.lexsort((key, group))
        order[place] = order[place][moved]
        key = key[moved]
        parts[place[1:]] |= (key[1:] != key[:-1]) | (group[1:] != group[:-1])
    return order, np.cumsum(parts) - 1


_RUNS = "slice int, labels binary, docs binary, starts binary, numbers binary, bytes binary"


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start .. start+size-1 of all ranges, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


@dataclass
class Runs:
    """Runs of texts: label, document, first start in its text, number of starts, and the bytes they cover."""

    label: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    number: np.ndarray
    text: np.ndarray

    @classmethod
    def joined(cls, parts: list[Runs]) -> Runs:
        return cls(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(cls)))

    @property
    def begins(self) -> np.ndarray:
        """Where each run's bytes start in ``text``."""
        sizes = self.number + LENGTH - 1
        return np.cumsum(sizes) - sizes

    def pack(self, slices: int, common: np.ndarray) -> pa.RecordBatch:
        """One row per slice of labels; runs with a ``common`` label are spread over more slices by document."""
        into = (self.label % np.uint64(slices)).astype(np.int64)
        hot = np.isin(self.label >> np.uint64(15), common)
        spread = mix(self.label[hot] ^ mix(self.docs[hot].view(np.uint64) % np.uint64(SPREAD), 3)) % np.uint64(slices)
        into[hot] = slices + spread.astype(np.int64)
        order = np.argsort(into, kind="stable")
        into, sizes = into[order], self.number[order] + LENGTH - 1
        text, ends = self.text[_ranges(self.begins[order], sizes)], np.concatenate([[0], np.cumsum(sizes)])
        edges = np.flatnonzero(np.concatenate([[True], into[1:] != into[:-1], [True]]))
        numbers = [x[order] for x in (self.label, self.docs, self.starts, self.number)]
        codec = pa.Codec("zstd")
        rows = [(int(into[a]), *(x[a:b].tobytes() for x in numbers), codec.compress(text[ends[a]: ends[b]].tobytes(), asbytes=True))
                for a, b in zip(edges[:-1], edges[1:])]
        kinds = [pa.int32(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["slice", "labels", "docs", "starts", "numbers", "bytes"])


def _suffixes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(text, LENGTH)[at]


def _pieces(number: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The starts of runs, a bounded number at a time: run and place in it."""
    ends = np.cumsum(number)
    for low in range(0, int(ends[-1]), 2 * CHUNK):
        at = np.arange(low, min(low + 2 * CHUNK, ends[-1]))
        run = np.searchsorted(ends, at, side="right")
        yield run, at - (ends - number)[run]


def _firsts(text: np.ndarray, begins: np.ndarray, number: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs that are too many for one piece: each distinct string once, with its smallest document.

    Texts that repeat themselves have very long runs of few strings.
    """
    strings, owners = np.zeros((0, LENGTH), np.uint8), np.zeros(0, np.int64)
    if number.sum() > 2 * CHUNK:
        for run, place in _pieces(number):
            strings, owners = np.concatenate([strings, _suffixes(text, begins[run] + place)]), np.concatenate([owners, docs[run]])
            order, kind = sort_suffixes(strings)
            heads = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]]))
            strings, owners = strings[order[heads]], np.minimum.reduceat(owners[order], heads)
    return strings, owners


def _settle(rows: pa.Table, slices: int) -> pa.Table:
    """Sorts the suffixes of a slice: starts to remove, and for split labels those still open with digests of their strings."""
    open_too = rows["slice"][0].as_py() >= slices
    label, docs, starts, number = (np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind) for name, kind in (
        ("labels", np.uint64), ("docs", np.int64), ("starts", np.int64), ("numbers", np.int64)))
    codec, parts, at = pa.Codec("zstd"), [], 0
    for packed, sizes in zip(rows["bytes"].to_pylist(), rows["numbers"].to_pylist()):
        own = np.frombuffer(sizes, dtype=np.int64)
        parts.append(np.frombuffer(codec.decompress(packed, int((own + LENGTH - 1).sum()), asbytes=True), dtype=np.uint8))
    text = np.concatenate(parts)
    begins = np.cumsum(number + LENGTH - 1) - (number + LENGTH - 1)
    order = np.argsort(label, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], label[order[1:]] != label[order[:-1]], [True]]))
    many = np.repeat(np.minimum.reduceat(docs[order], edges[:-1]) != np.maximum.reduceat(docs[order], edges[:-1]), np.diff(edges))
    order = order if open_too else order[many]
    out = {"doc_id": [], "start": [], "stop": []}
    strings: list[bytes | None] = []
    while at < len(order):
        # Whole labels, up to a bounded number of suffixes.
        reach = np.cumsum(number[order[at:]])
        end = at + max(1, int(np.searchsorted(reach, CHUNK, side="right")))
        while end < len(order) and label[order[end]] == label[order[end - 1]]:
            end += 1
        runs = order[at:end]
        at = end
        known = _firsts(text, begins[runs], number[runs], docs[runs])
        for run, place in _pieces(number[runs]):
            suffix = _suffixes(text, begins[runs][run] + place)
            owner, start = docs[runs][run], starts[runs][run] + place
            sorted_at, kind = sort_suffixes(np.concatenate([suffix, known[0]]) if len(known[0]) else suffix)
            heads = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]]))
            earliest = np.minimum.reduceat(np.concatenate([owner, known[1]])[sorted_at], heads)[kind]
            class_of, first = np.empty_like(kind), np.empty_like(earliest)
            class_of[sorted_at], first[sorted_at] = kind, earliest
            gone = owner > first[: len(owner)]
            # Neighbouring starts of a run are reported as one range.
            for found, same in ((gone, run), (~gone, class_of[: len(run)]))[: 1 + open_too]:
                joined = found[1:] & found[:-1] & (run[1:] == run[:-1]) & (same[1:] == same[:-1])
                new, last = found.copy(), found.copy()
                new[1:] &= ~joined
                last[:-1] &= ~joined
                out["doc_id"].append(owner[new])
                out["start"].append(start[new])
                out["stop"].append(start[last] + 1)
                strings += [None] * int(new.sum()) if found is gone else [blake2b(row, digest_size=16).digest() for row in suffix[new]]
    columns = {k: pa.array(np.concatenate([np.zeros(0, np.int64), *v])) for k, v in out.items()}
    return pa.table({**columns, "string": pa.array(strings, pa.binary())})


def repeated_starts(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Ranges (doc_id, start, stop) of bytes at which a string of an earlier document starts."""
    texts = docs.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.octet_length("text").alias("size"))
    texts = materialize(texts.where(F.col("size") >= LENGTH), "repeats")
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = texts.join(firsts, "digest").where("doc_id > first").select(
        "doc_id", F.lit(0).cast("long").alias("start"), (F.col("size") - LENGTH + 1).cast("long").alias("stop"))
    spark, id_hashes = docs.sparkSession, ids_of("doc_id")
    originals = spark.sparkContext.broadcast(hash_filter(firsts.select(F.col("first").alias("doc_id")), id_hashes))
    slices = 1 << max(6, int((texts.agg(F.sum("size")).first()[0] or 0) >> 22).bit_length())

    def labels(batch: pa.RecordBatch) -> np.ndarray:
        batch = batch.filter(pa.array(in_filter(originals.value, id_hashes(batch))))
        found = [np.zeros(0, np.uint64)]
        for block in blocks(batch.column(1)):
            label, owner, _, _ = label_runs(block)
            tagged = label ^ mix(owner.astype(np.uint64), 9)
            found.append(label[np.unique(tagged, return_index=True)[1]])
        return np.concatenate(found)

    bitmap, frequent = frequent_hashes(docs, labels, together)
    repeated, common = spark.sparkContext.broadcast(bitmap), spark.sparkContext.broadcast(frequent)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Runs] = []
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(originals.value, id_hashes(batch))))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                label, owner, first, number = label_runs(block)
                keep = in_filter(repeated.value, label.view(np.uint64))
                label, owner, first, number = label[keep], owner[keep], first[keep], number[keep]
                if len(label):
                    waiting.append(Runs(label, ids[block.first + owner], first - block.offsets[owner], number,
                                        block.data[_ranges(first, number + LENGTH - 1)]))
                if sum(len(w.text) for w in waiting) >= 4 << 20:
                    yield Runs.joined(waiting).pack(slices, common.value)
                    waiting.clear()
        if waiting:
            yield Runs.joined(waiting).pack(slices, common.value)

    found = docs.mapInArrow(send, _RUNS).groupBy("slice").applyInArrow(
        lambda rows: _settle(rows, slices), "doc_id long, start long, stop long, string binary")
    found = materialize(found, "repeats")
    # Each part sends a string for its smallest document alone, so at most SPREAD documents meet here.
    same = Window.partitionBy("string")
    late = found.where("string is not null").withColumn("earliest", F.min("doc_id").over(same)).where("doc_id > earliest")
    return found.where("string is null").drop("string").union(late.select("doc_id", "start", "stop")).union(copies)


def remove_repeats(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """One row per document: doc_id, n_bytes, ``removed`` (ranges of bytes) and ``kept`` (the other bytes).

    Strings are judged on the texts as they come, so both sides of an overlap go.  Null, empty and shorter
    texts keep all they have.  A text may repeat itself freely.
    Repeated rows are kept; rows without a doc_id have no place in the order and no row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    starts = repeated_starts(docs, together).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("starts"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                lists = batch.column(2).slice(block.first, len(block))
                sizes = np.diff(block.offsets)
                spans, kept = [], []
                for i, size in enumerate(sizes.tolist()):
                    own, text = lists[i].values, block.data[block.offsets[i]: block.offsets[i + 1]]
                    if own is None or not len(own):
                        spans.append([])
                        kept.append(text.tobytes())
                        continue
                    first, stop = own.field(0).to_numpy(), own.field(1).to_numpy() + LENGTH - 1
                    change = np.zeros(size + 1, dtype=np.int64)
                    np.add.at(change, first[stop <= size], 1)
                    np.add.at(change, stop[stop <= size], -1)
                    gone = np.cumsum(change[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                    kept.append(text[~gone].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(sizes), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept"])

    return docs.join(starts, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")

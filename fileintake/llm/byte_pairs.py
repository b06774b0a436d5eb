"""Byte-level byte-pair encoding and decoding of texts by a public rank file.

A text is cut by the split pattern and no merge crosses a cut.  The merges are
driven by a rank queue, which many pieces share: one bucket per merge rank holds
the positions of the pairs of that rank in the linked list of parts, and a
two-level bitmap over the ranks finds the lowest rank with a find-first-set.
Entries whose parts have merged meanwhile are skipped when they come up.
Pieces of n bytes take O(n log n) steps, so one piece of a megabyte is no
problem.

A null or empty text has no ids.  Repeated texts give equal ids.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces whose ids a worker process remembers, also from task to task; beyond it the memory starts anew.
REMEMBERED_PIECES = 400_000

#: Characters of texts whose new pieces are looked up together, and of new pieces that share a queue: few enough for the processor's cache.
LOOKED_UP, MERGED = 1 << 19, 1 << 12


def merge_pieces(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The ids of every piece: in each, always merge the pair of lowest rank, the leftmost first.

    All pieces lie in one list of parts and share one queue.  ``rank_at`` holds the rank of the pair
    that now starts at a position, so an entry of the queue is stale when its rank differs.
    """
    rank_of = ranks.get
    data = b"".join(pieces)
    n = len(data)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    rank_at = [rank_of(data[i: i + 2]) for i in range(n + 1)]
    bounds = [0, *accumulate(map(len, pieces))]
    for bound in bounds:
        # No pair reaches into the next piece.
        before[bound], rank_at[bound - 1] = -1, None
    # Positions by rank; bit r & 255 of words[r >> 8] is set while rank r has any, bit w of summary while word w has.
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    for i, rank in enumerate(rank_at):
        if rank is not None:
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
    summary = 0
    for word in words:
        summary |= 1 << word
    while summary:
        word = (summary & -summary).bit_length() - 1
        bits = words[word]
        low = bits & -bits
        rank = word << 8 | low.bit_length() - 1
        words[word] = bits = bits ^ low
        if not bits:
            summary &= summary - 1
        bucket = buckets.pop(rank)
        bucket.sort()
        for done, start in enumerate(bucket, 1):
            if rank_at[start] != rank:
                continue
            middle = after[start]
            end = after[start] = after[middle]
            rank_at[middle] = rank_at[start] = None
            lowest = rank
            # The new part opens one pair and closes another.
            left = before[start]
            if before[end] >= 0:
                before[end] = start
                opened = rank_at[start] = rank_of(data[start: after[end]])
                if opened is not None:
                    if opened in buckets:
                        buckets[opened].append(start)
                    else:
                        buckets[opened] = [start]
                        word = opened >> 8
                        words[word] = words.get(word, 0) | 1 << (opened & 255)
                        summary |= 1 << word
                    if opened < lowest:
                        lowest = opened
            if left >= 0:
                closed = rank_at[left] = rank_of(data[left:end])
                if closed is not None:
                    if closed in buckets:
                        buckets[closed].append(left)
                    else:
                        buckets[closed] = [left]
                        word = closed >> 8
                        words[word] = words.get(word, 0) | 1 << (closed & 255)
                        summary |= 1 << word
                    if closed < lowest:
                        lowest = closed
            if lowest < rank and done < len(bucket):
                # A lower rank comes first; the rest of this one waits.
                buckets[rank] = bucket[done:]
                word = rank >> 8
                words[word] = words.get(word, 0) | 1 << (rank & 255)
                summary |= 1 << word
                break
    found = []
    for piece, i, end in zip(pieces, bounds, bounds[1:]):
        if piece in ranks:
            found.append([ranks[piece]])
            continue
        ids = []
        while i < end:
            ids.append(ranks[data[i: after[i]]])
            i = after[i]
        found.append(ids)
    return found


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece."""
    return merge_pieces([piece], ranks)[0]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Encoder:
    """Encodes texts with a memory of the packed ids of pieces; only pieces of up to 64 characters are remembered."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.find = regex.compile(pattern).findall
        self.ranks = ranks
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text.  New pieces of neighbouring texts are merged together."""
        out, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= LOOKED_UP:
                out += self._encode(waiting)
                waiting, size = [], 0
        return out + self._encode(waiting)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = [self.find(text) for text in texts]
        pieces = set().union(*found)
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known.clear()
            new = pieces
        known, some, size = self.known, [], 0
        for piece in new:
            some.append(piece)
            size += len(piece)
            if size >= MERGED:
                self._learn(some)
                some, size = [], 0
        self._learn(some)
        ids = [np.frombuffer(b"".join(map(known.__getitem__, own)), dtype=np.int32) for own in found]
        for piece in new:
            if len(piece) > 64:
                del known[piece]
        return ids

    def _learn(self, pieces: list[str]) -> None:
        merged = merge_pieces([piece.encode("utf-8") for piece in pieces], self.ranks)
        self.known.update((piece, array("i", ids).tobytes()) for piece, ids in zip(pieces, merged))


_encoders: dict[int, Encoder] = {}


def _encoder(ranks: dict[bytes, int]) -> Encoder:
    """The process's encoder for these ranks, with what it remembers from earlier tasks."""
    key = hash(frozenset(ranks.items()))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(ranks)
    return _encoders[key]


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=pa.int32()))


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, the token ids of the whole text in order.

    ``rank_file`` is read once where the job is submitted and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = encoder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(ids)], names=["doc_id", "ids"])

    narrow = docs.selectExpr(f"cast(`{id_col}` as bigint) doc_id", f"`{text_col}` text")
    return narrow.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes that the ``ids`` of each row stand for."""
    ranks = read_ranks(rank_file)
    tokens: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def join(vocabulary: pa.Array, lists: pa.ListArray) -> pa.Array:
        """The tokens' bytes, copied one after the other; the lists' bounds then cut them into texts."""
        taken = vocabulary.take(lists.flatten())
        if taken.null_count:
            raise ValueError("An id stands for no token")
        _, offsets, data = taken.buffers()
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
        ends = np.frombuffer(offsets, dtype=np.int32)[taken.offset:][bounds] if len(taken) else np.zeros(len(bounds), dtype=np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(np.ascontiguousarray(ends, dtype=np.int32)), data or pa.py_buffer(b"")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(shared.value, pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), join(vocabulary, part.column(1))], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

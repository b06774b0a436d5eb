"""Finds credentials in texts by their form and by how badly a tokenizer compresses them.

Three patterns find assignments of passwords and keys, access key ids and long
hexadecimal strings.  A fourth test looks at every other long run of letters, digits
and the signs of base64: a vocabulary learned from text covers ordinary words with
few tokens, but needs one for every one or two characters of a random string.
Digests, UUIDs and plain numbers are as random but no secrets, so they are left out
of that test.

A null or empty text has no spans.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from fileintake.llm.byte_pairs import PATTERN

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}|[0-9_=+/-]+)", re.IGNORECASE | re.ASCII)

#: A run with fewer characters per token than this is taken for random.
CHARS_PER_TOKEN = 1.9

#: Longer runs are measured in pieces of this many characters.
_PIECE = 512


class Scanner:
    """Finds the spans of one text; holds the vocabulary of the random-string test."""

    def __init__(self, ranks: bytes, chars_per_token: float = CHARS_PER_TOKEN) -> None:
        pairs = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines()) if t}
        self.encode = tiktoken.Encoding("secrets", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={}).encode_ordinary
        self.limit = chars_per_token

    def looks_random(self, run: str) -> bool:
        if _KNOWN.fullmatch(run) or run.isalpha() and (run.islower() or run[1:].islower()):
            return False
        tokens = sum(len(self.encode(run[i: i + _PIECE])) for i in range(0, len(run), _PIECE))
        return len(run) < self.limit * tokens

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        taken = sorted((s, e) for s, _, e in found)
        at, reach = 0, 0
        for m in _LONG.finditer(text):
            while at < len(taken) and taken[at][0] < m.end():
                reach = max(reach, taken[at][1])
                at += 1
            if reach <= m.start() and self.looks_random(m[0]):
                found.append((m.start(), 3, m.end()))
        return [(s, e, KINDS[k]) for s, k, e in sorted(found)]


def _rank_bytes(rank_file: str | None) -> bytes:
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def find_secrets(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """One row per document: doc_id and ``spans``, its secrets by position, then kind.

    A string that a pattern has found is not reported as random once more.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_rank_bytes(rank_file))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = [[{"kind": k, "start": s, "end": e} for s, e, k in scanner.spans(t)] if t else []
                        for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, type=pa.list_(span))], names=["doc_id", "spans"])

    narrow = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return narrow.mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every secret replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The documents with their secrets masked; all other columns and rows stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(_rank_bytes(rank_file))
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [mask(t, found) if t and (found := scanner.spans(t)) else t for t in part.column(column).to_pylist()]
                masked = pc.cast(pa.array(texts, type=pa.string()), part.schema.field(column).type)
                yield part.set_column(column, part.schema.field(column), masked)

    return docs.mapInArrow(run, docs.schema)

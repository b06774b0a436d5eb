"""Tells the language of a text by cross-parsing it against labelled text of each language.

A suffix automaton of a language's sample text recognises every string that occurs
in the sample.  The text is cut greedily into the longest phrases that do; the
closer its language is to the sample's, the fewer phrases it takes.  The language
with the fewest phrases, scaled by the length of its sample, wins.

The parse runs on UTF-8 bytes in lower case with one space for anything between
words.  Long texts are parsed in strips side by side, so the automata of all
strips of a batch advance together; every byte of a text is parsed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileintake.llm.textbytes import Block, blocks

#: Bounds of the sample that a language is learned from: documents, and characters of each, in pieces from all over it.
SAMPLE_DOCUMENTS = 64
SAMPLE_CHARACTERS = 400
SAMPLE_PIECES = 4

STRIP = 256

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = ord(" ")
_FOLD[ord("a"): ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"): ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def fold(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case with single spaces between words, and their new offsets."""
    data = _FOLD[block.data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[block.offsets]


def automaton(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The suffix automaton of ``text``: a code per byte value, and a table (state, code) -> state.

    State 0 means that no occurrence continues with the byte.  State 1 is left by
    nothing and swallows the padding of strips; state 2 is the start.
    """
    step: list[dict[int, int]] = [{}, {}, {}]
    link, length, last = [0, 0, -1], [0, 0, 0], 2
    for c in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(2)
        p = last
        while p != -1 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p != -1:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    symbols = np.unique(np.frombuffer(text, dtype=np.uint8))
    codes = np.full(257, len(symbols), dtype=np.int32)
    codes[symbols] = np.arange(len(symbols))
    codes[256] = len(symbols) + 1
    table = np.zeros((len(step), len(symbols) + 2), dtype=np.int32)
    for state, edges in enumerate(step):
        for c, to in edges.items():
            table[state, codes[c]] = to
    table[1, :] = 1
    table[:, codes[256]] = 1
    return codes, table


def count_phrases(model: tuple[np.ndarray, np.ndarray], strips: np.ndarray) -> np.ndarray:
    """Phrases of each strip (a column of byte values, 256 past its end)."""
    codes, table = model
    width = table.shape[1]
    flat = table.ravel()
    symbols = codes[strips]
    start = 2 * width
    # No phrase is open in state 0, which has no way on: the next byte opens one.
    state = np.zeros(strips.shape[1], dtype=np.int64)
    phrases = np.zeros(strips.shape[1], dtype=np.int64)
    for row in symbols:
        following = flat[state + row]
        stuck = np.flatnonzero(following == 0)
        if len(stuck):
            # The phrase ends before this byte, which opens the next one; an unknown byte is a phrase by itself.
            phrases[stuck] += 1
            following[stuck] = flat[start + row[stuck]]
        state = following.astype(np.int64) * width
    return phrases


_models: dict[int, list] = {}


class Parser:
    """Phrase counts of texts against the sample of every language."""

    def __init__(self, samples: dict[str, bytes]) -> None:
        self.languages = sorted(samples)
        key = hash(tuple(sorted(samples.items())))
        if key not in _models:
            _models.clear()
            _models[key] = [automaton(samples[x]) for x in self.languages]
        self.models = _models[key]
        self.scale = np.array([math.log2(len(samples[x]) + 2) for x in self.languages])

    def costs(self, block: Block) -> np.ndarray:
        """Scaled phrase counts: one row per text, one column per language."""
        data, offsets = fold(block)
        lengths = np.diff(offsets)
        strips = -(-lengths // STRIP)
        owner = np.repeat(np.arange(len(lengths)), strips)
        first = np.concatenate([[0], np.cumsum(strips)])[:-1]
        begins = offsets[:-1][owner] + (np.arange(len(owner)) - first[owner]) * STRIP
        ends = np.minimum(begins + STRIP, offsets[1:][owner])
        out = np.zeros((len(lengths), len(self.models)))
        for lo in range(0, len(owner), 8192):
            at = begins[lo: lo + 8192] + np.arange(STRIP)[:, None]
            inside = at < ends[lo: lo + 8192]
            table = np.where(inside, data[np.minimum(at, len(data) - 1)], 256).astype(np.int32)
            for j, model in enumerate(self.models):
                out[:, j] += np.bincount(owner[lo: lo + 8192], count_phrases(model, table), len(lengths))
        return out * self.scale


def spread(text: Column, characters: int, pieces: int = SAMPLE_PIECES) -> Column:
    """A short text whole; of a longer one equal pieces from its beginning to its end."""
    size = characters // pieces
    gap = F.length(text) - size
    cut = [F.substring(text, (gap * i / (pieces - 1)).cast("int") + 1, F.lit(size)) for i in range(pieces)]
    return F.when(F.length(text) <= characters, text).otherwise(F.concat_ws(" ", *cut))


def collect_samples(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> dict[str, bytes]:
    """Sample text per language from rows (doc_id, text, lang): a bounded, repeatable choice."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "piece")
    pieces = labelled.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}")).select(
        "lang", "doc_id", spread(F.col("text"), characters).alias("piece"))
    rows = pieces.withColumn("n", F.row_number().over(order)).where(F.col("n") <= documents).orderBy("lang", "n").collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["piece"])
    samples = {}
    for lang, parts in texts.items():
        (block,) = blocks(pa.array(["\n".join(parts)]), 1 << 40)
        samples[lang] = fold(block)[0].tobytes()
    return samples


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """One row per document: doc_id, lang_pred and score.

    ``lang_pred`` is the language with the fewest phrases, the first by name on a tie.
    ``score`` is its share when every further phrase halves a language's odds, so it lies
    between 0 and 1.  A text that is null or has no letter gives ``und`` and 0, and
    so does every text when no language could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not shared.value:
            for batch in batches:
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(["und"] * n, pa.string()), pa.array([0.0] * n, pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])
            return
        parser = Parser(shared.value)
        names = np.array([*parser.languages, "und"], dtype=object)
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows = batch.slice(block.first, len(block))
                costs = parser.costs(block)
                best = costs.argmin(axis=1)
                lead = (costs - costs.min(axis=1, keepdims=True)) / parser.scale
                score = 1 / np.exp2(-np.minimum(lead, 60)).sum(axis=1)
                spoken = rows.column(2).to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(names[np.where(spoken, best, len(names) - 1)], pa.string()),
                     pa.array(np.where(spoken, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter.alias("has_letter"))
    return narrow.mapInArrow(run, "doc_id long, lang_pred string, score double")

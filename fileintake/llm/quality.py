"""Quality rules: fixed limits on simple counts, then a classifier trained on labelled rows.

The classifier is a logistic regression over hashed words, word pairs and runs of four
bytes.  Each kind of feature enters by its share of the text, so long and short
texts are judged alike.  Its scores are turned into probabilities by a sigmoid fitted
on labelled rows that the regression has not seen, and compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileintake.llm.textbytes import Block, Words, blocks, mix, prefix_hash, span_hash, windows, words
from fileintake.session import materialize

#: Labelled documents that the classifier is fitted on at most, and bytes of their whole texts together.
TRAINING_ROWS = 4000
TRAINING_BYTES = 32 << 20

#: A text is kept when the probability that it is good reaches this.
KEEP_FROM = 0.5

FEATURE_BITS = 18
STEPS = 1 << 20
_SIZE = 1 << FEATURE_BITS
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds."""
    running = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=running[1:])
    return np.diff(running[bounds])


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries that equal another of the same owner: all of them, and all but the first."""
    tagged = mix(keys ^ mix(owner.astype(np.uint64), 5))
    order = np.argsort(tagged, kind="stable")
    same = tagged[order[1:]] == tagged[order[:-1]]
    every, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    every[order[1:][same]] = True
    every[order[:-1][same]] = True
    later[order[1:][same]] = True
    return every, later


def base_counts(block: Block, found: Words) -> dict[str, np.ndarray]:
    """The counts that the fixed limits look at, one entry per text.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word that equal
    an earlier line, ``n_repeat_words`` words in runs of three that occur more than once.
    """
    n = len(block)
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    word_chars = _sums(characters[found.ends] - characters[found.starts], found.bounds)
    # A line ends before a newline or with its text.
    newlines = np.flatnonzero(block.data == 10)
    begins = np.concatenate([block.offsets[:-1], newlines + 1])
    owner = np.concatenate([np.arange(n), np.searchsorted(block.offsets, newlines, side="right") - 1])
    order = np.lexsort((begins, owner))
    begins, owner = begins[order], owner[order]
    ends = np.concatenate([begins[1:] - 1, [0]])
    last = np.concatenate([owner[1:] != owner[:-1], [True]])
    ends[last] = block.offsets[1:][owner[last]]
    spoken = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, begins)
    begins, ends, owner = begins[spoken], ends[spoken], owner[spoken]
    _, again = _repeats(span_hash(prefix_hash(block.data), begins, ends), owner)
    # Runs of three words: mark every word of a run that is found twice.
    hashes, runs, at = windows(found, 3)
    every, _ = _repeats(hashes, np.repeat(np.arange(n), runs))
    every &= np.repeat(found.counts >= 3, runs)
    covered = np.zeros(len(found.starts) + 2, dtype=bool)
    for j in range(3):
        covered[at[every] + j] = True
    return {
        "n_words": found.counts.astype(np.int64), "word_chars": word_chars,
        "n_symbols": _sums(_SYMBOLS[block.data], block.offsets),
        "n_dup_lines": np.bincount(owner[again], minlength=n).astype(np.int64),
        "n_repeat_words": _sums(covered[: len(found.starts)], found.bounds),
    }


def features(block: Block, found: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature: slots in a table of weights, and where each text's slots start."""
    shift = np.uint64(64 - FEATURE_BITS)
    pairs, runs, _ = windows(found, 2)
    grams = np.zeros(len(block.data), dtype=np.uint32)
    padded = np.concatenate([block.data, np.zeros(3, dtype=np.uint8)])
    for j in range(4):
        grams |= padded[j: j + len(grams)].astype(np.uint32) << np.uint32(8 * j)
    grams *= np.uint32(0x9E3779B1)
    # A run that reaches into the next text is none: a text's score must not depend on its neighbours.
    whole = np.ones(len(grams) + 1, dtype=bool)
    starts, ends = block.offsets[:-1], block.offsets[1:]
    for j in range(1, 4):
        whole[np.where(ends > starts, np.maximum(ends - j, starts), len(grams))] = False
    whole = whole[:-1]
    return [
        ((found.hashes >> shift).astype(np.int64), found.bounds),
        ((pairs >> shift).astype(np.int64) + _SIZE, np.concatenate([[0], np.cumsum(runs)])),
        ((grams[whole] >> np.uint32(32 - FEATURE_BITS)).astype(np.int64) + 2 * _SIZE, np.concatenate([[0], np.cumsum(whole)])[block.offsets]),
    ]


@dataclass
class Model:
    """Weights of the hashed features in steps of 1 / ``STEPS``, and the sigmoid that turns a score into a probability.

    Sums of whole numbers are exact, whatever stands before a text in its block.
    """

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, block: Block, found: Words) -> np.ndarray:
        score = np.zeros(len(block))
        for slots, bounds in features(block, found):
            score += _sums(self.weights[slots], bounds) / (np.maximum(np.diff(bounds), 1) * STEPS)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50)))


@dataclass
class Counts:
    """Features of neighbouring texts, text after text: slot, and the slot's share of its kind."""

    first: int
    sizes: np.ndarray
    slots: np.ndarray
    shares: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.first, self.first + len(self.sizes)), self.sizes)

    def score(self, weights: np.ndarray, texts: int) -> np.ndarray:
        return np.bincount(self.rows, self.shares * weights[self.slots], texts)


def _count(texts: pa.ChunkedArray) -> list[Counts]:
    """The features of all texts, in two arrays that are given back to the system as a whole after the training.

    A text has at most two features per byte; the unused end of the arrays takes no memory.
    """
    room = 2 * (pc.sum(pc.binary_length(texts)).as_py() or 0) + 2 * len(texts)
    slots, shares = np.empty(room, dtype=np.int32), np.empty(room, dtype=np.float32)
    out, at = [], 0
    for block in blocks(texts, 1 << 19):
        for found, bounds in features(block, words(block)):
            sizes = np.diff(bounds)
            key, count = np.unique(np.repeat(np.arange(len(block)), sizes) * (3 * _SIZE) + found, return_counts=True)
            rows, own = key // (3 * _SIZE), slice(at, at + len(key))
            slots[own], shares[own] = key % (3 * _SIZE), count / sizes[rows]
            out.append(Counts(block.first, np.bincount(rows, minlength=len(block)), slots[own], shares[own]))
            at += len(key)
    return out


def _descend(counts: list[Counts], good: np.ndarray, fitted: np.ndarray, steps: int) -> np.ndarray:
    """Logistic regression on the ``fitted`` texts by gradient steps that are scaled per feature."""
    weights, seen = np.zeros(3 * _SIZE), np.full(3 * _SIZE, 1e-8)
    share = good[fitted].mean()
    balance = np.where(good, 0.5 / share, 0.5 / (1 - share)) * fitted / fitted.sum()
    for _ in range(steps):
        score = sum(c.score(weights, len(good)) for c in counts)
        error = (good - 1 / (1 + np.exp(-np.clip(score, -50, 50)))) * balance
        gradient = np.zeros(3 * _SIZE)
        for c in counts:
            gradient += np.bincount(c.slots, c.shares * error[c.rows], 3 * _SIZE)
        seen += gradient * gradient
        weights += 2.0 * gradient / np.sqrt(seen)
    return np.rint(weights * STEPS).astype(np.int32)


def train(texts: pa.ChunkedArray, good: np.ndarray, steps: int = 40) -> Model | None:
    """Fits the regression on four of five rows and the sigmoid on the fifth; None unless both classes occur."""
    held = np.arange(len(good)) % 5 == 4
    if any(len(np.unique(good[part])) < 2 for part in (held, ~held)):
        return None
    counts = _count(texts)
    weights = _descend(counts, good, ~held, steps)
    score = sum(c.score(weights / STEPS, len(good)) for c in counts)[held]
    # The sigmoid: Newton steps with softened targets, so that a perfect split stays finite.
    target = np.where(good[held], 1 - 1 / (good[held].sum() + 2), 1 / ((~good[held]).sum() + 2))
    design = np.stack([score, np.ones(len(score))], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        fit += np.clip(np.linalg.solve(curve, design.T @ (target - p)), -5, 5)
    return Model(weights, float(fit[0]), float(fit[1]))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, size: int = TRAINING_BYTES) -> Model | None:
    """Trains on whole texts of labelled documents, chosen by the hash of their ids.

    At most ``rows`` are taken, and no more once their texts fill ``size`` bytes; a text that alone is longer is passed over.
    Of rows with equal ids the smallest text counts.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") > 0).alias("good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(rows)
    # At most ``rows`` ids, so the labelled side is small enough to send to every task.
    joined = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = materialize(joined.groupBy("doc_id", "good").agg(F.min("text").alias("text")), "quality")
    taken, total = [], 0
    for row in known.select("doc_id", F.octet_length("text").alias("n")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if total + row["n"] <= size:
            taken.append(row["doc_id"])
            total += row["n"]
    found = known.where(F.col("doc_id").isin(taken)).toArrow()
    found = found.sort_by([(name, "ascending") for name in ("doc_id", "text", "good")])
    found = found.take(np.random.RandomState(7).permutation(len(found)))
    return train(found["text"], found["good"].to_numpy())


SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, good_probability double")


def _judge(column: pa.Array, model: Model | None) -> Iterator[tuple[Block, dict[str, np.ndarray]]]:
    for block in blocks(column):
        found = words(block)
        out = base_counts(block, found)
        out["base_failed"] = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
        p = model.probability(block, found) if model else np.ones(len(block))
        out["kept"] = ~out["base_failed"] & (p >= KEEP_FROM)
        out["good_probability"] = p
        yield block, out


def assess(docs: DataFrame, model: Model | None) -> DataFrame:
    """One row per document: the counts, ``base_failed``, ``kept`` and the probability that it is good.

    A text fails the fixed limits with fewer than 50 words, or when more than half of its
    words stand in repeated runs of three; null and empty texts therefore fail.  Without a
    model (no labels of both classes) only the fixed limits decide.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, out in _judge(batch.column(1), shared.value):
                ids = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, out.values())], names=["doc_id", *out])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, SCHEMA)


def keep_good(docs: DataFrame, model: Model | None) -> DataFrame:
    """The documents that ``assess`` keeps, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, out in _judge(batch.column(column), shared.value):
                yield batch.slice(block.first, len(block)).filter(pa.array(out["kept"]))

    return docs.mapInArrow(run, docs.schema)

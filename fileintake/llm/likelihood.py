"""Scores texts by how well each word follows from the words on both sides of it.

The words of the whole corpus are counted.  The most frequent ones, more of them the larger the
corpus, are tokens of their own; the others share tokens by hash.  Tokens fall into classes of
about equal mass.  A small network reads the two tokens before and the two after a position and
predicts first the class of the token between them and then the token among the members of its
class.  A word that shares its token counts by its own frequency among the words that do.  The sum
of the logarithms over all positions is the text's pseudo-likelihood.

Counts of the more frequent words go to every task; those of all others stay in a distributed table
and are joined to the texts.  Every task trains on its own part of the corpus, from a common start,
and the networks are averaged in two steps, so all positions of all documents take part and no task
or driver sees more than its share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileintake.llm.textbytes import Words, blocks, words
from fileintake.session import materialize

#: Tokens that rarer words share.
SHARED = 1024
#: Words with a token of their own: so many, or this multiple of the square root of the corpus's words if that is more.
LEAST_OWN, OWN_GROWTH = 4096, 2
#: Words whose counts are sent to every task, as a multiple of those with a token of their own.
KNOWN = 20
HIDDEN = 32
AROUND = (-2, -1, 1, 2)
BATCH = 4096
PIECES = 16


@dataclass
class Vocabulary:
    """Tokens in descending order of mass, so that the members of a class are neighbours.

    ``hashes`` are the known words in ascending order, with their ``tokens`` and log shares of them.
    ``slots`` are the shared tokens and ``log_slots`` the logarithms of their masses.
    Class i has the tokens from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    tokens: np.ndarray
    log_share: np.ndarray
    slots: np.ndarray
    log_slots: np.ndarray
    log_mass: np.ndarray
    classes: np.ndarray
    bounds: np.ndarray

    def encode(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token and log share of every word, and whether its count is known; else the logarithm of its count is still to be added."""
        slot = (found % np.uint64(SHARED)).astype(np.int64)
        if not len(self.hashes):
            return self.slots[slot], -self.log_slots[slot], np.zeros(len(found), dtype=bool)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        known = self.hashes[at] == found
        return np.where(known, self.tokens[at], self.slots[slot]), np.where(known, self.log_share[at], -self.log_slots[slot]), known


def _exponentials(scores: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Turns the scores of many rows, one after the other, into exponentials.

    Returns the sum of each row, which begins at ``starts``, and the logarithm of the share of its ``chosen`` entry.
    """
    if max(scores.max(), -scores.min()) > 60:
        # So far from zero a sum could leave the range of the numbers; shares stay the same when a row is shifted.
        scores -= np.repeat(np.maximum.reduceat(scores, starts), np.diff(starts, append=len(scores)))
    found = scores[chosen]
    np.exp(scores, out=scores)
    sums = np.add.reduceat(scores, starts)
    return sums, found - np.log(sums)


@dataclass
class Network:
    """Embeddings per place around the gap, and weights from the hidden layer to the classes and to the tokens within them.

    The last row of ``out`` and ``inner`` belongs to a hidden value that is always 1.
    """

    places: np.ndarray
    out: np.ndarray
    inner: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary, seed: int = 5) -> Network:
        random = np.random.default_rng(seed)
        tokens, classes = len(vocabulary.classes), len(vocabulary.bounds) - 1
        places = random.standard_normal((len(AROUND), tokens + 1, HIDDEN), dtype=np.float32) * np.float32(0.1)
        out, inner = np.zeros((HIDDEN + 1, classes), dtype=np.float32), np.zeros((HIDDEN + 1, tokens), dtype=np.float32)
        out[:HIDDEN] = random.standard_normal((HIDDEN, classes), dtype=np.float32) * np.float32(0.1)
        inner[HIDDEN] = vocabulary.log_mass
        return cls(places, out, inner)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        total = self.places[0].take(around[:, 0], axis=0)
        for j in range(1, len(AROUND)):
            total += self.places[j].take(around[:, j], axis=0)
        out = np.ones((len(total), HIDDEN + 1), dtype=np.float32)
        np.tanh(total, out=out[:, :HIDDEN])
        return out

    def weights(self) -> list[np.ndarray]:
        return [self.places, self.out, self.inner]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def filled(self, values: np.ndarray) -> Network:
        """A network of the same shape with the given weights."""
        shapes = [w.shape for w in self.weights()]
        cuts = np.cumsum([w.size for w in self.weights()])[:-1]
        return Network(*(part.reshape(shape) for part, shape in zip(np.split(values, cuts), shapes)))

    def log_likelihood(self, vocabulary: Vocabulary, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each target token between the tokens around it."""
        if not len(target):
            return np.zeros(0, dtype=np.float32)
        order = np.argsort(vocabulary.classes[target], kind="stable")
        found = _Shares(self, vocabulary, around[order], target[order])
        out = np.empty(len(target), dtype=np.float32)
        out[order] = found.class_logs + found.inner_logs
        return out


class _Shares:
    """Exponentials of the scores of all classes, and of all members of the target's class, for targets in order of class."""

    def __init__(self, model: Network, vocabulary: Vocabulary, around: np.ndarray, target: np.ndarray) -> None:
        classes, bounds = vocabulary.classes[target], vocabulary.bounds
        self.hidden = model.hidden(around)
        self.by_class = self.hidden @ model.out
        starts = np.arange(len(target)) * self.by_class.shape[1]
        self.class_at = starts + classes
        self.class_sums, self.class_logs = _exponentials(self.by_class.ravel(), starts, self.class_at)

        # Rows of the same class have equally many members, so they form a matrix within ``inner``.
        ends = np.cumsum(np.diff(bounds)[classes])
        starts = np.concatenate([[0], ends[:-1]])
        self.inner = np.empty(ends[-1], dtype=np.float32)
        heads = np.flatnonzero(np.diff(classes, prepend=-1))
        tails = np.append(heads[1:], len(target))
        columns = (heads, tails, bounds[classes[heads]], bounds[classes[heads] + 1], starts[heads], ends[tails - 1])
        self.groups = [(slice(a, b), slice(lo, hi), self.inner[first:last].reshape(b - a, hi - lo))
                       for a, b, lo, hi, first, last in zip(*(c.tolist() for c in columns))]
        for rows, members, scores in self.groups:
            np.matmul(self.hidden[rows], model.inner[:, members], out=scores)
        self.inner_at = starts + target - bounds[classes]
        self.inner_sums, self.inner_logs = _exponentials(self.inner, starts, self.inner_at)


def _sum_by_token(tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens and the sum of the rows of each."""
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    heads = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    sums, sizes = rows.take(order[heads], axis=0), np.diff(heads, append=len(order))
    # Most tokens occur once and need no adding up.
    several = np.flatnonzero(sizes > 1)
    if len(several):
        ends = np.cumsum(sizes[several])
        sums[several] = np.add.reduceat(rows.take(order[np.repeat(sizes > 1, sizes)], axis=0), ends - sizes[several])
    return tokens[heads], sums


class Trainer:
    """Gradient steps scaled by the size of earlier ones (Adagrad)."""

    def __init__(self, vocabulary: Vocabulary, rate: float = 0.1) -> None:
        self.vocabulary, self.model, self.rate = vocabulary, Network.start(vocabulary), rate
        model = self.model
        # The weights of a token share one size; its bias has its own.
        shapes = (model.places.shape[:2], model.out.shape, (2, model.inner.shape[1]))
        self.seen = [np.full(shape, 1e-6, np.float32) for shape in shapes]

    def step(self, around: np.ndarray, target: np.ndarray) -> None:
        model, n = self.model, len(target)
        order = np.argsort(self.vocabulary.classes[target], kind="stable")
        around = around[order]
        found = _Shares(model, self.vocabulary, around, target[order])

        # The error of a score is its share, less 1 for the target, over n: here still times the row's sum and n.
        error, scale = found.by_class, 1 / (found.class_sums * n)
        error.ravel()[found.class_at] -= found.class_sums
        back = (error @ model.out[:HIDDEN].T) * scale[:, None]
        gradient = (error.T @ (found.hidden * scale[:, None])).T
        self.seen[1] += gradient * gradient
        model.out -= self.rate * gradient / np.sqrt(self.seen[1])

        scale = 1 / (found.inner_sums * n)
        found.inner[found.inner_at] -= found.inner_sums
        hidden, inner_back, gradient = found.hidden * scale[:, None], np.empty_like(back), np.zeros_like(model.inner)
        for rows, members, error in found.groups:
            np.matmul(error, model.inner[:HIDDEN, members].T, out=inner_back[rows])
            np.matmul(hidden[rows].T, error, out=gradient[:, members])
        back += inner_back * scale[:, None]
        self.seen[2][0] += np.einsum("ij,ij->j", gradient[:HIDDEN], gradient[:HIDDEN]) / HIDDEN
        self.seen[2][1] += gradient[HIDDEN] * gradient[HIDDEN]
        rates = self.rate / np.sqrt(self.seen[2])
        gradient[:HIDDEN] *= rates[0]
        gradient[HIDDEN] *= rates[1]
        model.inner -= gradient

        back *= 1 - found.hidden[:, :HIDDEN] ** 2
        narrow = np.min_scalar_type(model.places.shape[1])
        for j in range(len(AROUND)):
            tokens, gradient = _sum_by_token(around[:, j].astype(narrow), back)
            seen = self.seen[0][j, tokens] + np.einsum("ij,ij->i", gradient, gradient) / HIDDEN
            self.seen[0][j, tokens] = seen
            gradient *= (self.rate / np.sqrt(seen))[:, None]
            model.places[j][tokens] -= gradient


def _positions(found: Words, tokens: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens with two blanks around every text, and the positions of the real ones."""
    texts = len(found.counts)
    line = np.full(len(tokens) + 2 * (texts + 1), blank, dtype=np.int32)
    at = np.arange(len(tokens)) + 2 * (1 + np.repeat(np.arange(texts), found.counts))
    line[at] = tokens
    return line, at


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word of the corpus in lower case, as a hash, with its number of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.zeros(0, np.uint64), *(words(b, lower=True).hashes for b in blocks(batch.column(0)))]
            word, count = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """Tokens and classes from the counts of all words, and the count up to which words may be unknown to it.

    What reaches the driver grows with the square root of the corpus.
    """
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toArrow()
    n, having = (sizes[c].to_numpy() for c in ("n", "words"))
    own = max(LEAST_OWN, int(OWN_GROWTH * math.sqrt((n * having).sum())))
    reached = np.cumsum(having)
    at = int(np.searchsorted(reached, KNOWN * own, side="right"))
    edge, known = 0, F.lit(True)
    if at < len(n):
        # Of the words with the count at which the room ends, those with the lowest hashes fit in.
        edge = int(n[at])
        part = 1 - (int(reached[at]) - KNOWN * own) / int(having[at])
        known = (F.col("n") > edge) | ((F.col("n") == edge) & (F.col("word") < int(part * 2**64) - 2**63))
    top = counts.where(known).toArrow()
    word, n = top["word"].to_numpy(), top["n"].to_numpy()
    order = np.lexsort((word, -n))
    word, n = word[order], n[order].astype(np.float64)
    own = min(own, len(word))

    # The shared token of a word is its unsigned hash modulo a power of two: its last bits.
    slot = F.col("word").bitwiseAND(SHARED - 1).alias("slot")
    tails = counts.groupBy(slot).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    # Half an occurrence more for every word, and for all unseen ones together, leaves room for the unseen.
    shared = np.full(SHARED, 0.5)
    shared[tails["slot"].to_numpy()] += tails["n"].to_numpy() + tails["words"].to_numpy() / 2
    shared -= np.bincount(word[:own] & (SHARED - 1), n[:own] + 0.5, SHARED)

    mass = np.concatenate([n[:own], shared])
    order = np.argsort(-mass, kind="stable")
    token = np.empty(len(mass), dtype=np.int32)
    token[order] = np.arange(len(mass))
    mass = mass[order]
    middle = (np.cumsum(mass) - mass / 2) / mass.sum()
    _, classes = np.unique((middle * math.sqrt(len(mass))).astype(np.int64), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(classes))])

    slots = word & (SHARED - 1)
    tokens, share = token[own + slots], np.log((n + 0.5) / shared[slots])
    tokens[:own], share[:own] = token[:own], 0
    ascending = np.argsort(word.view(np.uint64))
    found = Vocabulary(word.view(np.uint64)[ascending], tokens[ascending], share[ascending], token[own:], np.log(shared),
                       np.log(mass / np.bincount(classes, mass)[classes]), classes.astype(np.int16), bounds)
    return found, edge


def _average(group: pa.Table) -> pa.Table:
    """Sums packed weights and their shares, in a fixed order so that reruns agree."""
    rows = sorted(group.to_pylist(), key=lambda r: r["task"])
    total = sum(np.frombuffer(r["packed"], dtype=np.float64) for r in rows)
    return pa.table({"piece": group["piece"][:1], "task": group["task"][:1], "weight": pa.array([sum(r["weight"] for r in rows)], pa.float64()),
                     "packed": pa.array([total.tobytes()], pa.binary())})


@dataclass
class Model:
    """A vocabulary, the network that predicts its tokens, and the counts (word, n) of all words that it may not know."""

    vocabulary: Vocabulary
    network: Network
    rare: DataFrame


def train(docs: DataFrame) -> Model:
    """Learns the vocabulary and the network from all positions of all documents."""
    counts = materialize(count_words(docs), "likelihood")
    vocabulary, edge = learn_vocabulary(counts)
    rare = counts.where(F.col("n") <= edge)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        trainer, trained = Trainer(vocabulary), 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = words(block, lower=True)
                line, at = _positions(found, vocabulary.encode(found.hashes)[0], len(vocabulary.classes))
                at = np.random.default_rng(len(at)).permutation(at)
                for lo in range(0, len(at), BATCH):
                    part = at[lo: lo + BATCH]
                    trainer.step(line[part[:, None] + np.array(AROUND)], line[part])
                trained += len(at)
        if trained:
            task = TaskContext.get().partitionId()
            for i, piece in enumerate(np.array_split(trainer.model.flat(), PIECES)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i], pa.int32()), pa.array([task], pa.int32()), pa.array([float(trained)]), pa.array([piece.tobytes()], pa.binary())],
                    names=["piece", "task", "weight", "packed"])

    schema = "piece int, task int, weight double, packed binary"
    models = materialize(docs.select("text").mapInArrow(run, schema), "likelihood")
    tasks = models.where("piece = 0").count()
    if not tasks:
        return Model(vocabulary, Network.start(vocabulary), rare)

    def scaled(group: pa.Table) -> pa.Table:
        rows = [r | {"packed": (np.frombuffer(r["packed"], dtype=np.float32).astype(np.float64) * r["weight"]).tobytes()} for r in group.to_pylist()]
        return _average(pa.Table.from_pylist(rows, schema=group.schema))

    bunch = F.pmod("task", F.lit(max(1, round(math.sqrt(tasks)))))
    sums = models.withColumn("bunch", bunch).groupBy("piece", "bunch").applyInArrow(lambda g: scaled(g.drop_columns(["bunch"])), schema)
    rows = sums.groupBy("piece").applyInArrow(_average, schema).orderBy("piece").collect()
    weights = np.concatenate([(np.frombuffer(r["packed"]) / r["weight"]).astype(np.float32) for r in rows])
    return Model(vocabulary, Network.start(vocabulary).filled(weights), rare)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, n_tokens, log_likelihood (the sum) and mean_log_likelihood.

    Null texts and texts without a word have no tokens, a sum of 0 and a null mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = shared.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = words(block, lower=True)
                tokens, logs, known = vocabulary.encode(found.hashes)
                line, at = _positions(found, tokens, len(vocabulary.classes))
                for lo in range(0, len(at), 8192):
                    part = at[lo: lo + 8192]
                    logs[lo: lo + len(part)] += network.log_likelihood(vocabulary, line[part[:, None] + np.array(AROUND)], line[part])
                total = np.diff(np.concatenate([[0], np.cumsum(logs)])[found.bounds])
                unknown = np.concatenate([[0], np.cumsum(~known)])[found.bounds]
                rare = pa.ListArray.from_arrays(pa.array(unknown, pa.int32()), pa.array(found.hashes[~known].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(found.counts.astype(np.int64)), pa.array(total), rare],
                    names=["doc_id", "n_tokens", "total", "rare"])

    scored = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, total double, rare array<long>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "likelihood")
    # Whole billionths add up to the same sum in any order.
    part = F.round(F.log(F.coalesce("n", F.lit(0)) + 0.5) * 1e9).cast("long")
    own = scored.select("row", F.explode("rare").alias("word")).join(model.rare, "word", "left").groupBy("row").agg(F.sum(part).alias("own"))
    total = F.col("total") + F.coalesce(F.col("own") / 1e9, F.lit(0.0))
    return scored.drop("rare").join(own, "row", "left").select(
        "doc_id", "n_tokens", total.alias("log_likelihood"), F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("mean_log_likelihood"))

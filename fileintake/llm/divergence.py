"""How far the words of each source are from those of its language and of its other sources.

The words that a language keeps are sorted and built into minimal transducers, which turn each
word of the texts into its place in that order.  A second pass over the texts counts places, not strings;
shares are compared place by place, and the order breaks ties.  Everything is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fileintake.functions.positions import global_positions
from fileintake.llm.textbytes import Block, blocks
from fileintake.llm.transducer import Transducer, build
from fileintake.session import materialize

#: Words are runs of ASCII letters and of anything beyond ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32

#: Texts are counted in blocks of this many bytes.
COUNT_BYTES = 8 << 20
#: Words of one transducer, and bytes of transducers sent to the tasks at a time.  A vocabulary beyond that is counted in several passes.
SLICE_WORDS = 1 << 18
PASS_BYTES = 128 << 20
#: A task passes its counts on once it holds so many.
TALLY_ROWS = 1 << 20
#: Places compared in one group: it holds so many counts for each source of a language.
PLACES = 2048
MOST_WORDS = 200
UNIT = 10**9


@dataclass
class Terms:
    """Lower-cased words of a block, one after the other without gaps, and the text of each."""

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray


def terms_of(block: Block) -> Terms:
    inside = _IN_WORD[block.data]
    size = len(inside)
    before, after = np.zeros(size + 1, dtype=bool), np.zeros(size + 1, dtype=bool)
    before[1:], after[:-1] = inside, inside
    before[block.offsets] = False  # a word never spans two texts
    starts = np.flatnonzero(inside & ~before[:-1])
    after[block.offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    per_text = np.diff(np.searchsorted(starts, block.offsets))
    return Terms(_LOWER[block.data[inside]], offsets, np.repeat(np.arange(len(block)), per_text))


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Small numbers for the values of a column, and the values."""
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def _texts_with_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, language and term: the number of texts that hold it."""
    for batch in batches:
        lang, langs = _codes(batch.column("lang"))
        for block in blocks(batch.column("text"), COUNT_BYTES):
            found = terms_of(block)
            column = pa.Array.from_buffers(pa.large_binary(), len(found.text), [None, pa.py_buffer(found.offsets), pa.py_buffer(found.data)])
            term, terms = _codes(column)
            once = np.unique(found.text * max(len(terms), 1) + term)
            keys, n = np.unique(lang[block.first + once // max(len(terms), 1)] * len(terms) + once % max(len(terms), 1), return_counts=True)
            if len(keys):
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(keys // len(terms))), terms.take(pa.array(keys % len(terms))).cast(pa.large_string()).cast(pa.string()), pa.array(n)],
                    names=["lang", "term", "n"])


def kept_terms(texts: DataFrame, least: int = 3) -> DataFrame:
    """Terms in at least ``least`` texts of their language: lang, term, place (from 0, in UTF-8 order)."""
    counted = texts.select("lang", "text").mapInArrow(_texts_with_term, "lang string, term string, n long")
    kept = counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term")
    numbered = global_positions(kept, [F.col("lang"), F.col("term")], "position")
    first = numbered.groupBy("lang").agg(F.min("position").alias("first"))
    return materialize(numbered.join(first, "lang").select("lang", "term", (F.col("position") - F.col("first")).alias("place")), "terms")


def _build_slice(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    packed = build(map(str.encode, rows["term"].to_pylist())).to_bytes()
    return pa.table({"lang": rows["lang"][:1], "first": rows["place"][:1], "packed": pa.array([packed], pa.binary())})


def transducers(kept: DataFrame) -> DataFrame:
    """One transducer per language and ``SLICE_WORDS`` neighbouring terms: lang, first (place), packed."""
    sliced = kept.withColumn("slice", F.floor(F.col("place") / SLICE_WORDS))
    return materialize(sliced.groupBy("lang", "slice").applyInArrow(_build_slice, "lang string, first long, packed binary"), "transducers")


def _passes(built: DataFrame) -> Iterator[list[tuple[str, int, bytes]]]:
    """The transducers in groups of at most ``PASS_BYTES``, or single ones."""
    sizes = built.select("lang", "first", F.length("packed").alias("size")).orderBy("lang", "first").collect()
    group, total = [], 0
    for row in [*sizes, None]:
        if group and (row is None or total + row["size"] > PASS_BYTES):
            wanted = reduce(or_, ((F.col("lang") == r["lang"]) & (F.col("first") == r["first"]) for r in group))
            yield [(r["lang"], r["first"], bytes(r["packed"])) for r in built.where(wanted).collect()]
            group, total = [], 0
        if row is not None:
            group.append(row)
            total += row["size"]


class _Tally:
    """Occurrences per source and place of one transducer's words, as far as a task has counted them."""

    def __init__(self, lang: str, first: int):
        self.lang, self.first, self.size, self.parts = lang, first, 0, {}

    def add(self, place: np.ndarray, source: np.ndarray, names: list[str]) -> None:
        hit = place >= 0
        width = int(place.max(initial=-1)) + 1
        keys = source[hit] * width + place[hit]
        # Counting into a table is faster than sorting, as long as the table is not much larger than the block.
        if len(names) * width <= 4 * len(keys):
            n = np.bincount(keys)
            keys = np.flatnonzero(n)
            n = n[keys]
        else:
            keys, n = np.unique(keys, return_counts=True)
        bounds = np.searchsorted(keys, np.arange(len(names) + 1) * width)
        for i, name in enumerate(names):
            if bounds[i] < bounds[i + 1]:
                part = slice(bounds[i], bounds[i + 1])
                self.parts.setdefault(name, []).append((keys[part] - i * width, n[part]))
        self.size += len(keys)

    def rows(self) -> pa.RecordBatch:
        """What was counted since the last call: lang, source, place, n."""
        names, places, counts = [], [], []
        for name, parts in self.parts.items():
            keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            total = np.zeros(len(keys), dtype=np.int64)
            np.add.at(total, inverse, np.concatenate([n for _, n in parts]))
            names.append(np.full(len(keys), len(names)))
            places.append(keys + self.first)
            counts.append(total)
        source = pa.array(list(self.parts), pa.string()).take(pa.array(np.concatenate(names)))
        lang = pa.array([self.lang]).take(pa.array(np.zeros(len(source), dtype=np.int8)))
        self.size, self.parts = 0, {}
        return pa.RecordBatch.from_arrays([lang, source, pa.array(np.concatenate(places)), pa.array(np.concatenate(counts))],
                                          names=["lang", "source", "place", "n"])


def count_places(texts: DataFrame, built: DataFrame) -> DataFrame:
    """Streams all texts through the transducers: lang, source, place, n (how often that term occurs there)."""
    counts = None
    for group in _passes(built):
        sent = texts.sparkSession.sparkContext.broadcast(group)

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            tallies: dict[str, list[tuple[Transducer, _Tally]]] = {}
            for lang, first, packed in sent.value:
                tallies.setdefault(lang, []).append((Transducer.from_bytes(packed), _Tally(lang, first)))
            for batch in batches:
                (lang, langs), (source, sources) = _codes(batch.column("lang")), _codes(batch.column("source"))
                names = sources.to_pylist()
                for block in blocks(batch.column("text"), COUNT_BYTES):
                    found = terms_of(block)
                    rows = block.first + found.text
                    for code, name in enumerate(langs.to_pylist()):
                        mine = np.flatnonzero(lang[rows] == code)
                        for words, tally in tallies.get(name, []):
                            place = words.positions(found.data, found.offsets[mine], found.offsets[mine + 1])
                            tally.add(place, source[rows[mine]], names)
                            if tally.size > TALLY_ROWS:
                                yield tally.rows()
            for tally in (tally for group in tallies.values() for _, tally in group if tally.size):
                yield tally.rows()

        part = texts.mapInArrow(count, "lang string, source string, place long, n long")
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        return texts.sparkSession.createDataFrame([], "lang string, source string, place long, n long")
    return materialize(counts.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")), "places")


def shares(counts: np.ndarray, totals: np.ndarray, kept: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / (total + kept)) for each row of counts; exact for counts of any size."""
    counts = counts + 1
    if counts.size and int(counts.max()) > (1 << 62) // UNIT:
        counts = counts.astype(object)
    return (1 + counts * UNIT // (totals + kept)[:, None]).astype(np.int64)


def distance(share: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (share - other) ** 2 // other


def _comparison(places: int) -> Callable[[pa.Table], pa.Table]:
    """Compares all sources of a language over ``places`` neighbouring terms.

    A row without a place states a source's total and the language's number of terms.
    """
    def compare(rows: pa.Table) -> pa.Table:
        frame = rows.to_pandas()
        heads = frame[frame["place"].isna()].sort_values("source")
        names, totals, kept = heads["source"].tolist(), heads["n"].to_numpy(np.int64), int(heads["kept"].iloc[0])
        first = int(heads["slot"].iloc[0]) * places
        counts = np.zeros((len(names), min(places, kept - first)), dtype=np.int64)
        cells = frame[frame["place"].notna()]
        counts[np.searchsorted(np.array(names, dtype=object), cells["source"].to_numpy()), cells["place"].to_numpy(np.int64) - first] = cells["n"]
        share = shares(counts, totals, kept) if kept else counts
        usual = shares(counts.sum(axis=0, keepdims=True), totals.sum(keepdims=True), kept)[0] if kept else counts.sum(axis=0)
        source, item, place, value = [], [], [], []
        for i, name in enumerate(names):
            others = [j for j in range(len(names)) if j != i]
            source += [names[j] for j in others]
            item += [name] * len(others)
            place += [None] * len(others)
            value += distance(share, share[i]).sum(axis=1)[others].tolist()
            above = np.flatnonzero((counts[i] > 0) & (share[i] > usual))
            far = distance(share[i], usual)[above]
            top = np.argsort(-far, kind="stable")[:MOST_WORDS]
            source += [name] * len(top)
            item += [None] * len(top)
            place += (above[top] + first).tolist()
            value += far[top].tolist()
        return pa.table({"lang": pa.array([heads["lang"].iloc[0]] * len(source), pa.string()), "source": pa.array(source, pa.string()),
                         "item": pa.array(item, pa.string()), "place": pa.array(place, pa.int64()), "value": pa.array(value, pa.int64())})

    return compare


def audit_sources(docs: DataFrame) -> DataFrame:
    """Ranked differences per language and source: lang, source, part, item, value, rank.

    Part ``pair`` compares the source with every other of its language, ``term`` lists up to 200 terms that are more
    common in it than in the language.  Null text, language and source read as ``''``; a source without terms
    still has its pairs, and one that is alone has none.  Without documents there are no rows.  The number of
    pairs is the square of a language's sources.
    """
    def filled(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    texts = docs.select(*map(filled, ("text", "lang", "source")))
    kept = kept_terms(texts)
    counts = count_places(texts, transducers(kept))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    heads = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["n", "kept"])
    last = F.greatest(F.ceil(F.col("kept") / PLACES), F.lit(1)) - 1
    heads = heads.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long")))).withColumn("place", F.lit(None).cast("long"))
    cells = counts.withColumn("slot", F.floor(F.col("place") / PLACES)).withColumn("kept", F.lit(None).cast("long"))
    compared = materialize(heads.unionByName(cells).groupBy("lang", "slot").applyInArrow(
        _comparison(PLACES), "lang string, source string, item string, place long, value long"), "divergence")

    group = Window.partitionBy("lang", "source")
    pairs = compared.where("place is null").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "item"))).withColumn("part", F.lit("pair"))
    top = compared.where("place is not null").withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "place")))
    named = top.where(F.col("rank") <= MOST_WORDS).drop("item").join(kept.withColumnRenamed("term", "item"), ["lang", "place"]).withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(columns).unionByName(named.select(columns))

"""Links texts whose sets of word runs are similar, and finds the groups the links form.

Two texts link when the Jaccard similarity of their sets reaches a threshold.  Any two such
sets share one of their first few members, whichever order all members are put in.
The join therefore looks for pairs that share a leading member under a first order,
drops those that share none under a second and a third, and compares the full
sets of the rest.  All orders put frequent members last, so texts that have only a
common passage in common rarely meet; they differ in the order of equally rare members.

Large groups of near copies need no comparison of all their pairs.  A first round links the
sets that share a leading member to one of them.  The second compares only
pairs whose texts are not yet in one group, and compares all of those.

Texts are never shuffled: tasks read them again where sets are needed.  Sets are told apart by
64-bit hashes of their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileintake.functions.components import connect
from fileintake.llm.counting import HISTOGRAM_BITS, hash_filter, histogram, ids_of, in_filter, rare_first_levels
from fileintake.llm.textbytes import blocks, distinct_windows, mix, words
from fileintake.session import materialize

_RECORD = "doc_id long, n long, set_id long, leading array<long>, second binary, third binary, parity binary, brief array<long>"


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, all members and set sizes of each block of texts."""
    for block in blocks(column):
        members, sizes = distinct_windows(words(block, lower=True), width)
        yield block.first, members, sizes


def _set_ids(checks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A set's id: the sum of the hashes of its members."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(checks)])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return (running[bounds[1:]] - running[bounds[:-1]]).view(np.int64)


def _parity(members: np.ndarray) -> bytes:
    """One bit per slot: whether an odd number of members falls there. About two members share a slot."""
    slots = max(64, 1 << int(len(members) // 2).bit_length())
    odd = np.bincount((members & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _brief(checks: np.ndarray) -> list[int]:
    """The same over 256 slots, as four numbers that a join condition can compare."""
    odd = np.bincount((checks & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64).tolist()


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    while len(bits) > size:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def _may_link(a: dict, b: dict, percent: int) -> bool:
    """False only for pairs that cannot reach the threshold."""
    for order in ("second", "third"):
        if not np.isin(np.frombuffer(a[order], np.uint16), np.frombuffer(b[order], np.uint16)).any():
            return False
    one, other = np.frombuffer(a["parity"], np.uint8), np.frombuffer(b["parity"], np.uint8)
    size = min(len(one), len(other))
    apart = int(np.bitwise_count(_fold(one, size) ^ _fold(other, size)).sum())
    # Sets that link differ in at most (100 - p) / (100 + p) of their joint size.
    return apart * (100 + percent) <= (100 - percent) * (a["n"] + b["n"])


def describe(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Per document the size and id of its set, its leading members and what the filters need; the rows are stored."""

    def members(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(m for _, m, _ in _sets(batch.column(1), width))])

    levels = docs.sparkSession.sparkContext.broadcast(rare_first_levels(histogram(docs, members)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, found, sizes in _sets(batch.column(1), width):
                level = levels.value[(found >> np.uint64(64 - HISTOGRAM_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
                orders = [level | mix(found, seed) >> np.uint64(8) for seed in (1, 2, 3)]
                checks, at, rows = mix(found, 4), 0, []
                set_ids = _set_ids(checks, sizes).tolist()
                for i, n in enumerate(sizes.tolist()):
                    own = slice(at, at + n)
                    at += n
                    lead = n - (percent * n + 99) // 100 + 1
                    picked = [np.argpartition(o[own], lead - 1)[:lead] if lead < n else np.arange(n) for o in orders] if n else []
                    if n:
                        ahead = picked[0][np.argsort(orders[0][own][picked[0]])]
                        marks = [np.unique(checks[own][p].astype(np.uint16)).tobytes() for p in picked[1:]]
                        rows.append((ids[first + i], n, set_ids[i], found[own][ahead].view(np.int64), *marks, _parity(checks[own]), _brief(checks[own])))
                    else:
                        rows.append((ids[first + i], 0, 0, [], b"", b"", b"", []))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["doc_id", "n", "set_id", "leading", "second", "third", "parity", "brief"])

    return materialize(docs.mapInArrow(run, _RECORD), "similar", levels)


def _close(n_a: Column, a: Column, n_b: Column, b: Column, percent: int) -> Column:
    """Whether sizes and brief parities leave it possible that two sets link."""
    apart = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, 4)), F.bit_count(a[0].bitwiseXOR(b[0])))
    return ((100 * n_a >= percent * n_b) & (100 * n_b >= percent * n_a)
            & (apart * (100 + percent) <= (100 - percent) * (n_a + n_b)))


def _links(pairs: DataFrame, records: DataFrame, heads: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough, checked member by member."""
    spark = docs.sparkSession
    signs = records.join(heads, "doc_id", "left_semi").select("set_id", F.struct("n", "second", "third", "parity").alias("sign"))
    told = pairs.join(signs.select(F.col("set_id").alias("a"), F.col("sign").alias("sign_a")), "a").join(
        signs.select(F.col("set_id").alias("b"), F.col("sign").alias("sign_b")), "b").select("a", "b", "sign_a", "sign_b")

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                keep = [_may_link(a, b, percent) for a, b in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    likely = materialize(told.mapInArrow(plausible, "a long, b long"), "similar")
    involved = likely.select(F.col("a").alias("set_id")).union(likely.select("b")).distinct()
    wanted = spark.sparkContext.broadcast(hash_filter(involved.join(heads, "set_id").select("doc_id"), ids_of("doc_id")))
    id_hashes = ids_of("doc_id")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_filter(wanted.value, id_hashes(batch))))
            for _, found, sizes in _sets(batch.column(1), width):
                bounds = (np.concatenate([[0], np.cumsum(sizes)]) * 8).tolist()
                data = found.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(mix(found, 4), sizes)), pa.array([data[i:j] for i, j in zip(bounds, bounds[1:])], pa.binary())],
                    names=["set_id", "members"])

    sets = docs.mapInArrow(full_sets, "set_id long, members binary")
    both = likely.join(sets.select(F.col("set_id").alias("a"), F.col("members").alias("set_a")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col("members").alias("set_b")), "b").select("a", "b", "set_a", "set_b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                one, other = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                joint = len(one) + len(other)
                merged = np.sort(np.concatenate([one, other]), kind="stable")
                shared = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * shared >= percent * (joint - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return materialize(both.mapInArrow(verify, "a long, b long"), "similar", wanted)


def link_similar(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    A document's set holds its distinct runs of ``width`` words in lower case (A-Z); a text of fewer
    words has one member, all its words in order.  Null texts and texts without a word have
    an empty set, link with nothing and are their own group.  ``component_id`` is the smallest doc_id
    that links lead to.  Repeated rows are kept; rows without a doc_id cannot be named and have no row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    records = describe(docs, width, percent)
    heads = materialize(records.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "similar")

    def leading(batch: pa.RecordBatch) -> np.ndarray:
        return mix(batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64), 8)

    repeated = docs.sparkSession.sparkContext.broadcast(hash_filter(records.select("leading"), leading, least=2))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each leading member that other sets may lead with too, with its place ``at`` in the order."""
        for batch in batches:
            lists = batch.column(2)
            flat, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
            owner = np.repeat(np.arange(len(lists)), sizes)
            at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = np.flatnonzero(in_filter(repeated.value, mix(flat.to_numpy(zero_copy_only=False).view(np.uint64), 8)))
            yield pa.RecordBatch.from_arrays(
                [flat.take(pa.array(keep)), batch.column(0).take(pa.array(owner[keep])), batch.column(1).take(pa.array(owner[keep])), pa.array(at[keep]),
                 batch.column(3).take(pa.array(owner[keep]))],
                names=["member", "set_id", "n", "at", "brief"])

    spread_out = records.where("n > 0").select("set_id", "n", "leading", "brief").mapInArrow(
        spread, "member long, set_id long, n long, at long, brief array<long>")
    posted = materialize(spread_out.distinct(), "similar", repeated)

    # First round: every set meets one other per size band. Of the sets that share a leading member, the one in which it
    # stands first has the fewest rare members, as the source of a group of copies does.
    band = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / percent)))
    banded = posted.withColumn("band", band)
    centres = banded.groupBy("member", "band").agg(F.min(F.struct("at", "set_id", "n", "brief")).alias("y"))
    near = banded.withColumnRenamed("set_id", "a").join(centres, ["member", "band"]).where("a <> y.set_id").where(
        _close(F.col("n"), F.col("brief"), F.col("y.n"), F.col("y.brief"), percent))
    stars = near.groupBy("a", F.col("y.set_id").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    stars = stars.groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    first = _links(stars, records, heads, docs, width, percent)
    groups = connect(first)

    # Second round: all pairs that share a leading member and are not in one group yet. One of the two is
    # always outside the largest group that meets at the member, so pairs within that group are never formed.
    grouped = posted.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    grouped = materialize(grouped, "similar")
    met = grouped.groupBy("member", "root").agg(F.count(F.lit(1)).alias("sets"))
    largest = met.groupBy("member").agg(F.max(F.struct("sets", "root")).alias("most"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
    outside = grouped.join(largest.select("member", F.col("most.root").alias("largest")), "member").where("root <> largest")
    # The first member that two linked sets share leaves room for the overlap they need.
    room = F.least(F.expr("x.n - x.at"), F.expr("y.n - y.at"))
    crossing = outside.alias("x").join(
        grouped.alias("y"),
        F.expr("x.member = y.member and x.root <> y.root") & ((100 + percent) * room >= percent * F.expr("x.n + y.n"))
        & _close(F.col("x.n"), F.col("x.brief"), F.col("y.n"), F.col("y.brief"), percent))
    crossing = crossing.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    second = _links(crossing, records, heads, docs, width, percent)
    groups = connect(first.union(second))

    labelled = records.select("doc_id", "n", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "set_id"))
    smallest = labelled.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = labelled.where("n > 0").join(smallest, "root")
    alone = labelled.where("n = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", F.col("n").alias("n_shingles"), "component_id"]
    return linked.select(*columns).union(alone.select(*columns))


def keep_first(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that link, directly or over others, to one with a smaller id.

    All columns stay, and so do rows without a doc_id.  Of rows with equal id and text one stays; rows that
    share an id but not the text count as documents of their own.  Only texts that may have to go are shuffled.
    """
    key = F.xxhash64("doc_id", "text")
    named = docs.where("doc_id is not null").select(key.alias("doc_id"), "text", F.col("doc_id").alias("id"))
    linked = link_similar(named, width, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_key"), "component_id")
    linked = materialize(linked, "similar")
    members = linked.union(linked.select("component_id", "component_id")).distinct()
    ids = named.select(F.col("doc_id").alias("_key"), "id")
    first = members.join(ids, "_key").groupBy("component_id").agg(F.min(F.struct("id", "_key")).alias("first"))
    gone = materialize(members.join(first.select(F.col("first._key").alias("_key")), "_key", "left_anti").select("_key"), "similar")
    id_hashes = ids_of("_key")
    suspects = docs.sparkSession.sparkContext.broadcast(hash_filter(gone, id_hashes) | hash_filter(ids.select("_key"), id_hashes, least=2))
    keyed = docs.withColumn("_key", key)

    def part(suspected: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                named = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array((in_filter(suspects.value, id_hashes(batch)) & named) == suspected))

        return keyed.mapInArrow(run, keyed.schema)

    return part(False).select(docs.columns).union(part(True).join(gone, "_key", "left_anti").dropDuplicates(["_key"]).select(docs.columns))

"""Places documents in shards by a weighted hash tree: region, then rack, then shard.

At each level every child draws a score from the hash of the document id and its
own name, scaled by its weight, and the best score wins.  A child's weight is the
sum of the weights below it.  A draw depends on nothing but the document and the
child, so a change of weight moves documents only into or out of the subtree
whose weight changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, the rack and region that hold it, and its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Equal shards, filled rack by rack and region by region."""
    per_region = per_rack * racks_per_region
    return [Shard(i, f"region-{i // per_region}", f"rack-{i // per_rack}") for i in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own, so that only that shard gains documents."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def _draw(key: Column, names: list[str], weights: list[float], then: list[Column]) -> Column:
    """The entry of ``then`` whose child wins the draw for this key."""
    if len(names) == 1:
        return then[0]
    scores = []
    for name, weight in zip(names, weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + 0.5) / float(1 << 53)
        scores.append(-F.log(uniform) / F.lit(weight))
    best = F.least(*scores)
    chosen = then[-1]
    for score, result in list(zip(scores, then))[-2::-1]:
        chosen = F.when(score == best, result).otherwise(chosen)
    return chosen


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number that the tree gives a key; a null key has a place like any other."""
    key = F.coalesce(key.cast("string"), F.lit("null"))
    regions: dict[str, dict[str, list[Shard]]] = {}
    for s in tree:
        if s.weight > 0:
            regions.setdefault(s.region, {}).setdefault(s.rack, []).append(s)
    by_region = []
    for racks in regions.values():
        by_rack = [_draw(key, [f"shard {s.number}" for s in rack], [s.weight for s in rack],
                         [F.lit(s.number) for s in rack]) for rack in racks.values()]
        by_region.append(_draw(key, [f"rack {name}" for name in racks],
                               [sum(s.weight for s in rack) for rack in racks.values()], by_rack))
    weights = [sum(s.weight for rack in racks.values() for s in rack) for racks in regions.values()]
    return _draw(key, [f"region {name}" for name in regions], weights, by_region)


def assign_shards(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None, parts: int = 1024) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` their checksum; a
    null text has no bytes.  ``slot`` numbers the documents of a shard from 0 without
    gaps; the order is that of hash parts of the ids, so no shard is sorted as a whole.
    ``grown_shard`` is the place in the tree ``grown``, null without one.  Documents
    with equal ids go to the same shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
    ).withColumn("shard", shard_of(F.col("doc_id"), tree).cast("int"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(parts)).cast("int"))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    ahead = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("at", F.row_number().over(within) - 1).join(starts, ["shard", "part"])
    later = shard_of(F.col("doc_id"), grown).cast("int") if grown else F.lit(None).cast("int")
    return numbered.select("doc_id", "size", "text_crc32", "shard",
                           (F.col("start") + F.col("at")).cast("long").alias("slot"), later.alias("grown_shard"))

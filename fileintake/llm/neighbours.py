"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors are scaled into the unit ball and lifted onto the unit sphere, where the
largest inner product is the smallest distance.  Each hash table cuts the sphere into
buckets by a few random projections.  A query starts in its own buckets; the distance of
the neighbours found there tells how likely a neighbour is to lie in each other
bucket, and it visits them in the order of that chance until enough of it is
covered.  Many tables with few visits each cost less than few tables searched thoroughly.
Candidates of all tables are merged and ranked by their exact inner product; the second search
passes on only those that beat what the first has found.

Equal vectors are searched once.  Large buckets are split into blocks that are
compared in separate tasks, so no bucket is cut short.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileintake.session import materialize

WIDTH = 2.0
TABLES = 8
#: A bucket's number has room for so many functions; enough for some 10**10 vectors.
MOST_FUNCTIONS = 15
#: Vectors of a bucket that are compared in one task.
BLOCK_ROWS = 8192

_erf = np.vectorize(math.erf, otypes=[float])


@dataclass
class Tables:
    """Projections (tables x functions x dimensions), their offsets, and the largest norm."""

    directions: np.ndarray
    offsets: np.ndarray
    top_norm: float

    @classmethod
    def draw(cls, dimensions: int, top_norm: float, functions: int, tables: int = TABLES, seed: int = 11) -> Tables:
        random = np.random.default_rng(seed)
        return cls(random.standard_normal((tables, functions, dimensions + 1)), random.uniform(0, WIDTH, (tables, functions)), top_norm)

    def project(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Positions in cell units: vectors x tables x functions."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        scaled = vectors / (norms if query else self.top_norm)
        rest = np.zeros(norms.shape) if query else np.sqrt(np.maximum(0, 1 - (norms / self.top_norm) ** 2))
        return (np.einsum("nd,tfd->ntf", np.hstack([scaled, rest]), self.directions) + self.offsets) / WIDTH


def _bucket(cells: np.ndarray) -> np.ndarray:
    """One number per row of cells; a cell number lies well within -8 .. 7."""
    return ((np.clip(cells, -8, 7).astype(np.int64) + 8) << (4 * np.arange(cells.shape[-1]))).sum(axis=-1)


def probes(position: np.ndarray, distance: float, wanted: float) -> list[int]:
    """Buckets in the order of their chance to hold a neighbour at ``distance``, until ``wanted`` is covered.

    The projection of such a neighbour is normally distributed around the query's.
    """
    home = np.floor(position).astype(int)
    edges = home[:, None] + np.arange(-4, 6)
    below = 0.5 * (1 + _erf((edges - position[:, None]) * WIDTH / (max(distance, 1e-3) * math.sqrt(2))))
    chance = np.maximum(np.diff(below, axis=1), 1e-300)
    order = np.argsort(-chance, axis=1)
    cost = -np.log(np.take_along_axis(chance, order, axis=1))
    cells = home[:, None] + order - 4
    found, covered = [], 0.0
    heap = [(float(cost[:, 0].sum()), 0, (0,) * len(position))]
    while heap and covered < wanted:
        total, moved, at = heapq.heappop(heap)
        if total > 40:
            break
        covered += math.exp(-total)
        found.append(int(_bucket(cells[np.arange(len(at)), at])))
        for j in range(moved, len(at)):
            if at[j] + 1 < cost.shape[1]:
                heapq.heappush(heap, (total + cost[j, at[j] + 1] - cost[j, at[j]], j, (*at[:j], at[j] + 1, *at[j + 1:])))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


HITS = "array<struct<down:double,vec_id:long>>"
_HIT = pa.struct([("down", pa.float64()), ("vec_id", pa.int64())])


def _compare(bucket: pa.Table, asked: pa.Table, keep: int) -> pa.Table:
    """The best ``keep`` vectors of one block for every query that visits it, if they reach the query's ``least`` score."""
    ids, base = bucket["vec_id"].to_numpy(), _matrix(bucket["vector"].combine_chunks())
    queries, lists, wanted = _matrix(asked["vector"].combine_chunks()), [], asked["least"].to_numpy()
    for lo in range(0, len(queries), 256):
        part = queries[lo: lo + 256]
        rough = part @ base.T
        least = np.partition(rough, -keep, axis=1)[:, -keep] if keep < len(ids) else np.full(len(part), -np.inf)
        for query, row, floor in zip(part, rough, np.maximum(least, wanted[lo: lo + 256])):
            near = np.flatnonzero(row >= floor - 1e-9 * (1 + abs(floor)) if np.isfinite(floor) else np.ones(len(row), bool))
            exact = (base[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:keep]
            order = order[exact[order] >= floor - 1e-9 * (1 + abs(floor))] if np.isfinite(floor) else order
            lists.append([{"down": -s, "vec_id": i} for s, i in zip(exact[order].tolist(), ids[near][order].tolist())])
    return pa.table({"query": asked["query"], "hits": pa.array(lists, type=pa.list_(_HIT))})


def _share(key: str, parts: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col(parts)).cast("int")


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def _visit(base: DataFrame, asked: DataFrame, keep: int) -> DataFrame:
    """Best vectors per query and visited block; both sides have table, bucket and vector."""
    place = ["table", "bucket"]
    sizes = base.groupBy(place).agg(F.count(F.lit(1)).alias("rows"))
    crowds = asked.groupBy(place).agg(F.count(F.lit(1)).alias("askers"))
    split = sizes.join(crowds, place).select(
        *place, F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"), F.ceil(F.col("askers") / BLOCK_ROWS).cast("int").alias("crews"))
    left = base.join(split, place).withColumn("block", _share("vec_id", "blocks")).withColumn("crew", _every("crews"))
    right = asked.join(split, place).withColumn("crew", _share("query", "crews")).withColumn("block", _every("blocks"))
    group = [*place, "block", "crew"]

    def compare(bucket: pa.Table, visitors: pa.Table) -> pa.Table:
        if not bucket.num_rows or not visitors.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "hits": pa.array([], pa.list_(_HIT))})
        return _compare(bucket, visitors, keep)

    return left.select(*group, "vec_id", "vector").groupBy(group).cogroup(
        right.select(*group, "query", "vector", "least").groupBy(group)).applyInArrow(compare, f"query long, hits {HITS}")


def _merge(found: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` hits of each query over all blocks and tables."""
    lists = found.groupBy("query").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    return lists.select("query", F.slice(F.array_sort(F.array_distinct("hits")), 1, keep).alias("hits"))


def nearest(vectors: DataFrame, is_query: str, k: int = 20, wanted: float = 0.3) -> DataFrame:
    """The ``k`` nearest vectors of every query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id that
    names the queries.  All other rows are candidates, nearest first, ties to the smaller
    vec_id.  Vectors that are null, zero, hold null or non-finite components, or have another
    length than most take no part.  Each of several equal vectors with different ids is a row of its own; rows
    with equal ids too are answered once each.  ``wanted`` is the chance per table that a neighbour's bucket is visited.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = vectors.where("vec_id is not null and embedding is not null").where(finite).where("exists(embedding, x -> x != 0)")
    usable = usable.selectExpr("cast(vec_id as bigint) vec_id", "embedding vector", "size(embedding) n")
    common = usable.groupBy("n").count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Of equal vectors only the smallest ids can be among the k nearest, the query's own aside.
    same = Window.partitionBy("vector").orderBy("vec_id")
    usable = usable.where(F.col("n") == common["n"]).drop("n")
    base = materialize(usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1), "neighbours")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    total, top = base.agg(F.count(F.lit(1)), F.max(norm)).first()
    functions = min(MOST_FUNCTIONS, max(1, round(math.log2(max(total, 2) / 512) / 1.8)))
    tables = Tables.draw(common["n"], float(top) * (1 + 1e-12), functions)
    count = len(tables.directions)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = _bucket(np.floor(tables.project(_matrix(batch.column(1)), False)))
            for t in range(count):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, t, np.int32)), pa.array(buckets[:, t]), *batch.columns],
                                                 names=["table", "bucket", "vec_id", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (query, vector, distance, least): the probes for a distance, or the own bucket without one."""
        for batch in batches:
            where = tables.project(_matrix(batch.column(1)), True)
            distances = batch.column(2).to_numpy(zero_copy_only=False)
            for t in range(count):
                lists = []
                for position, distance in zip(where[:, t], distances):
                    home = int(_bucket(np.floor(position)))
                    lists.append([home] if np.isnan(distance) else [b for b in probes(position, distance, wanted) if b != home])
                rows = np.repeat(np.arange(batch.num_rows), [len(x) for x in lists])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), t, np.int32)), pa.array([b for x in lists for b in x], pa.int64()),
                     *(batch.column(c).take(pa.array(rows)) for c in ("query", "vector", "least"))],
                    names=["table", "bucket", "query", "vector", "least"])

    kind = dict(usable.dtypes)["vector"]
    placed = base.select("vec_id", "vector").mapInArrow(place, f"table int, bucket long, vec_id long, vector {kind}")
    # One search per distinct vector that has a query; its smallest query id stands for it.
    searched = usable.where(is_query).groupBy("vector").agg(F.min("vec_id").alias("query")).select("query", "vector")
    schema = f"table int, bucket long, query long, vector {kind}, least double"
    none = F.lit(float("-inf"))
    first = searched.withColumns({"distance": F.lit(float("nan")), "least": none}).mapInArrow(ask, schema)
    near = materialize(_merge(_visit(placed, first, k + 1), k + 1), "neighbours")
    # The distance on the sphere follows from the score of the last hit; with too few hits it is that of unrelated vectors.
    reach = F.when(F.size("hits") > k, F.element_at("hits", -1)["down"]).otherwise(F.lit(0.0))
    scale = norm * F.lit(float(top))
    further = searched.join(near, "query", "left").select(
        "query", "vector", F.sqrt(F.greatest(F.lit(0.0), 2 + 2 * F.coalesce(reach, F.lit(0.0)) / scale)).alias("distance"),
        F.when(reach < 0, -reach).otherwise(none).alias("least"))
    more = _visit(placed, further.mapInArrow(ask, schema), k + 1)
    best = _merge(near.unionByName(more), k + 1)
    answers = best.join(searched, "query").select("vector", "hits").join(
        usable.where(is_query).select(F.col("vec_id").alias("query_id"), "vector"), "vector")
    others = answers.select("query_id", F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k).alias("hits"))
    return others.select("query_id", F.posexplode("hits").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.down")).alias("score"))

"""Connected components of a graph given by its edges, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileintake.session import materialize


def connect(edges: DataFrame) -> DataFrame:
    """From edges (a, b) to (node, root): the smallest node of each node's component.

    Roots and nodes without edges have no row.  Every round ties a node's neighbours to
    the smallest of them, so paths shrink to stars in a number of rounds that grows with the
    logarithm of the longest one.  Each round's edges are stored.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    pairs, before = materialize(pairs, "components"), None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return pairs
        before = now
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        outer = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = outer.groupBy("node").agg(F.min("root").alias("low"))
        inner = outer.join(low, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = materialize(inner.union(low).distinct(), "components")

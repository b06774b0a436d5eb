"""What each of five document filters removes, in every order in which they can run.

A document's failures form a mask of five bits, so a part of the corpus is described by at
most 32 cells.  A recursive query extends every sequence of filters by each unused one
and says for each cell what that step does with it; the cells' counts then give the figures.
No document is looked at twice, however many orders there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileintake.session import materialize

#: A run of anything but the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

FILTERS = "ABCDE"
COPY = 16  # the bit of filter E

# One row per sequence of distinct filters and cell: whether the cell's documents are still there after the
# last filter, are removed by it, or fail it but were removed before.
WALK = """
WITH RECURSIVE
  filters AS (SELECT * FROM VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16) AS f(letter, bit)),
  cells AS (SELECT explode(sequence(0, 31)) AS mask),
  walk(prefix, step, applied, bit, mask, kept, removed, redundant) AS (
    SELECT '', 0, 0, 0, mask, true, false, false FROM cells
    UNION ALL
    SELECT concat(w.prefix, f.letter), w.step + 1, w.applied | f.bit, f.bit, w.mask,
           (w.mask & (w.applied | f.bit)) = 0,
           (w.mask & w.applied) = 0 AND (w.mask & f.bit) > 0,
           (w.mask & w.applied) > 0 AND (w.mask & f.bit) > 0
    FROM walk w JOIN filters f ON (w.applied & f.bit) = 0
    WHERE w.step < 5)
SELECT prefix, step, bit, mask, kept, removed, redundant FROM walk WHERE step > 0
"""


def _failures(text: Column, words: Column) -> Column:
    """Bits of the filters A to D that a text fails."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(failed)), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per part and failure mask (at most 32 rows a part).

    Texts are compared by SHA-256.  Equal texts are first folded to one row per digest, part and label, so
    a text that fills a third of the corpus costs a few rows; of each digest the document with
    the smallest id then passes filter E.
    """
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    text = F.coalesce(F.col("text"), F.lit(""))
    seen = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                       text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    seen = seen.select("id", "part", _failures(F.col("text"), F.col("words")).alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    labelled = seen.join(flags, "id", "left").select(
        "id", "part", "mask", "digest", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    last = F.lit((1 << 63) - 1)
    folded = materialize(labelled.groupBy("digest", "mask", "part", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.coalesce("id", last)).alias("first")), "filter_order")
    # Every document counts as a copy; then one of each digest changes its cell.
    copies = folded.select("part", F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), "good", "toxic", "n")
    lead = folded.groupBy("digest").agg(F.min(F.struct("first", "part", "mask", "good", "toxic")).alias("d")).select("d.*")
    moved = lead.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask").alias("mask"), F.lit(1).cast("long").alias("n")),
        F.struct(F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), F.lit(-1).cast("long").alias("n")))))
    return copies.unionByName(moved).groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def audit_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, with what that step keeps and removes.

    A null text is empty, a null source is the part ``''``.  ``labels`` (doc_id, quality, toxic) may
    repeat ids: one row that says so makes a document good or toxic.  Documents without an id count as the last
    ones; of rows with equal ids and texts one counts as the original.  Without documents there are no rows.
    """
    walk = materialize(docs.sparkSession.sql(WALK), "filter_walk")
    cells = mask_cells(docs, labels)

    def total(when: str, what: str = "n") -> Column:
        return F.sum(F.when(F.col(when), F.col(what)).otherwise(0)).cast("long")

    # The walk has 325 sequences of 32 cells, whatever the corpus.
    steps = cells.join(F.broadcast(walk), "mask").groupBy("part", "prefix", "step", "bit").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).cast("long").alias("unique_fails"),
        total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"))
    # So many orders begin with a sequence of 1 to 5 filters.
    orders_of = F.element_at(F.array(*[F.lit(math.factorial(len(FILTERS) - k)) for k in range(1, len(FILTERS) + 1)]), F.col("step"))
    steps = steps.withColumn("shapley", F.sum(F.col("removed") * orders_of).over(Window.partitionBy("part", "bit")))
    orders = walk.where("step = 5 and mask = 0").select(F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(5))).alias("at"))
    orders = orders.select("filter_order", F.expr("substring(filter_order, 1, at)").alias("prefix"))
    return steps.join(F.broadcast(orders), "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

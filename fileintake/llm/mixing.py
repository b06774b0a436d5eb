"""Mixes sources to target weights with weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight; the
smallest keys of a source are a weighted sample of it.  A source whose target is
at least its size first gives whole epochs, every document the same number of
times.  The rest of the target is filled in key order, up to the word budget.

Order within a source needs no sort of the source: keys are counted in equal
slices of their range, the budget ends in one slice, and only that slice is
sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileintake.session import materialize

#: A run of anything but the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

#: Slices of the key range that are summed before one is sorted.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """Words to take from each source (``source``, ``source_size``, ``target``).

    Sources in code-point order, null last, get ``weights`` in turn and share the
    size of all of them by weight.  No target exceeds ``most_epochs`` times its
    source; the excess goes to the others by weight.  The input has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", turn.cast("double")).withColumn("top", F.col("source_size") * F.lit(float(most_epochs)))
    # Sources fill up in the order of limit per weight.  The first one that stays below
    # its limit once all before it are full fixes the common level, the highest possible.
    filling = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("top").over(earlier), F.lit(0.0))
    levelled = limits.withColumn("level", left / F.sum("weight").over(later))
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("top"), F.col("level"))).over(everything)
    return levelled.select(
        "source", "source_size",
        F.least(F.col("top"), F.coalesce(common * F.col("weight"), F.col("top"))).alias("target"))


def mix(docs: DataFrame, quality: DataFrame | None = None, seed: int = 17, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, size, source, source_size, target, copies, taken.

    ``copies`` is how often the mix takes the document and ``taken`` the words that
    makes.  ``quality`` (doc_id, weight) raises or lowers the odds of a document in
    the part that is sampled; documents without a positive weight count as 1.
    Keys depend on the seed and the document id alone, so reruns agree.  The document at
    which the budget ends is taken when more than half of it fits.  Null and
    empty texts have size 0 and take nothing; rows with equal ids share a key and
    are taken in the order of their sizes.  ``keep`` names columns of the documents to carry along.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        word_count(F.col("text")).alias("size"), *keep)
    if quality is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:
        given = quality.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("weight").cast("double").alias("weight"))
        sized = sized.join(given, "doc_id", "left").withColumn(
            "weight", F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight")).otherwise(1.0))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    keyed = sized.withColumn("key", -F.log(uniform) / F.col("weight"))
    keyed = keyed.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES).cast("int")).drop("weight")
    keyed = materialize(keyed, "mixing")

    slices = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")))
    targets = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long"))
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)))
    # At most SLICES rows per source: what each slice of each source contributes.
    plan = slices.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("s.source").alias("of"), F.col("slice").alias("part"), "source_size", "target", "epochs", "rest", "before",
        F.when(F.col("before") + F.col("slice_size") <= F.col("rest"), 1)
        .when(F.col("before") >= F.col("rest"), 0).alias("all_or_none"))
    placed = keyed.join(plan, F.expr("source <=> of and slice = part")).drop("of", "part")
    settled = placed.where("all_or_none is not null").withColumn("extra", F.col("all_or_none"))
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    ending = placed.where("all_or_none is null").withColumn(
        "extra", (reached + F.col("size") / 2 < F.col("rest")).cast("int"))
    both = settled.unionByName(ending)
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.col("extra")).otherwise(F.lit(0)).cast("long")
    return both.select("doc_id", "size", "source", "source_size", "target", copies.alias("copies"),
                       (copies * F.col("size")).alias("taken"), *keep)


def repeat_documents(docs: DataFrame, quality: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as ``mix`` takes it, with its own columns.

    Rows are stored with a number each, as ids may be missing or repeated.
    """
    stored = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "mixing")
    times = mix(stored, quality, seed, keep=("_row",)).where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return stored.join(times, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)

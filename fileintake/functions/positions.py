"""Row numbering without funnelling a whole table or group into one task.

``Window.orderBy`` with no partition key, or a window partitioned by a key
that may hold a third of the data, sorts everything for that key in a single
task.  These helpers number rows from bounded pieces instead:

* ``global_positions`` range-sorts the table, numbers rows inside each sorted
  partition and adds the row counts of the earlier partitions.
* ``group_positions`` cuts each group into blocks of consecutive order values,
  numbers rows inside a block and adds the counts of the group's earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileintake.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key).  The sorted rows
    are stored once in the shared folder so that row ids and partition counts
    come from the same materialisation, also when a task is retried.
    """
    sorted_df = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "positions")
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = sorted_df.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted data: bounded by the partition count,
    # so this small window and the broadcast below do not grow with the rows.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = sorted_df.join(F.broadcast(offsets), pid == offsets["_pid"], "inner")
    return out.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop("_mid", "_pid", "_off")


def group_positions(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    name: str,
    block: int = 1 << 20,
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``keys`` by the integer ``order_col``.

    Rows must be unique on ``keys`` + ``order_col``.  A block holds at most
    ``block`` consecutive order values, so no task sorts more than that many
    rows of one group however large the group is.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    local = F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order_col))
    numbered = df.withColumn("_blk", blk).withColumn("_local", local)
    # The block sizes come from the same windowed rows, so both branches share
    # one exchange that Spark reuses instead of scanning the input twice.
    counts = numbered.groupBy(*keys, "_blk").agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(offsets, [*keys, "_blk"], "inner")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_blk", "_local", "_off")

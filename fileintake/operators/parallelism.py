"""How much time runs gain by processing their files side by side, from their progress events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fileintake.functions.numbers import round_ratio
from fileintake.session import materialize

# A run's instants are followed in order within blocks of this many microseconds, so that
# one run with very many files is followed by many tasks.
_BLOCK = 60_000_000


def file_work(file_progress: DataFrame) -> DataFrame:
    """Per file of a run: when its work started and ended, in microseconds; NULL when it was not timed.

    Copies of an event change neither the earliest start nor the latest end.
    """
    def at(state: str):
        return F.when(F.col("state") == state, F.unix_micros("event_time"))

    files = file_progress.groupBy("run_id", "file_id").agg(F.min(at("processing")).alias("_start"), F.max(at("done")).alias("_end"))
    timed = F.col("_start") <= F.col("_end")
    return files.select("run_id", "file_id", F.when(timed, F.col("_start")).alias("start"), F.when(timed, F.col("_end")).alias("end"))


def files_at_work(work: DataFrame) -> DataFrame:
    """Per run: ``busy_us``, the time with at least one file in work, and ``peak_files``, the most at one instant."""
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))
    changes = work.filter(F.col("start").isNotNull()).select("run_id", F.inline(steps)).groupBy("run_id", "at").agg(F.sum("n").alias("n"))
    changes = changes.withColumn("block", F.floor(F.col("at") / _BLOCK))
    in_order = Window.partitionBy("run_id").orderBy("block")
    blocks = changes.groupBy("run_id", "block").agg(F.sum("n").alias("_n"), F.min("at").alias("_first")).select(
        "run_id", "block", F.lead("_first").over(in_order).alias("_next"),
        (F.sum("_n").over(in_order) - F.col("_n")).alias("_before"))
    inside = Window.partitionBy("run_id", "block").orderBy("at")
    followed = changes.join(blocks, ["run_id", "block"]).select(
        "run_id", "at", (F.col("_before") + F.sum("n").over(inside)).alias("open"),
        F.coalesce(F.lead("at").over(inside), "_next").alias("until"))
    return followed.groupBy("run_id").agg(
        F.sum(F.when(F.col("open") > 0, F.col("until") - F.col("at"))).alias("busy_us"), F.max("open").alias("peak_files"))


def run_parallelism(file_progress: DataFrame) -> DataFrame:
    """Per run: its files, their summed and their joint working time, the speed-up, and the file that took longest."""
    work = materialize(file_work(file_progress), "file_work")
    took = F.col("end") - F.col("start")
    longest = F.min(F.when(took.isNotNull(), F.struct((-took).alias("took"), "file_id")))
    runs = work.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"), F.count("start").alias("timed_files"), F.coalesce(F.sum(took), F.lit(0)).alias("work_us"),
        longest["file_id"].alias("slowest_file_id"))
    joint = runs.join(files_at_work(work), "run_id", "left")
    busy, peak = (F.coalesce(F.col(c), F.lit(0)) for c in ("busy_us", "peak_files"))
    return joint.select(
        "run_id", "files", "timed_files", "work_us", busy.alias("busy_us"),
        F.coalesce(round_ratio(F.col("work_us"), F.col("busy_us"), 2), F.lit(0.0)).alias("speedup"),
        peak.alias("peak_files"), "slowest_file_id")

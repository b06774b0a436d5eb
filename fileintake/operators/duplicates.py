"""Files whose whole content was uploaded before, under whatever name.

A file's content is the sum of its lines' digests, each taken over the line and its number.  Sums can
be combined in any order, so a file of any size is digested where its lines are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileintake.operators.lines import once_per_line

# A SHA-256 digest is summed in two halves.
_HALVES = ("_a", "_b")


def _digest(text: Column) -> list[Column]:
    sha = F.sha2(text, 256)
    return [F.conv(F.substring(sha, 1 + 16 * i, 16), 16, 10).cast("decimal(20,0)").alias(n) for i, n in enumerate(_HALVES)]


def _line_contents(lines: DataFrame, kind: str) -> DataFrame:
    digests = once_per_line(lines.select("file_id", "line_no", *_digest(F.concat_ws(":", "line_no", "line"))))
    return digests.groupBy("file_id").agg(F.lit(kind).alias("file_type"), F.count(F.lit(1)).alias("_n"), *[F.sum(h).alias(h) for h in _HALVES])


def file_contents(csv_lines: DataFrame, log_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Per file with content: its type and figures that are equal only for equal contents (two sums, one count)."""
    bodies = docs.filter(F.length("body") > 0).select(
        "file_id", F.lit("json").alias("file_type"), F.lit(1).cast("long").alias("_n"), *[c.cast("decimal(30,0)").alias(h) for c, h in zip(_digest(F.col("body")), _HALVES)])
    return _line_contents(csv_lines, "csv").unionByName(_line_contents(log_lines, "log")).unionByName(bodies)


def duplicate_files(catalog: DataFrame, uploads: DataFrame, contents: DataFrame) -> DataFrame:
    """Supported files with content: how many hold the same, and which of these was uploaded first.

    ``uploads`` is (file_id, uploaded_at), one row per file.
    """
    files = catalog.filter(F.col("problem").isNull()).select("file_id", "run_id", "file_type")
    held = files.join(contents, ["file_id", "file_type"]).join(uploads, "file_id")
    content = ["file_type", "_n", *_HALVES]
    groups = held.groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("uploaded_at", "file_id"))["file_id"].alias("original_id"))
    return held.join(groups, content).select(
        "run_id", "file_id", "original_id", "copies", (F.col("file_id") != F.col("original_id")).alias("is_duplicate"))

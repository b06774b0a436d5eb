"""Application log files: level counts (metrics path) and format audit.

Input is ``log_lines(file_id, line_no, line)``.  Entries look like
``YYYY-MM-DD HH:MM:SS [LEVEL] [Component] message``.

* The metrics path tags each non-empty line with the first bracketed word
  anywhere in it, upper-cased, and counts the five known levels.
* The audit path requires the date, time and a known level at the very start
  of the line, in any letter case, and quarantines the other lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileintake.functions.numbers import pct
from fileintake.functions.positions import group_positions
from fileintake.functions.text import head
from fileintake.session import materialize
from fileintake.operators.lines import once_per_line

# The five log levels, in report order.
LEVELS = ["DEBUG", "INFO", "WARN", "ERROR", "FATAL"]

# First bracketed word anywhere in the line (ASCII letters, digits, underscore).
TAG_PATTERN = r"\[([A-Za-z0-9_]+)\]"
# Audit format: date and time digits, one space, a known level in any case.
VALID_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \[((?i:DEBUG|INFO|WARN|ERROR|FATAL))\]"


def nonempty_lines(log_lines: DataFrame) -> DataFrame:
    """Stored lines with at least one character (space-only lines are kept), copies included.

    Callers compute their per-line results first and then keep one row per
    line with ``once_per_line``, so the text itself is never shuffled.
    """
    return log_lines.filter(F.length("line") > 0).select("file_id", "line_no", "line")


def log_scan(log_lines: DataFrame) -> DataFrame:
    """Each non-empty line with its first bracketed tag and, when known, its level."""
    raw = F.regexp_extract(F.col("line"), TAG_PATTERN, 1)
    tag = F.when(raw != F.lit(""), F.upper(raw))
    tagged = nonempty_lines(log_lines).select("file_id", "line_no", tag.alias("tag"))
    return once_per_line(tagged).withColumn("level", F.when(F.col("tag").isin(*LEVELS), F.col("tag")))


def _level_counts(level_col: str, only=None):
    cond = (lambda lv: F.col(level_col) == lv) if only is None else (lambda lv: only & (F.col(level_col) == lv))
    return [F.count_if(cond(lv)).alias(f"n_{lv.lower()}") for lv in LEVELS]


def log_file_metrics(log_lines: DataFrame) -> DataFrame:
    """Per file with lines: total non-empty lines and the five level counts."""
    return log_scan(log_lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_lines"), *_level_counts("level")
    )


def _log_files(catalog: DataFrame) -> DataFrame:
    return catalog.filter((F.col("file_type") == "log") & F.col("problem").isNull()).select("file_id")


def log_summary(catalog: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Per supported log file, including empty ones: total lines and level counts."""
    j = _log_files(catalog).join(log_file_metrics(log_lines), "file_id", "left")
    cols = ["total_lines"] + [f"n_{lv.lower()}" for lv in LEVELS]
    return j.select("file_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def _checked(log_lines: DataFrame) -> DataFrame:
    """Stored non-empty lines, copies included, tested for a leading date, time and known level."""
    lvl = F.regexp_extract(F.col("line"), VALID_PATTERN, 1)
    return nonempty_lines(log_lines).select(
        "file_id",
        "line_no",
        (lvl != F.lit("")).alias("is_valid"),
        F.when(lvl != F.lit(""), F.upper(lvl)).alias("level"),
        "line",
    )


def log_check(log_lines: DataFrame) -> DataFrame:
    """Each non-empty line tested for a leading date, time and known level."""
    return once_per_line(_checked(log_lines).drop("line"))


def _message(line: Column) -> Column:
    return F.concat(F.lit("Invalid format: "), head(line, 31), F.lit("..."))


def log_line_audit(log_lines: DataFrame) -> DataFrame:
    """One narrow row per non-empty line: validity, level and the quarantine fields of a malformed line.

    The audit job stores this once and derives both the quarantine table and
    the quality profile from it, so the lines are read and checked only once.
    ``message`` and ``excerpt`` are NULL for valid lines.
    """
    bad = ~F.col("is_valid")
    return once_per_line(
        _checked(log_lines).select(
            "file_id",
            "line_no",
            "is_valid",
            "level",
            F.when(bad, _message(F.col("line"))).alias("message"),
            F.when(bad, head(F.col("line"), 51)).alias("excerpt"),
        )
    )


def rejected_log_lines(log_lines: DataFrame) -> DataFrame:
    """Malformed stored lines, copies included, with their message and an excerpt."""
    return _checked(log_lines).filter(~F.col("is_valid")).select(
        "file_id", "line_no", _message(F.col("line")).alias("message"), head(F.col("line"), 51).alias("excerpt"))


def log_rejects(log_lines: DataFrame, line_audit: DataFrame | None = None) -> DataFrame:
    """Quarantine rows for malformed lines, numbered among each file's rejects.

    ``reject_no`` is computed in blocks of consecutive line numbers, so one very
    large log file is numbered by many tasks rather than one.  Numbering reads
    the rejected lines twice (for the block sizes and for the rows), so they
    come from storage: the caller's stored ``log_line_audit`` table, or the
    rejected lines written once to the shared folder.
    """
    if line_audit is None:
        rejected = materialize(once_per_line(rejected_log_lines(log_lines)), "log_rejects")
    else:
        rejected = line_audit.filter(~F.col("is_valid")).select("file_id", "line_no", "message", "excerpt")
    numbered = group_positions(rejected, ["file_id"], "line_no", "reject_no")
    return numbered.select("file_id", "reject_no", "line_no", "message", "excerpt")


def log_line_profile(log_lines: DataFrame, line_audit: DataFrame | None = None) -> DataFrame:
    """Per file with lines: total, valid and invalid lines and level counts over valid lines."""
    checked = log_check(log_lines) if line_audit is None else line_audit
    return checked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if("is_valid").alias("valid_lines"),
        *_level_counts("level", F.col("is_valid")),
    )


def log_quality(catalog: DataFrame, log_lines: DataFrame, line_audit: DataFrame | None = None) -> DataFrame:
    """Data-quality profile per supported log file; an empty file is an error.

    ``line_audit`` is a stored ``log_line_audit`` table when the caller has one.
    """
    j = _log_files(catalog).join(log_line_profile(log_lines, line_audit), "file_id", "left")
    total = F.coalesce("total_lines", F.lit(0)).cast("long")
    valid = F.coalesce("valid_lines", F.lit(0)).cast("long")
    invalid = total - valid
    state = F.when(total == 0, F.lit("error")).when(invalid > 0, F.lit("partial")).otherwise(F.lit("success"))
    levels = [F.coalesce(f"n_{lv.lower()}", F.lit(0)).cast("long").alias(f"n_{lv.lower()}") for lv in LEVELS]
    return j.select(
        "file_id",
        total.alias("total_lines"),
        valid.alias("valid_lines"),
        invalid.alias("invalid_lines"),
        pct(valid, total, 2).alias("valid_pct"),
        pct(invalid, total, 2).alias("invalid_pct"),
        *levels,
        state.alias("state"),
    )

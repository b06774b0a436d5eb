"""Comparing a sequential and a parallel duration of the same workload.

Three views are offered side by side: the directed speed-up and percent
faster, the absolute percentage difference, and a symmetric ratio of the
larger over the smaller duration.  All rounding is half away from zero on
exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileintake.functions.numbers import round_ratio

# Speed-up from which parallel counts as faster, and from which it is recommended.
ADVANTAGE_SPEEDUP = 1.1
RECOMMEND_SPEEDUP = 1.5


# Durations recovered from report text may carry decimals; they are scaled by
# this power of ten to whole numbers before dividing.
_TEXT_SCALE = 10**6


def _whole(c: Column) -> Column:
    return F.round(c.cast("decimal(38,6)") * F.lit(_TEXT_SCALE), 0)


def _round(num: Column, den: Column, places: int, zero_when: Column, zero: float = 0.0) -> Column:
    """num / den rounded half away from zero, exactly; ``zero`` where ``zero_when`` holds."""
    return F.when(zero_when, F.lit(zero)).otherwise(round_ratio(_whole(num), _whole(den), places))


def timing_columns(s: Column, p: Column) -> list[Column]:
    """speedup, percent_faster, winner for durations ``s`` (sequential) and ``p`` (parallel)."""
    speedup = _round(s, p, 2, p == 0).alias("speedup")
    percent = _round((s - p) * 100, s, 1, s == 0).alias("percent_faster")
    winner = (
        F.when(s > p, F.lit("parallel")).when(s < p, F.lit("sequential")).otherwise(F.lit("tie")).alias("winner")
    )
    return [speedup, percent, winner]


def compare_timings(pairs: DataFrame) -> DataFrame:
    """Per pair: speed-up, percentages, difference, winner, recommendation and symmetric ratio."""
    s, p = F.col("sequential_ms"), F.col("parallel_ms")
    hi, lo = F.greatest(s, p), F.least(s, p)
    speedup, percent, winner = timing_columns(s, p)
    out = pairs.select(
        "pair_id",
        speedup,
        percent,
        (s - p).alias("difference_ms"),
        winner,
        _round(F.abs(s - p) * 100, s, 1, s == 0).alias("abs_percent"),
        _round(hi, lo, 2, (s == 0) | (p == 0), 1.0).alias("sym_ratio"),
        _round((hi - lo) * 100, hi, 2, hi == 0).alias("sym_percent"),
    )
    return out.select(
        "pair_id", "speedup", "percent_faster", "difference_ms", "winner",
        (F.col("speedup") >= ADVANTAGE_SPEEDUP).alias("parallel_advantage"),
        (F.col("speedup") >= RECOMMEND_SPEEDUP).alias("recommend_parallel"),
        "abs_percent", "sym_ratio", "sym_percent",
    )


def timings_from_reports(timings: DataFrame) -> DataFrame:
    """The directed comparison for durations recovered from stored reports."""
    s, p = F.col("sequential_ms"), F.col("parallel_ms")
    return timings.select("id", *timing_columns(s, p))

"""The run history: validation, listing, paging, lookups, edits and statistics.

History is a table with one row per stored run.  Updates and deletes give a new table;
new runs are appended to a table of added records (``fileintake.plans.batch.add_records``).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileintake.functions.numbers import int_div_round
from fileintake.functions.positions import global_positions
from fileintake.functions.text import extension_of, utrim
from fileintake.operators.catalog import distinct_files

# Run modes, and the statuses a stored run may carry.
MODES = ("sequential", "parallel", "benchmark")
STATUSES = ("success", "partial", "error")
# Columns a history edit may set.
EDITABLE = ("files", "mode", "total_time", "status", "report_path")

HISTORY_COLUMNS = [
    "id", "timestamp", "files", "mode", "total_time", "result", "status",
    "report_path", "inserted_at", "updated_at",
]


def _blank(c: Column) -> Column:
    return c.isNull() | (utrim(c) == F.lit(""))


def history_validate(history: DataFrame) -> DataFrame:
    """Each stored run with its rule violations: required fields and a known status."""
    v = F.array_compact(
        F.array(
            F.when(F.col("timestamp").isNull(), F.lit("missing:timestamp")),
            F.when(_blank(F.col("files")), F.lit("missing:files")),
            F.when(_blank(F.col("mode")), F.lit("missing:mode")),
            F.when(F.col("total_time").isNull(), F.lit("missing:total_time")),
            F.when(_blank(F.col("result")), F.lit("missing:result")),
            F.when(F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES), F.lit("invalid:status")),
        )
    )
    return history.select("id", v.alias("violations")).withColumn("is_valid", F.size("violations") == 0)


def filter_history(
    history: DataFrame,
    mode: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """ANDed filters; a mode other than the three known ones is ignored rather than matching nothing."""
    out = history
    if mode in MODES:
        out = out.filter(F.col("mode") == F.lit(mode))
    if start is not None:
        out = out.filter(F.col("timestamp") >= F.lit(start))
    if end is not None:
        out = out.filter(F.col("timestamp") <= F.lit(end))
    return out


def newest_first() -> list[Column]:
    return [F.col("timestamp").desc(), F.col("id").desc()]


def utc_label(ts: Column) -> Column:
    """dd/MM/yyyy HH:mm of an instant, in UTC whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "dd/MM/yyyy HH:mm")


def history_list(history: DataFrame, mode=None, start=None, end=None) -> DataFrame:
    """Matching runs newest first (ties by id), numbered, with a display label."""
    rows = filter_history(history, mode, start, end).select("id", "timestamp", "mode", "status", "total_time")
    ranked = global_positions(rows, newest_first(), "position")
    return ranked.select(
        "position", "id", "timestamp", "mode", "status", "total_time", utc_label(F.col("timestamp")).alias("label")
    )


def period_bounds(period: str, as_of: datetime) -> tuple[datetime, datetime]:
    """Half-open UTC window [start, end) of the day, or Monday-to-Sunday week, holding ``as_of``."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    day = as_of.astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    if period == "day":
        return day, day + timedelta(days=1)
    if period == "week":
        monday = day - timedelta(days=day.weekday())
        return monday, monday + timedelta(days=7)
    raise ValueError(f"period must be 'day' or 'week', not {period!r}")


def history_period(history: DataFrame, period: str, as_of: datetime) -> DataFrame:
    """Runs whose timestamp lies in the UTC day or week of ``as_of``; the bounds reach the scan."""
    lo, hi = period_bounds(period, as_of)
    return history.filter((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi))).select(
        "id", "timestamp", "mode", "status"
    )


def history_page(
    history: DataFrame,
    page: int = 1,
    per_page: int = 10,
    clamp: bool = False,
    mode=None,
    start=None,
    end=None,
) -> DataFrame:
    """One page of the newest-first list, with the total and the page count on every row.

    An empty page is one row with NULL id and position carrying the totals.
    """
    if per_page < 1:
        raise ValueError("per_page must be at least 1")
    rows = filter_history(history, mode, start, end).select("id", "timestamp", "mode")
    if clamp:
        total = rows.count()
        pages = max(1, -(-total // per_page))
        page = min(max(page, 1), pages)
    first = (page - 1) * per_page
    chosen = rows.orderBy(*newest_first()).offset(first).limit(per_page) if page > 0 else rows.limit(0)
    # Only the rows of the page are numbered.
    place = F.row_number().over(Window.orderBy(*newest_first()))
    chosen = chosen.withColumn("position", (F.lit(first) + place).cast("long"))
    totals = rows.agg(F.count(F.lit(1)).alias("total")).withColumn(
        "total_pages", F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(per_page))).cast("long")
    )
    # The totals are one row, so they go to the rows of the page; a page without rows shows them alone.
    columns = ["position", "id", "timestamp", "mode", F.col("total").cast("long"), "total_pages"]
    filled = chosen.crossJoin(F.broadcast(totals)).select(*columns)
    blank = totals.select(*[F.lit(None).cast(t).alias(c) for c, t in chosen.dtypes], "total", "total_pages").select(*columns)
    beyond = F.lit(page < 1) | (F.col("total") <= F.lit(first))
    return filled.unionByName(blank.filter(beyond))


def history_lookup(history: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per requested id; ``found`` tells whether the history holds it."""
    wanted = ids.select(F.col("id")).dropDuplicates()
    h = history.select("id", "timestamp", "files", "mode", "status", F.lit(True).alias("found"))
    j = wanted.join(h, "id", "left")
    return j.select("id", F.coalesce("found", F.lit(False)).alias("found"), "timestamp", "files", "mode", "status")


def _sets(c: str) -> Column:
    return F.array_contains(F.col("set_columns"), F.lit(c))


def valid_updates(edits: DataFrame) -> DataFrame:
    """Update edits that pass the history rules; an invalid edit is skipped whole."""
    invalid = (
        (_sets("files") & _blank(F.col("files")))
        | (_sets("mode") & _blank(F.col("mode")))
        | (_sets("total_time") & F.col("total_time").isNull())
        | (_sets("status") & (F.col("status").isNull() | ~F.col("status").isin(*STATUSES)))
    )
    return edits.filter((F.col("op") == "update") & ~F.coalesce(invalid, F.lit(False)))


def latest_changes(edits: DataFrame) -> DataFrame:
    """Per target run, the value of each column from its last valid edit, and that edit's time.

    ``max_by`` is a partial aggregate, so a run with very many edits is
    combined before the shuffle.
    """
    order = F.struct("edited_at", "edit_id")
    aggs = [
        F.max_by(F.when(_sets(c), F.struct(F.col(c).alias("v"))), F.when(_sets(c), order)).alias(f"_set_{c}")
        for c in EDITABLE
    ]
    return valid_updates(edits).groupBy(F.col("target_id").alias("id")).agg(
        *aggs, F.max("edited_at").alias("_last_edit")
    )


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    j = history.join(changes, "id", "left")
    cols = []
    for c in HISTORY_COLUMNS:
        if c in EDITABLE:
            cols.append(F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce("_last_edit", "updated_at").alias("updated_at"))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def history_update(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply valid partial updates in edit order; unknown ids and invalid edits change nothing."""
    return apply_changes(history, latest_changes(edits))


def deleted_ids(edits: DataFrame) -> DataFrame:
    return edits.filter(F.col("op") == "delete").select(F.col("target_id").alias("id")).dropDuplicates()


def history_delete(history: DataFrame, edits: DataFrame | None = None, all: bool = False) -> DataFrame:
    """The history without the runs named by delete edits, or without any run."""
    if all:
        return history.filter(F.lit(False))
    return history.join(deleted_ids(edits), "id", "left_anti")


def history_apply_edits(history: DataFrame, edits: DataFrame) -> DataFrame:
    """All edits in order: a deleted run is gone (later edits to it do nothing), updates apply."""
    return history_update(history_delete(history, edits), edits)


def listed_files() -> Column:
    """The items of a run's stored file list, trimmed, without empty ones."""
    return F.filter(F.transform(F.split(F.col("files"), ",", -1), lambda x: utrim(x)), lambda x: x != F.lit(""))


def history_files(history: DataFrame) -> DataFrame:
    """One row per item of each run's stored file list, with base name, extension and count."""
    exploded = history.select("id", listed_files().alias("_items")).select(
        "id", F.size("_items").cast("long").alias("file_count"), F.posexplode("_items").alias("_p", "full_name")
    )
    name = F.substring_index(F.col("full_name"), "/", -1)
    ext = F.regexp_replace(extension_of(name), r"^\.", "")
    return exploded.select(
        "id",
        (F.col("_p") + 1).cast("long").alias("pos"),
        "full_name",
        name.alias("name"),
        ext.alias("extension"),
        "file_count",
    )


def history_stats(history: DataFrame) -> DataFrame:
    """Exactly one row: total runs, runs per known mode, and the twice-rounded weighted mean time."""
    per_mode = history.groupBy("mode").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_time").alias("s"),
        F.count("total_time").alias("k"),
    )
    mean = F.coalesce(int_div_round(F.col("s"), F.col("k")), F.lit(0).cast("long"))
    per_mode = per_mode.withColumn("m", mean)
    agg = per_mode.agg(
        F.sum("n").alias("total"),
        *[F.sum(F.when(F.col("mode") == m, F.col("n"))).alias(m) for m in MODES],
        F.sum(F.col("m") * F.col("n")).alias("w"),
    )
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    return agg.select(
        total.alias("total"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in MODES],
        F.coalesce(int_div_round(F.col("w"), F.col("total")), F.lit(0)).cast("long").alias("mean_time"),
    )


def run_files(upload_files: DataFrame) -> DataFrame:
    """Per run of the manifest: the time of its latest upload, cut to the second, and its file names in path order."""
    files = distinct_files(upload_files, ["file_id", "run_id", "file_path", "file_name", "uploaded_at"])
    names = F.array_sort(F.collect_list(F.struct("file_path", "file_id", "file_name")))
    return files.groupBy("run_id").agg(
        F.date_trunc("second", F.max("uploaded_at")).alias("timestamp"),
        F.array_join(F.transform(names, lambda x: x["file_name"]), ", ").alias("files"),
    )


def run_records(
    upload_files: DataFrame,
    status: DataFrame,
    reports: DataFrame,
    mode: str = "parallel",
    total_time: int | None = None,
    report_path: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """One history record per run of the manifest.

    ``status`` is (run_id, status), ``reports`` is (run_id, report).  The time of
    a record is the latest upload of its files cut to the second; ``now`` sets
    inserted_at and updated_at and defaults to that time, so a rerun builds the
    same records.
    """
    j = run_files(upload_files).join(status, "run_id", "left").join(reports, "run_id", "left")
    stamp = F.lit(now) if now is not None else F.col("timestamp")
    run_status = F.lit("success") if mode == "benchmark" else F.col("status")
    return j.select(
        F.col("run_id").alias("id"),
        "timestamp",
        "files",
        F.lit(mode).alias("mode"),
        F.lit(total_time).cast("long").alias("total_time"),
        F.col("report").alias("result"),
        run_status.alias("status"),
        F.lit(report_path).cast("string").alias("report_path"),
        stamp.cast("timestamp").alias("inserted_at"),
        stamp.cast("timestamp").alias("updated_at"),
    )


def timed_records(upload_files: DataFrame, timings: DataFrame, status: DataFrame, reports: DataFrame) -> DataFrame:
    """One history record per timed run of the manifest, with its two durations when it was a comparison.

    ``timings`` is (run_id, mode, started_at, total_ms, sequential_ms, parallel_ms).  A record's time is the end of its run.
    """
    end = F.timestamp_micros(F.unix_micros("started_at") + F.col("total_ms") * 1000)
    j = timings.join(run_files(upload_files).drop("timestamp"), "run_id").join(status, "run_id", "left").join(reports, "run_id", "left")
    return j.withColumn("timestamp", F.date_trunc("second", end)).select(
        F.col("run_id").alias("id"),
        "timestamp",
        "files",
        "mode",
        F.col("total_ms").alias("total_time"),
        F.col("report").alias("result"),
        F.when(F.col("mode") == "benchmark", F.lit("success")).otherwise(F.col("status")).alias("status"),
        F.lit(None).cast("string").alias("report_path"),
        F.col("timestamp").alias("inserted_at"),
        F.col("timestamp").alias("updated_at"),
        "sequential_ms",
        "parallel_ms",
    )

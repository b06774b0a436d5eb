"""Batch queries over a folder of intake tables.

Each function takes a Spark session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Functions whose job
includes storing a table write it to a fresh folder under the shared folder
(``spark.checkpoint.dir``) and return the stored table.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fileintake.operators import (
    activity, catalog, duplicates, history, identities, log_events, logs, parallelism, prices, reports, results, sales, timings,
)
from fileintake.operators.lines import once_per_line
from fileintake.plans.store import add_new, publish, stored_rows
from fileintake.session import fresh_dir, materialize
from fileintake.sources import Tables


def _catalog(t: Tables) -> DataFrame:
    return catalog.file_catalog(t.upload_files)


def _graded(t: Tables) -> DataFrame:
    return results.graded_results(
        results.file_results(_catalog(t), t.csv_lines, t.log_lines, t.activity_docs)
    )


# --- files and contents -------------------------------------------------------

def file_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One row per uploaded file with type and problem, stored as the catalog table."""
    return publish(spark, _catalog(Tables(spark, base)), "catalog")


def file_admission(spark: SparkSession, base: str) -> DataFrame:
    return catalog.file_admission(Tables(spark, base).upload_files)


def sales_scan(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_scan(Tables(spark, base).csv_lines)


def sales_valid(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_valid(Tables(spark, base).csv_lines)


def sales_net(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_net(Tables(spark, base).csv_lines)


def sales_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales.sales_summary(_catalog(t), t.csv_lines)


def sales_check(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_check(Tables(spark, base).csv_lines)


def sales_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Failing sales lines, stored as the sales quarantine table."""
    return publish(spark, sales.sales_rejects(Tables(spark, base).csv_lines), "sales_rejects")


def sales_line_audit(spark: SparkSession, base: str) -> DataFrame:
    """One narrow row per sales data line: blank, valid, and the quarantine fields of a failing line."""
    return sales.sales_line_audit(Tables(spark, base).csv_lines)


def sales_quality(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales.sales_quality(_catalog(t), t.csv_lines)


def log_scan(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_scan(Tables(spark, base).log_lines)


def log_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return logs.log_summary(_catalog(t), t.log_lines)


def log_check(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_check(Tables(spark, base).log_lines)


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Malformed log lines, stored as the log quarantine table."""
    return publish(spark, logs.log_rejects(Tables(spark, base).log_lines), "log_rejects")


def log_line_audit(spark: SparkSession, base: str) -> DataFrame:
    """One narrow row per non-empty log line: valid, level, and the quarantine fields of a malformed line."""
    return logs.log_line_audit(Tables(spark, base).log_lines)


def log_quality(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return logs.log_quality(_catalog(t), t.log_lines)


def activity_scan(spark: SparkSession, base: str) -> DataFrame:
    return activity.activity_scan(Tables(spark, base).activity_docs)


def activity_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return activity.activity_summary(_catalog(t), t.activity_docs)


def activity_audit(spark: SparkSession, base: str) -> DataFrame:
    return activity.activity_audit(Tables(spark, base).activity_docs)


def activity_error_positions(spark: SparkSession, base: str) -> DataFrame:
    return activity.activity_error_positions(Tables(spark, base).activity_docs)


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Each user's documents and sessions over all activity files."""
    t = Tables(spark, base)
    return activity.user_activity(activity.user_rows(_catalog(t), t.activity_docs))


def log_error_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which errors recur in the logs, where and since when."""
    t = Tables(spark, base)
    return log_events.log_error_groups(_catalog(t), t.log_lines)


def log_incidents(spark: SparkSession, base: str, gap: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Stretches of time in which a component kept failing, over all log files."""
    t = Tables(spark, base)
    return log_events.log_incidents(_catalog(t), t.log_lines, gap)


def user_identities(spark: SparkSession, base: str) -> DataFrame:
    """Which user ids belong to one person, as they share e-mail addresses."""
    t = Tables(spark, base)
    return identities.user_identities(materialize(activity.user_addresses(_catalog(t), t.activity_docs), "addresses"))


def sales_price_outliers(spark: SparkSession, base: str, factor: float = 10) -> DataFrame:
    """Valid sales of supported CSV files whose price is far from the product's median."""
    t = Tables(spark, base)
    files = _catalog(t).filter((F.col("file_type") == "csv") & F.col("problem").isNull())
    valid = sales.sales_valid(t.csv_lines).join(files, "file_id", "left_semi").select("file_id", "line_no", "product", "price")
    return prices.price_outliers(materialize(valid, "prices"), factor)


def duplicate_files(spark: SparkSession, base: str) -> DataFrame:
    """Files whose whole content was uploaded before."""
    t = Tables(spark, base)
    uploads = catalog.distinct_files(t.upload_files, ["file_id", "uploaded_at"])
    return duplicates.duplicate_files(_catalog(t), uploads, duplicates.file_contents(t.csv_lines, t.log_lines, t.activity_docs))


def audit_run_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected line of the supported sales and log files, with its run, file and reason."""
    t = Tables(spark, base)
    files = _catalog(t).filter(F.col("problem").isNull()).select("run_id", "file_id", "file_name", "file_type")
    rejects = [
        once_per_line(lines).withColumn("file_type", F.lit(kind))
        for kind, lines in (("csv", sales.rejected_sales_lines(t.csv_lines)), ("log", logs.rejected_log_lines(t.log_lines)))
    ]
    return files.join(rejects[0].unionByName(rejects[1]), ["file_id", "file_type"]).select(
        "run_id", "file_id", "file_name", "file_type", "line_no", "message", "excerpt")


def audit_run_reports(spark: SparkSession, base: str) -> DataFrame:
    """The audit of each run as one text in the layout of stored reports."""
    t = Tables(spark, base)
    cat = _catalog(t)
    documents = activity.activity_audit(activity.with_bodies(activity.json_files(cat), t.activity_docs))
    return reports.audit_run_reports(cat, sales.sales_quality(cat, t.csv_lines), documents, logs.log_quality(cat, t.log_lines))


# --- per-file results and runs ---------------------------------------------------

def process_files(spark: SparkSession, base: str) -> DataFrame:
    """One metrics row per catalog file, stored as the file results table."""
    t = Tables(spark, base)
    raw = results.file_results(_catalog(t), t.csv_lines, t.log_lines, t.activity_docs)
    return publish(spark, results.process_files(raw), "file_results")


def file_status(spark: SparkSession, base: str) -> DataFrame:
    return results.file_status(_graded(Tables(spark, base)))


def failed_files(spark: SparkSession, base: str) -> DataFrame:
    return results.failed_files(_graded(Tables(spark, base)))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    return results.run_summary(_graded(Tables(spark, base)))


def run_status(spark: SparkSession, base: str) -> DataFrame:
    return results.run_status(_graded(Tables(spark, base)))


def run_parallelism(spark: SparkSession, base: str) -> DataFrame:
    """What each run gained by processing its files side by side."""
    return parallelism.run_parallelism(Tables(spark, base).file_progress)


def compare_results(spark: SparkSession, base: str) -> DataFrame:
    return results.compare_results(results.run_summary(_graded(Tables(spark, base))))


def compare_timings(spark: SparkSession, base: str) -> DataFrame:
    return timings.compare_timings(Tables(spark, base).timing_pairs)


# --- history ---------------------------------------------------------------------

def history_stats(spark: SparkSession, base: str) -> DataFrame:
    return history.history_stats(Tables(spark, base).run_history)


def history_validate(spark: SparkSession, base: str) -> DataFrame:
    return history.history_validate(Tables(spark, base).run_history)


def history_list(spark: SparkSession, base: str, mode=None, start=None, end=None) -> DataFrame:
    return history.history_list(Tables(spark, base).run_history, mode, start, end)


def latest_run_time(h: DataFrame) -> datetime | None:
    """The newest stored run time: the default reference instant for period queries.

    It is fetched as microseconds, since a collected timestamp takes the zone of this process.
    """
    micros = h.agg(F.unix_micros(F.max("timestamp")).alias("t")).first()["t"]
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def history_period(spark: SparkSession, base: str, period: str = "week", as_of: datetime | None = None) -> DataFrame:
    h = Tables(spark, base).run_history
    as_of = as_of or latest_run_time(h)
    if as_of is None:
        return h.filter(F.lit(False)).select("id", "timestamp", "mode", "status")
    return history.history_period(h, period, as_of)


def history_page(spark: SparkSession, base: str, page: int = 1, per_page: int = 10, clamp: bool = False, **filters) -> DataFrame:
    return history.history_page(Tables(spark, base).run_history, page, per_page, clamp, **filters)


def history_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return history.history_lookup(t.run_history, t.history_edits.select(F.col("target_id").alias("id")))


def history_update(spark: SparkSession, base: str) -> DataFrame:
    """The history after all valid update edits, written as a new table."""
    t = Tables(spark, base)
    return publish(spark, history.history_update(t.run_history, t.history_edits), "history")


def history_delete(spark: SparkSession, base: str, all: bool = False) -> DataFrame:
    """The history without the runs named by delete edits (or without any), written as a new table."""
    t = Tables(spark, base)
    new = history.history_delete(t.run_history, t.history_edits, all=all)
    return publish(spark, new, "history").select("id", "timestamp", "mode", "status")


def history_files(spark: SparkSession, base: str) -> DataFrame:
    return history.history_files(Tables(spark, base).run_history)


def new_run_records(
    t: Tables, graded: DataFrame, mode: str = "parallel", texts: DataFrame | None = None, **caller
) -> DataFrame:
    """One history record per run of the manifest; ``texts`` are the stored run reports when already rendered."""
    status = results.run_status(graded)
    if texts is None:
        texts = reports.run_reports(graded, "stored", mode, caller.get("total_time"))
    return history.run_records(t.upload_files, status, texts, mode, **caller)


def whole_history(t: Tables, added: str | None) -> DataFrame:
    """The folder's ``run_history`` with the records stored in ``added``."""
    first = t.run_history
    return first.unionByName(stored_rows(t.spark, added, first.schema).select(first.columns)) if added else first


def add_records(t: Tables, records: DataFrame, added: str) -> DataFrame:
    """Append the records of runs that the history lacks to the table ``added``, by month; returns the whole history.

    Only new records are written, however long the history is.  Adding a run twice changes nothing.
    """
    new = records.select(*history.HISTORY_COLUMNS).join(t.run_history.select("id"), "id", "left_anti")
    add_new(new.withColumn("month", F.date_format("timestamp", "yyyy-MM")), added, ["id"], ["month"])
    return whole_history(t, added)


def history_append(
    spark: SparkSession, base: str, mode: str = "parallel", history_root: str | None = None, **caller
) -> DataFrame:
    """Fold each new run of the manifest into a record and append it; returns the whole history.

    ``history_root`` is the table of records added to the folder's ``run_history`` so far; by default a new
    one.  ``caller`` gives total_time, report_path and now.
    """
    t = Tables(spark, base)
    return add_records(t, new_run_records(t, _graded(t), mode, **caller), history_root or fresh_dir(spark, "history"))


# --- reports -----------------------------------------------------------------------

def run_reports(spark: SparkSession, base: str) -> DataFrame:
    """Each run's report in both layouts: (run_id, layout, report)."""
    g = _graded(Tables(spark, base))
    return reports.run_reports(g, "stored").select("run_id", F.lit("stored").alias("layout"), "report").unionByName(
        reports.run_reports(g, "folder").select("run_id", F.lit("folder").alias("layout"), "report")
    )


def audit_texts(t: Tables, cap: int = 20) -> DataFrame:
    cat = _catalog(t)
    return reports.audit_reports(
        cat,
        sales.sales_quality(cat, t.csv_lines),
        sales.rejected_sales_lines(t.csv_lines),
        logs.log_quality(cat, t.log_lines),
        logs.rejected_log_lines(t.log_lines),
        activity.activity_audit(activity.with_bodies(activity.json_files(cat), t.activity_docs)),
        activity.activity_error_positions(activity.with_bodies(activity.json_files(cat), t.activity_docs)),
        cap,
    )


def audit_reports(spark: SparkSession, base: str, cap: int = 20) -> DataFrame:
    return audit_texts(Tables(spark, base), cap)


def comparison_reports(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    timed = timings.compare_timings(t.timing_pairs).join(t.timing_pairs.select("pair_id", "sequential_ms", "parallel_ms"), "pair_id")
    runs = results.compare_results(results.run_summary(_graded(t)))
    return reports.comparison_reports(timed, runs)


def export_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write each run's stored report as a text file keyed by run id; return what was written."""
    path = fresh_dir(spark, "reports")
    reports.export_reports(reports.run_reports(_graded(Tables(spark, base)), "stored"), "run_id", path)
    return reports.read_exported(spark, path).select("run_id", "report")


def report_sections(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_sections(Tables(spark, base).run_history)


def report_metrics(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_metrics(reports.report_sections(Tables(spark, base).run_history))


def report_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_outcomes(Tables(spark, base).run_history)


def report_timings(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_timings(Tables(spark, base).run_history)


def timings_from_reports(spark: SparkSession, base: str) -> DataFrame:
    return timings.timings_from_reports(reports.report_timings(Tables(spark, base).run_history))

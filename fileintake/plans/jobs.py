"""End-to-end batch jobs that store their outputs.

* ``intake_run``: catalog the manifest, compute and grade per-file metrics,
  store the file results, render the run reports, append one history record
  per new run and return the per-run figures.
* ``audit_run``: check every line once into a narrow per-line audit table per
  file type, then store both quarantine tables, the data-quality profiles and
  the per-file audit reports from those tables.
* ``finalize_runs``: add every timed run to the history, with its report.
* ``sales_ledger``: add the valid sales of all files to one table by month, and sum it up.
* ``history_apply_edits``: apply all requested updates and deletes in order and
  write the new history.
* ``report_backfill``: mine every stored report into a typed table.

Outputs go to folders under ``<shared>/fileintake/`` where ``<shared>`` is the
cluster's ``spark.checkpoint.dir``, or under ``out_dir`` when given.  Stored
intermediate tables also cut the lineage, so a lost executor never forces a
recomputation from the raw lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fileintake.operators import activity, catalog, history, ledger, log_events, logs, overview, reports, results, sales, timings
from fileintake.plans.batch import add_records, new_run_records, whole_history
from fileintake.plans.store import add_new, publish, write_table
from fileintake.session import fresh_dir, materialize
from fileintake.sources import Tables


@dataclass
class Outputs:
    """Where one job run writes its tables."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _outputs(spark: SparkSession, job: str, out_dir: str | None) -> Outputs:
    return Outputs(out_dir.rstrip("/") if out_dir else fresh_dir(spark, job))


def intake_run(
    spark: SparkSession,
    base: str,
    out_dir: str | None = None,
    history_root: str | None = None,
    mode: str = "parallel",
) -> DataFrame:
    """The batch intake job; returns one row per run with its figures and status.

    ``history_root`` is the table of records added to the folder's ``run_history`` so far.
    """
    t = Tables(spark, base)
    out = _outputs(spark, "intake", out_dir)
    write_table(catalog.file_catalog(t.upload_files), out.path("catalog"))
    cat = spark.read.parquet(out.path("catalog"))
    raw = results.file_results(cat, t.csv_lines, t.log_lines, t.activity_docs)
    write_table(results.graded_results(raw), out.path("file_results"))
    graded = spark.read.parquet(out.path("file_results"))
    write_table(reports.run_reports(graded, "stored", mode), out.path("run_reports"))
    texts = spark.read.parquet(out.path("run_reports"))
    add_records(t, new_run_records(t, graded, mode, texts), history_root or out.path("history"))
    figures = results.run_figures(graded)
    return figures.select("run_id", "files", "successes", "errors", "success_rate", "status")


def audit_run(spark: SparkSession, base: str, out_dir: str | None = None, cap: int = 20) -> DataFrame:
    """The batch audit job; returns one row per audited file with its state and line counts."""
    t = Tables(spark, base)
    out = _outputs(spark, "audit", out_dir)
    write_table(catalog.file_catalog(t.upload_files), out.path("catalog"))
    cat = spark.read.parquet(out.path("catalog"))
    # Each line table is read and checked once; quarantines and profiles come from the stored results.
    write_table(sales.sales_line_audit(t.csv_lines), out.path("sales_line_audit"))
    write_table(logs.log_line_audit(t.log_lines), out.path("log_line_audit"))
    sla, lla = spark.read.parquet(out.path("sales_line_audit")), spark.read.parquet(out.path("log_line_audit"))
    write_table(sales.rejects_from_audit(sla), out.path("sales_rejects"))
    write_table(logs.log_rejects(t.log_lines, lla), out.path("log_rejects"))
    sq = sales.sales_quality(cat, t.csv_lines, sla)
    lq = logs.log_quality(cat, t.log_lines, lla)
    aa = activity.activity_audit(activity.with_bodies(activity.json_files(cat), t.activity_docs))
    write_table(sq, out.path("sales_quality"))
    write_table(lq, out.path("log_quality"))
    write_table(aa, out.path("activity_audit"))
    sq, lq, aa = (spark.read.parquet(out.path(n)) for n in ("sales_quality", "log_quality", "activity_audit"))
    texts = reports.audit_reports(
        cat, sq, spark.read.parquet(out.path("sales_rejects")), lq, spark.read.parquet(out.path("log_rejects")).drop("reject_no"), aa,
        activity.activity_error_positions(activity.with_bodies(activity.json_files(cat), t.activity_docs)), cap
    )
    write_table(texts, out.path("audit_reports"))
    lines = ["valid_lines", "invalid_lines", "total_lines"]
    csv_rows = sq.select("file_id", F.lit("csv").alias("file_type"), "state", *lines)
    log_rows = lq.select("file_id", F.lit("log").alias("file_type"), "state", *lines)
    json_rows = aa.select(
        "file_id", F.lit("json").alias("file_type"), "state", *[F.lit(None).cast("long").alias(c) for c in lines]
    )
    return csv_rows.unionByName(log_rows).unionByName(json_rows)


def finalize_runs(spark: SparkSession, base: str, history_root: str | None = None) -> DataFrame:
    """Add every timed run that the history lacks; returns the added records with the durations of comparisons.

    A ``benchmark`` run gets a report that compares its two durations, any other the report of its files.
    ``history_root`` is the table of records added to the folder's ``run_history`` so far.
    """
    t = Tables(spark, base)
    out, added = _outputs(spark, "finalize", None), history_root or fresh_dir(spark, "history")
    stored = whole_history(t, added).select(F.col("id").alias("run_id"))
    pairs = t.timing_pairs.select("pair_id", "sequential_ms", "parallel_ms")
    compared = F.col("mode") == "benchmark"
    timed = t.run_timings.join(stored, "run_id", "left_anti").join(pairs, "pair_id", "left").select(
        "run_id", "mode", "started_at", "total_ms", *[F.when(compared, F.coalesce(c, F.lit(0))).alias(c) for c in ("sequential_ms", "parallel_ms")])
    cat = catalog.file_catalog(t.upload_files).join(timed.filter(~compared).select("run_id"), "run_id", "left_semi")
    write_table(results.graded_results(results.file_results(cat, t.csv_lines, t.log_lines, t.activity_docs)), out.path("file_results"))
    graded = spark.read.parquet(out.path("file_results"))
    comparisons = timed.filter(compared).withColumnRenamed("run_id", "pair_id")
    comparisons = timings.compare_timings(comparisons).join(comparisons, "pair_id")
    texts = reports.timed_run_reports(graded, timed).unionByName(comparisons.select(F.col("pair_id").alias("run_id"), reports.timing_text().alias("report")))
    write_table(history.timed_records(t.upload_files, timed, results.run_status(graded), texts), out.path("records"))
    records = spark.read.parquet(out.path("records"))
    add_records(t, records, added)
    return records.select("id", "timestamp", "files", "mode", "total_time", "status", "sequential_ms", "parallel_ms", "result")


def _ledger_entries(t: Tables) -> DataFrame:
    valid = materialize(sales.valid_sales(t.csv_lines), "valid_sales")
    return ledger.ledger_entries(catalog.file_catalog(t.upload_files), valid)


def sales_ledger(spark: SparkSession, base: str, ledger_root: str | None = None) -> DataFrame:
    """Add the valid sales of all files to the ledger; returns revenue by month and category.

    The ledger is a table with a partition for each month.  Sales that it holds already are not added again.
    """
    stored = add_new(_ledger_entries(Tables(spark, base)), ledger_root or fresh_dir(spark, "ledger"), ledger.LEDGER_KEY, ["month"])
    return ledger.revenue(stored, "month", "category")


def daily_overview(spark: SparkSession, base: str) -> DataFrame:
    """One row per UTC day: files and failures, sales and revenue, sessions and users, errors in the logs."""
    t = Tables(spark, base)
    cat = catalog.file_catalog(t.upload_files)
    graded = results.graded_results(results.file_results(cat, t.csv_lines, t.log_lines, t.activity_docs))
    uploads = catalog.distinct_files(t.upload_files, ["file_id", "uploaded_at"])
    sessions = activity.user_rows(cat, t.activity_docs).filter("session").select("user_id", "start")
    return overview.daily_overview(graded, uploads, _ledger_entries(t), sessions, log_events.timed_errors(cat, t.log_lines))


def history_apply_edits(spark: SparkSession, base: str, history_root: str | None = None) -> DataFrame:
    """Apply all edits in order to the history, with the records in ``history_root``, and write it as a new table."""
    t = Tables(spark, base)
    new = publish(spark, history.history_apply_edits(whole_history(t, history_root), t.history_edits), "history")
    return new.select("id", "files", "mode", "total_time", "status", "report_path", "updated_at")


def report_backfill(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Mine every stored report and store the typed per-file table."""
    t = Tables(spark, base)
    out = _outputs(spark, "backfill", out_dir)
    write_table(reports.report_backfill(reports.report_sections(t.run_history)), out.path("report_metrics"))
    return spark.read.parquet(out.path("report_metrics"))

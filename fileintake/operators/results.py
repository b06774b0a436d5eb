"""Per-file results of a mixed set of files, their grading, and per-run figures.

``file_results`` gives one row per catalog file whatever its content: files
that are missing, unsupported, empty or malformed become error rows or zero
metrics and never stop the job.  ``file_status`` regrades successes that lost
rows as ``partial``.  Run figures count partial files as errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileintake.functions.numbers import round_ratio
from fileintake.functions.positions import global_positions
from fileintake.operators.activity import activity_file_metrics
from fileintake.operators.logs import LEVELS, log_file_metrics
from fileintake.operators.sales import sales_file_metrics

# A JSON document larger than this that yields no users and no sessions is partial.
EMPTY_DOC_BYTES = 50

LEVEL_COLS = [f"n_{lv.lower()}" for lv in LEVELS]
RESULT_COLUMNS = [
    "file_id", "run_id", "file_path", "file_name", "file_type", "status", "error_class",
    "valid_records", "unique_products", "total_sales", "total_users", "active_users",
    "total_sessions", "total_lines", *LEVEL_COLS,
]

# Readable reasons for the error classes.
ERROR_MESSAGES = {
    "missing": "File not found",
    "unsupported": "Unsupported file type",
    "syntax": "Invalid JSON format",
    "shape": "Unexpected JSON structure",
    "overflow": "Sales amounts exceed 38 digits",
}


def file_results(catalog: DataFrame, csv_lines: DataFrame, log_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """One metrics row per catalog file (with the hidden grading inputs _data_lines, _body_bytes).

    All three joins are on file_id, so the catalog is partitioned once and the
    per-file metric tables (one row per file) are joined to it.
    """
    csv_m = sales_file_metrics(csv_lines).select(
        "file_id",
        F.col("data_lines").alias("_data_lines"),
        F.col("valid_records").alias("_valid_records"),
        F.col("unique_products").alias("_unique_products"),
        F.col("total_sales").alias("_total_sales"),
        F.col("overflow").alias("_overflow"),
    )
    log_m = log_file_metrics(log_lines).select(
        "file_id", F.col("total_lines").alias("_total_lines"), *[F.col(c).alias(f"_{c}") for c in LEVEL_COLS]
    )
    json_m = activity_file_metrics(docs).select(
        "file_id",
        F.col("error_class").alias("_json_error"),
        F.col("total_users").alias("_total_users"),
        F.col("active_users").alias("_active_users"),
        F.col("total_sessions").alias("_total_sessions"),
        F.col("body_bytes").alias("_body_bytes"),
    )
    j = catalog.join(csv_m, "file_id", "left").join(log_m, "file_id", "left").join(json_m, "file_id", "left")
    t = F.col("file_type")
    no_problem = F.col("problem").isNull()
    is_csv = no_problem & (t == "csv")
    is_json = no_problem & (t == "json")
    is_log = no_problem & (t == "log")
    error_class = (
        F.when(~no_problem, F.col("problem"))
        # A JSON file with no stored body reads as empty text: a syntax error.
        .when(is_json, F.coalesce(F.col("_json_error"), F.when(F.col("_body_bytes").isNull(), F.lit("syntax"))))
        .when(is_csv & F.coalesce(F.col("_overflow"), F.lit(False)), F.lit("overflow"))
    )
    j = j.withColumn("error_class", error_class)
    ok = F.col("error_class").isNull()
    csv_ok, json_ok, log_ok = ok & is_csv, ok & is_json, ok & is_log

    def zero_if(cond, c, zero=F.lit(0)):
        return F.when(cond, F.coalesce(F.col(c), zero))

    return j.select(
        "file_id",
        "run_id",
        "file_path",
        "file_name",
        "file_type",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        "error_class",
        zero_if(csv_ok, "_valid_records").cast("long").alias("valid_records"),
        zero_if(csv_ok, "_unique_products").cast("long").alias("unique_products"),
        zero_if(csv_ok, "_total_sales", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_sales"),
        F.when(json_ok, F.col("_total_users")).alias("total_users"),
        F.when(json_ok, F.col("_active_users")).alias("active_users"),
        F.when(json_ok, F.col("_total_sessions")).alias("total_sessions"),
        zero_if(log_ok, "_total_lines").cast("long").alias("total_lines"),
        *[zero_if(log_ok, f"_{c}").cast("long").alias(c) for c in LEVEL_COLS],
        F.when(csv_ok, F.coalesce("_data_lines", F.lit(0))).alias("_data_lines"),
        F.when(json_ok, F.col("_body_bytes")).alias("_body_bytes"),
    )


def process_files(results: DataFrame) -> DataFrame:
    """The public columns of ``file_results``."""
    return results.select(*RESULT_COLUMNS)


def graded_results(results: DataFrame) -> DataFrame:
    """``file_results`` with successes that lost rows, or sizeable empty documents, made partial."""
    csv_lost = (F.col("file_type") == "csv") & (F.col("valid_records") < F.col("_data_lines"))
    json_empty = (
        (F.col("file_type") == "json")
        & (F.col("_body_bytes") > EMPTY_DOC_BYTES)
        & (F.col("total_users") == 0)
        & (F.col("total_sessions") == 0)
    )
    status = F.when((F.col("status") == "success") & (csv_lost | json_empty), F.lit("partial")).otherwise(
        F.col("status")
    )
    return results.withColumn("status", status).select(*RESULT_COLUMNS)


def file_status(graded: DataFrame) -> DataFrame:
    return graded.select("file_id", "run_id", "file_name", "file_type", "status", "error_class")


def failed_files(graded: DataFrame) -> DataFrame:
    """Files whose graded result is an error, with the class and a readable reason."""
    msg = F.lit(None).cast("string")
    for cls, text in reversed(list(ERROR_MESSAGES.items())):
        msg = F.when(F.col("error_class") == cls, F.lit(text)).otherwise(msg)
    return graded.filter(F.col("status") == "error").select(
        "run_id", "file_id", "file_name", "error_class", msg.alias("error_message")
    )


def run_figures(graded: DataFrame) -> DataFrame:
    """Per run, from one aggregate: file counts by type, successes, errors, rate and status."""
    success = F.col("status") == "success"
    agg = graded.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("file_type") == "csv").alias("csv_files"),
        F.count_if(F.col("file_type") == "json").alias("json_files"),
        F.count_if(F.col("file_type") == "log").alias("log_files"),
        F.count_if(success).alias("successes"),
    )
    files, succ = F.col("files"), F.col("successes")
    status = F.when(succ == files, F.lit("success")).when(succ == 0, F.lit("error")).otherwise(F.lit("partial"))
    rate = round_ratio(succ * 100, files, 1)
    return agg.select(
        "run_id",
        F.col("files").cast("long").alias("files"),
        F.col("csv_files").cast("long").alias("csv_files"),
        F.col("json_files").cast("long").alias("json_files"),
        F.col("log_files").cast("long").alias("log_files"),
        F.col("successes").cast("long").alias("successes"),
        (files - succ).cast("long").alias("errors"),
        F.coalesce(rate, F.lit(0.0)).alias("success_rate"),
        status.alias("status"),
    )


def run_summary(graded: DataFrame) -> DataFrame:
    return run_figures(graded).drop("status")


def run_status(graded: DataFrame) -> DataFrame:
    return run_figures(graded).select("run_id", "status")


def compare_results(summary: DataFrame) -> DataFrame:
    """Pair runs in id order (1st with 2nd, 3rd with 4th...) and reconcile each pair."""
    ranked = global_positions(summary, [F.col("run_id").asc()], "_pos")
    ranked = ranked.withColumn("pair_no", F.floor((F.col("_pos") + 1) / 2).cast("long")).withColumn(
        "_side_a", F.col("_pos") % 2 == 1
    )

    def side(flag: bool, c: str):
        return F.max(F.when(F.col("_side_a") == F.lit(flag), F.col(c)))

    pairs = ranked.groupBy("pair_no").agg(
        side(True, "run_id").alias("a_run"),
        side(False, "run_id").alias("b_run"),
        side(True, "successes").alias("a_successes"),
        side(True, "errors").alias("a_errors"),
        side(True, "success_rate").alias("a_rate"),
        side(False, "successes").alias("b_successes"),
        side(False, "errors").alias("b_errors"),
        side(False, "success_rate").alias("b_rate"),
    )
    return pairs.filter(F.col("b_run").isNotNull()).select(
        "pair_no", "a_run", "b_run", "a_successes", "a_errors", "a_rate", "b_successes", "b_errors", "b_rate",
        (F.col("b_successes") - F.col("a_successes")).alias("success_delta"),
        (F.col("b_errors") - F.col("a_errors")).alias("error_delta"),
        (F.col("a_successes") == F.col("b_successes")).alias("consistent"),
        ((F.col("a_errors") == 0) & (F.col("b_errors") == 0)).alias("reliable"),
    )

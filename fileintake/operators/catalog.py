"""The file catalog and the upload limits.

A manifest row names a file uploaded in a run.  The catalog keeps one row per
file id, types the file by its case-sensitive extension and marks files that
cannot be processed: gone at listing time (``missing``) or of a type the
service does not read (``unsupported``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileintake.functions.text import extension_of

# Extensions the service reads, and the file type each one selects.
SUPPORTED_TYPES = {".csv": "csv", ".json": "json", ".log": "log"}

# Upload limits: allowed extensions, largest file in bytes, most files per run.
DEFAULT_EXTENSIONS = (".csv", ".json", ".log")
DEFAULT_MAX_BYTES = 10_000_000
DEFAULT_MAX_FILES = 10


MANIFEST_COLUMNS = ["file_id", "run_id", "file_path", "file_name", "size_bytes"]


def distinct_files(upload_files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One manifest row per file id; repeated listing rows are exact copies, so ``distinct`` keeps one.

    Only ``columns`` (file_id included) are read, so the scan skips the others.
    """
    return upload_files.select(*(columns or MANIFEST_COLUMNS)).distinct()


def file_catalog(upload_files: DataFrame) -> DataFrame:
    """One row per distinct file id with its extension, file type and problem."""
    ext = extension_of(F.col("file_name"))
    ftype = F.lit("unsupported")
    for e, t in reversed(SUPPORTED_TYPES.items()):
        ftype = F.when(ext == F.lit(e), F.lit(t)).otherwise(ftype)
    problem = (
        F.when(F.col("size_bytes").isNull(), F.lit("missing"))
        .when(F.col("file_type") == "unsupported", F.lit("unsupported"))
    )
    return (
        distinct_files(upload_files)
        .select("file_id", "run_id", "file_path", "file_name", ext.alias("extension"), "size_bytes")
        .withColumn("file_type", ftype)
        .withColumn("problem", problem)
        .select("file_id", "run_id", "file_path", "file_name", "extension", "file_type", "size_bytes", "problem")
    )


def file_admission(
    upload_files: DataFrame,
    extensions: tuple[str, ...] = DEFAULT_EXTENSIONS,
    max_bytes: int = DEFAULT_MAX_BYTES,
    max_files: int = DEFAULT_MAX_FILES,
) -> DataFrame:
    """Apply the upload limits; one file that breaks them blocks its whole run.

    The per-run count and verdict are an aggregate joined back on ``run_id``,
    so a run with very many files is split by adaptive skew handling instead of
    being sorted in one window task.
    """
    files = distinct_files(upload_files, ["file_id", "run_id", "file_name", "size_bytes"])
    ext = extension_of(F.col("file_name"))
    runs = files.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n_files"))
    base = files.join(runs, "run_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(~ext.isin(*extensions), F.lit("extension")),
            F.when(F.col("size_bytes").isNull(), F.lit("missing")),
            F.when(F.col("size_bytes") > F.lit(max_bytes), F.lit("size")),
            F.when(F.col("_n_files") > F.lit(max_files), F.lit("too_many_files")),
        )
    )
    checked = base.select("file_id", "run_id", reasons.alias("reasons")).withColumn(
        "file_ok", F.size("reasons") == 0
    )
    verdict = checked.groupBy("run_id").agg(F.bool_and("file_ok").alias("run_ok"))
    return checked.join(verdict, "run_id", "left").select("file_id", "run_id", "reasons", "file_ok", "run_ok")

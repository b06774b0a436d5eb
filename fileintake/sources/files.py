"""Reading uploaded files from folders into the intake tables.

``read_uploads`` turns the files of one run (folders, listed without
descending into subfolders, or explicit paths) into the four tables the
operators expect: ``upload_files``, ``csv_lines``, ``log_lines`` and
``activity_docs``.

* The manifest comes from the file system's listing of the run's paths.  It
  keeps zero-byte files (which Spark's file scans skip) and gives a requested
  path that does not exist a row with NULL size.  Names starting with ``_`` or
  ``.`` are left out, as Spark's readers treat them as hidden.
* Lines are split on LF only (a CR stays part of the line).  Their physical
  line numbers are computed per input split: rows are numbered in scan order
  inside each (file, split) and offset by the line counts of the file's
  earlier splits, so a file spanning many splits is numbered by many tasks.
* JSON files are read whole, one document per file.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fileintake.operators.catalog import SUPPORTED_TYPES

MANIFEST_SCHEMA = (
    "file_id long, run_id long, file_path string, file_name string, size_bytes long, "
    "uploaded_at timestamp, _uri string"
)


@dataclass
class UploadedFiles:
    """The intake tables of one run read from files."""

    upload_files: DataFrame
    csv_lines: DataFrame
    log_lines: DataFrame
    activity_docs: DataFrame


# "scheme:///path" and "scheme:/path" name the same file (empty authority).
_EMPTY_AUTHORITY = r"^([A-Za-z][A-Za-z0-9+.-]*):///"


def _same_form(uri: Column) -> Column:
    return F.regexp_replace(uri, _EMPTY_AUTHORITY, "$1:/")


def _extension(name: str) -> str:
    """Text from the last '.' of a file name, as the catalog reads it."""
    return name[name.rfind("."):] if "." in name else ""


def _hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def list_run_files(
    spark: SparkSession, paths: list[str]
) -> list[tuple[str, str, int | None, float | None, str | None, str | None]]:
    """(path, name, size, modified seconds, uri, qualified path) per file of the run; size None when missing.

    ``uri`` is the encoded form Spark reports in ``_metadata.file_path``; the
    qualified path is the form its readers accept.

    This is a metadata listing of one run's upload (bounded by the upload
    limits), made on the driver like Spark's own file index.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((p, p.rstrip("/").rsplit("/", 1)[-1], None, None, None, None))
            continue
        status = fs.getFileStatus(path)
        entries = fs.listStatus(path) if status.isDirectory() else [status]
        for st in entries:
            name = st.getPath().getName()
            if st.isDirectory() or _hidden(name):
                continue
            q = st.getPath()
            plain = q.toUri().getPath()
            out.append(
                (plain, name, int(st.getLen()), st.getModificationTime() / 1000.0, q.toUri().toString(), q.toString())
            )
    return out


def _numbered_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """(_uri, line_no, line) for every line of the given files, numbered as in the file."""
    raw = spark.read.option("lineSep", "\n").text(files).select(
        F.col("value").alias("line"),
        _same_form(F.col("_metadata.file_path")).alias("_uri"),
        F.col("_metadata.file_block_start").alias("_block"),
        # Assigned in the scan, so ids follow the order lines are read within a split.
        F.monotonically_increasing_id().alias("_mid"),
    )
    local = F.row_number().over(Window.partitionBy("_uri", "_block").orderBy("_mid"))
    numbered = raw.withColumn("_local", local)
    sizes = numbered.groupBy("_uri", "_block").agg(F.max("_local").alias("_n"))
    before = Window.partitionBy("_uri").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_uri", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return numbered.join(offsets, ["_uri", "_block"]).select(
        "_uri", (F.col("_off") + F.col("_local")).cast("long").alias("line_no"), "line"
    )


def read_uploads(
    spark: SparkSession,
    paths: list[str],
    run_id: int,
    first_file_id: int = 1,
    uploaded_at: datetime | None = None,
) -> UploadedFiles:
    """The intake tables of one run made of ``paths`` (folders or files).

    File ids are ``first_file_id``, ``first_file_id + 1``... in path order.
    ``uploaded_at`` defaults to each file's modification time.
    """
    listed = sorted(list_run_files(spark, paths), key=lambda r: (r[0], r[4] or ""))
    rows = []
    for i, (path, name, size, mtime, uri, _) in enumerate(listed):
        when = uploaded_at or (datetime.fromtimestamp(mtime, timezone.utc) if mtime is not None else None)
        rows.append((first_file_id + i, run_id, path, name, size, when, uri))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA).withColumn("_uri", _same_form(F.col("_uri")))
    # Non-empty files of each supported type; empty and missing ones have no content rows.
    by_type = {t: [r[5] for r in listed if r[2] and _extension(r[1]) == e] for e, t in SUPPORTED_TYPES.items()}
    ids = manifest.select("file_id", "_uri")

    def lines_of(kind: str) -> DataFrame:
        if not by_type[kind]:
            return spark.createDataFrame([], "file_id long, line_no long, line string")
        return _numbered_lines(spark, by_type[kind]).join(ids, "_uri").select("file_id", "line_no", "line")

    if by_type["json"]:
        docs = (
            spark.read.text(by_type["json"], wholetext=True)
            .select(F.col("value").alias("body"), _same_form(F.col("_metadata.file_path")).alias("_uri"))
            .join(ids, "_uri")
            .select("file_id", "body")
        )
    else:
        docs = spark.createDataFrame([], "file_id long, body string")
    return UploadedFiles(manifest.drop("_uri"), lines_of("csv"), lines_of("log"), docs)

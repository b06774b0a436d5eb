"""Reading the intake tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  Readers select the columns
they declare, so Parquet scans read only those columns and filters written
later reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Columns each table is expected to carry.
COLUMNS: dict[str, list[str]] = {
    "upload_files": ["file_id", "run_id", "file_path", "file_name", "size_bytes", "uploaded_at"],
    "csv_lines": ["file_id", "line_no", "line"],
    "log_lines": ["file_id", "line_no", "line"],
    "activity_docs": ["file_id", "body"],
    "file_progress": ["event_id", "run_id", "file_id", "state", "event_time", "received_at"],
    "run_history": [
        "id", "timestamp", "files", "mode", "total_time", "result", "status",
        "report_path", "inserted_at", "updated_at",
    ],
    "history_edits": [
        "edit_id", "target_id", "op", "set_columns", "mode", "status", "total_time",
        "report_path", "files", "edited_at",
    ],
    "timing_pairs": ["pair_id", "sequential_ms", "parallel_ms", "measured_at"],
    "run_timings": ["run_id", "mode", "started_at", "total_ms", "pair_id"],
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared columns."""
    df = spark.read.parquet(table_path(base, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of folder ``base`` as a stream: new ``<name>*.parquet`` files become new rows.

    The schema is taken from the current files, so the stream never infers it.
    """
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(base).select(*schema.fieldNames())


@dataclass
class Tables:
    """Lazy access to the intake tables of one folder."""

    spark: SparkSession
    base: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in COLUMNS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

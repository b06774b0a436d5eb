"""Processing a folder of uploaded files directly, as one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fileintake.operators import catalog, reports, results
from fileintake.sources.files import read_uploads


def process_folder(spark: SparkSession, paths: list[str], run_id: int = 1) -> DataFrame:
    """Graded metrics per file of ``paths`` (folders or files): the rows of ``file_status`` with metrics."""
    up = read_uploads(spark, paths, run_id)
    cat = catalog.file_catalog(up.upload_files)
    return results.graded_results(results.file_results(cat, up.csv_lines, up.log_lines, up.activity_docs))


def folder_report(spark: SparkSession, paths: list[str], run_id: int = 1, mode: str = "parallel") -> DataFrame:
    """The English folder report of one run: (run_id, report)."""
    return reports.run_reports(process_folder(spark, paths, run_id), "folder", mode)

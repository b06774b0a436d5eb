"""The audit job's single pass over each line table gives what the separate queries give."""

import os

import pytest

from fileintake.operators import catalog, logs, sales
from fileintake.sources import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    return Tables(spark, os.path.join(data_dir, request.param))


def test_sales_quarantine_from_line_audit(tables):
    audit = sales.sales_line_audit(tables.csv_lines)
    assert _rows(sales.rejects_from_audit(audit)) == _rows(sales.sales_rejects(tables.csv_lines))


def test_sales_quality_from_line_audit(tables):
    cat = catalog.file_catalog(tables.upload_files)
    audit = sales.sales_line_audit(tables.csv_lines)
    assert _rows(sales.sales_quality(cat, tables.csv_lines, audit)) == _rows(sales.sales_quality(cat, tables.csv_lines))


def test_sales_line_audit_has_one_row_per_data_line(tables):
    audit = sales.sales_line_audit(tables.csv_lines)
    keys = audit.select("file_id", "line_no")
    assert keys.count() == keys.distinct().count()
    expected = tables.csv_lines.filter("line_no > 1").select("file_id", "line_no").distinct().count()
    assert keys.count() == expected
    assert audit.filter("blank AND (valid OR message IS NOT NULL)").count() == 0


def test_log_quarantine_from_line_audit(tables):
    audit = logs.log_line_audit(tables.log_lines)
    assert _rows(logs.log_rejects(tables.log_lines, audit)) == _rows(logs.log_rejects(tables.log_lines))


def test_log_quality_from_line_audit(tables):
    cat = catalog.file_catalog(tables.upload_files)
    audit = logs.log_line_audit(tables.log_lines)
    assert _rows(logs.log_quality(cat, tables.log_lines, audit)) == _rows(logs.log_quality(cat, tables.log_lines))


def test_log_line_audit_agrees_with_log_check(tables):
    audit = logs.log_line_audit(tables.log_lines).select("file_id", "line_no", "is_valid", "level")
    assert _rows(audit) == _rows(logs.log_check(tables.log_lines))

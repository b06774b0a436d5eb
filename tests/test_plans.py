"""Plan checks: work stays in JVM expressions and no window sorts a whole table in one task."""

import re

import pytest

from fileintake.operators import lines
from fileintake.plans import batch

SKIP = {"latest_run_time", "new_run_records", "audit_texts", "whole_history", "add_records"}
QUERIES = sorted(
    n for n in dir(batch)
    if callable(getattr(batch, n)) and getattr(getattr(batch, n), "__module__", "") == batch.__name__
    and not n.startswith("_") and n not in SKIP
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, data_dir, name):
    plan = _plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"BatchEvalPython|FlatMapGroupsInPandas|MapInPandas", plan), plan
    lines = plan.splitlines()
    # Python only ever gets the activity documents that Spark's own decoder refuses.
    for at, line in enumerate(lines):
        if "ArrowEvalPython" in line:
            assert re.search(r"isnull\(.* THEN .*body|\[locate\(_refused", line), plan
    for at, line in enumerate(lines):
        if re.search(r"\bWindow \[", line):
            spec = re.search(r"\], \[(.*?)\], \[", line)
            partition = spec.group(1) if spec else ""
            # An unpartitioned window runs over one row per partition of a sorted table, or over the rows of a limit.
            source = next(x for x in lines[at + 1:] if not re.search(r"[-+] (\*\(\d+\) )?(Sort|Project|Exchange) ", x))
            assert partition or "_pid" in line or re.search(r"TakeOrderedAndProject|GlobalLimit", source), (line, source)


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(batch.log_summary(spark, f"{data_dir}/sf0.001"))
    assert "uploaded_at" not in plan
    plan = _plan(batch.sales_summary(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(line_no,1\)", plan), plan


@pytest.mark.parametrize("name", ["sales_net", "sales_scan", "sales_valid"])
def test_lines_are_dealt_out_before_copies_are_removed(spark, data_dir, name):
    plan = _plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
    scan = plan[plan.rindex("Exchange hashpartitioning(file_id"):]
    assert "HashAggregate" in plan and "HashAggregate" not in scan, plan


@pytest.mark.parametrize("name", ["sales_scan", "sales_valid"])
def test_more_lines_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch, name):
    # Made-up sales, enough for more tasks than the session uses otherwise.
    sales = spark.range(20_000).selectExpr("id % 7 file_id", "id + 2 line_no", "concat('2025-01-01,p', id, ',c,', id + 1, ',2,3') line")
    sales.union(sales.limit(50)).coalesce(1).write.parquet(f"{tmp_path}/csv_lines.parquet")
    [stored] = (tmp_path / "csv_lines.parquet").glob("*.parquet")
    monkeypatch.setattr(lines, "TASK_BYTES", stored.stat().st_size // 40)
    found = getattr(batch, name)(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 40
    assert found.count() == 20_000


@pytest.mark.parametrize("shares, tasks", [(500, 200), (1200, 300)])
def test_reading_tasks_hold_no_lines_while_few_tasks_suffice(spark, tmp_path, monkeypatch, shares, tasks):
    monkeypatch.setattr(lines, "stored_bytes", lambda df: shares * lines.TASK_BYTES)
    # Made-up sales, one of them stored twice.
    sales = spark.range(100).selectExpr("1L file_id", "id + 2 line_no", "concat('2025-01-01,p', id, ',c,', id + 1, ',2,3') line")
    sales.union(sales.limit(1)).write.parquet(f"{tmp_path}/csv_lines.parquet")
    found = batch.sales_valid(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == tasks
    assert found.count() == 100

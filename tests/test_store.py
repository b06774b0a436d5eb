"""Adding rows to stored tables: repeatable, without touching what is there, and safe when a write fails."""

import pytest
from pyspark.sql import functions as F

from fileintake.operators import reports
from fileintake.plans import batch, jobs
from fileintake.plans.store import add_new, stored_rows
from fileintake.sources import Tables


def test_add_new_rows_only(spark, tmp_path):
    path, schema = f"{tmp_path}/table", "k long, part string, v string"
    first = spark.createDataFrame([(1, "a", "x"), (None, "a", "y"), (2, None, "z")], schema)
    assert stored_rows(spark, path, schema).count() == 0
    assert add_new(first, path, ["k"], ["part"]).count() == 3
    before = set(tmp_path.rglob("*.parquet"))
    more = spark.createDataFrame([(1, "a", "changed"), (None, "b", "again"), (3, "a", "new")], schema)
    rows = {tuple(r) for r in add_new(more, path, ["k"], ["part"]).select("k", "part", "v").collect()}
    assert rows == {(1, "a", "x"), (None, "a", "y"), (2, None, "z"), (3, "a", "new")}
    assert before < set(tmp_path.rglob("*.parquet"))


def test_failed_write_keeps_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    add_new(spark.range(5), path, ["id"])
    broken = spark.range(5, 50, 1, 4).select(F.when(F.col("id") < 45, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        add_new(broken, path, ["id"])
    assert stored_rows(spark, path, "id long").count() == 5


def test_append_twice_adds_nothing(spark, data_dir, tmp_path):
    folder, added = f"{data_dir}/sf0.01", f"{tmp_path}/added"
    first = batch.history_append(spark, folder, history_root=added)
    rows = {r.id: r.result for r in first.collect()}
    files = set(tmp_path.rglob("*.parquet"))
    second = batch.history_append(spark, folder, history_root=added, mode="sequential")
    assert {r.id: r.result for r in second.collect()} == rows and second.count() == len(rows)
    # The folder's history is not written again.
    assert stored_rows(spark, added, "id long").count() == len(rows) - Tables(spark, folder).run_history.count()
    assert {f for f in set(tmp_path.rglob("*.parquet")) - files if spark.read.parquet(str(f)).count()} == set()


def test_edits_apply_to_added_records(spark, data_dir, tmp_path):
    folder, added = f"{data_dir}/sf0.01", f"{tmp_path}/added"
    n = batch.history_append(spark, folder, history_root=added).count()
    edits = Tables(spark, folder).history_edits.filter("op = 'delete'").select(F.col("target_id").alias("id"))
    gone = batch.whole_history(Tables(spark, folder), added).join(edits, "id", "left_semi").count()
    assert jobs.history_apply_edits(spark, folder, added).count() == n - gone


def test_export_reports(spark, data_dir):
    out = batch.export_reports(spark, f"{data_dir}/sf0.01")
    texts = {r.run_id: r.report for r in out.collect()}
    expected = {r.run_id: r.report for r in reports.run_reports(batch._graded(Tables(spark, f"{data_dir}/sf0.01")), "stored").collect()}
    assert texts.keys() == expected.keys()
    assert all(texts[k].rstrip("\n") == expected[k].rstrip("\n") for k in expected)


def test_many_tasks_share_the_writing_of_short_reports(spark, tmp_path):
    rows = spark.range(40).selectExpr("id AS run_id", "concat('report ', id) AS report")
    reports.export_reports(rows, "run_id", f"{tmp_path}/out")
    files = [f.name for f in tmp_path.rglob("part-*.txt")]
    assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 4
    assert {(r.run_id, r.report.strip()) for r in reports.read_exported(spark, f"{tmp_path}/out").collect()} == {(i, f"report {i}") for i in range(40)}

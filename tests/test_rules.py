"""Rule cases on small tables built here, including odd rows."""

import json
import time
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fileintake.functions.jsonreader import describe_error, shortened
from fileintake.functions.positions import global_positions, group_positions
from fileintake.operators import activity, catalog, history, logs, reports, results, sales, timings
from fileintake.plans import batch
from fileintake.sources import Tables

from plain_rules import _FAIL, strict_decode

LINES = "file_id long, line_no long, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


SALES_CASES = [
    # line, net on the metrics path (None = dropped), audit violations ([] = valid)
    ('2025-05-01,Shelf 30",Home,10.00,3,10', 27.0, []),
    ("2025-05-01,Lamp,Home,4.50EUR,2.9,0", 9.0, []),
    ("2025-05-01,Lamp,Home,4.50,2,100", 0.0, []),
    ("2025-05-01,Lamp,Home, 4.50,2,0", None, []),
    ("not-a-date,Lamp,Home,4.50,2,0", 9.0, []),
    ("5/1/25,,Home,4.50,2,0", 9.0, ["Empty product name", "Invalid date format (too short)"]),
    (",Lamp,,4.50,2,0", 9.0, ["Empty category", "Empty date"]),
    ("2025-05-01,Lamp,Home,.5,,0", None, ["Empty quantity", "Invalid price: '.5'"]),
    ("2025-05-01,Lamp,Home,-2,1,101", None, ["Discount too high: 101.0% (max 100%)", "Price must be positive (found: -2.0)"]),
    ("2025-05-01,Lamp,Home,2,0,-5", None, ["Negative discount: -5.0%", "Quantity must be positive (found: 0)"]),
    ('2025-05-01,"Lamp, tall",Home,2,1,0', None, ["Incomplete line (7 fields instead of 6)"]),
    ("2025-05-01,Lamp,Home,1e999,1,0", None, ["Invalid price: '1e999'"]),
    ("2025-05-01,Lamp,Home,NaN,1,0", None, ["Invalid price: 'NaN'"]),
    ("2025-05-01,Lamp,Home,2,12345678901234567890,0", None, ["Invalid quantity: '12345678901234567890'"]),
    ("2025-05-01,Lamp,Home,19.99USD,1,0\r", 19.99, []),
]


def test_sales_rules(spark):
    rows = [(1, 1, "fecha,producto,categoria,precio_unitario,cantidad,descuento")]
    rows += [(1, i + 2, line) for i, (line, _, _) in enumerate(SALES_CASES)]
    rows += [(1, 2, SALES_CASES[0][0])]  # a repeated delivery of line 2
    df = _lines(spark, rows)
    net = {r.line_no: r.net for r in sales.sales_net(df).collect()}
    check = {r.line_no: r.violations for r in sales.sales_check(df).collect()}
    for i, (line, expected_net, expected_violations) in enumerate(SALES_CASES):
        n = i + 2
        if expected_net is None:
            assert n not in net, line
        else:
            assert net[n] == pytest.approx(expected_net), line
        assert list(check[n]) == expected_violations, line
    rejects = {r.line_no: r for r in sales.sales_rejects(df).collect()}
    assert rejects[7].message == "Empty product name, Invalid date format (too short)"
    assert rejects[7].excerpt == "5/1/25,,Home,4.50,2,0"


def test_sales_summary_and_quality(spark):
    upload = spark.createDataFrame(
        [(1, 10, "/a/x.csv", "x.csv", 100), (2, 10, "/b/x.csv", "x.csv", 0), (3, 10, "/c/h.csv", "h.csv", 10),
         (4, 10, "/d/y.CSV", "y.CSV", 5), (5, 10, "/e/gone.csv", "gone.csv", None), (1, 10, "/a/x.csv", "x.csv", 100)],
        "file_id long, run_id long, file_path string, file_name string, size_bytes long",
    )
    cat = catalog.file_catalog(upload)
    assert cat.count() == 5
    kinds = {r.file_id: (r.file_type, r.problem) for r in cat.collect()}
    assert kinds[4] == ("unsupported", "unsupported") and kinds[5] == ("csv", "missing")
    lines = _lines(spark, [
        (1, 1, "h"), (1, 2, "2025-01-01,A,c,1.005,1,0"), (1, 3, "2025-01-01,a,c,1.005,1,0"),
        (1, 4, "   "), (1, 5, "2025-01-01,A,c,-1,1,0"), (3, 1, "header only"),
    ])
    summ = {r.file_id: r for r in sales.sales_summary(cat, lines).collect()}
    assert set(summ) == {1, 2, 3}
    assert summ[1].valid_records == 2 and summ[1].unique_products == 2
    assert str(summ[1].total_sales) == "2.01"  # 1.005 + 1.005 = 2.010, rounded once
    assert summ[2].valid_records == 0 and str(summ[2].total_sales) == "0.00"
    q = {r.file_id: r for r in sales.sales_quality(cat, lines).collect()}
    assert (q[1].valid_lines, q[1].invalid_lines, q[1].blank_lines, q[1].total_lines) == (2, 1, 1, 4)
    assert q[1].valid_pct == 50.0 and q[1].state == "partial"
    assert q[2].state == "error" and q[3].state == "error" and q[3].valid_pct is None


LOG_CASES = [
    ("2025-05-01 10:00:00 [warn] low disk", "WARN", True),
    ("2025-99-99 99:99:99 [INFO] odd clock", "INFO", True),
    ("[ERROR] no timestamp", "ERROR", False),
    ("2025-05-01 10:00:00 [main] [ERROR] late tag", None, False),
    ("2025-05-01 10:00:00 [WARNING] long name", None, False),
    ("   ", None, False),
    ("\t2025-05-01 10:00:00 [INFO] leading tab", "INFO", False),
]


def test_log_rules(spark):
    rows = [(7, i + 1, line) for i, (line, _, _) in enumerate(LOG_CASES)] + [(7, 99, "")]
    df = _lines(spark, rows)
    scan = {r.line_no: r.level for r in logs.log_scan(df).collect()}
    check = {r.line_no: r.is_valid for r in logs.log_check(df).collect()}
    assert 99 not in scan and 99 not in check
    for i, (line, level, valid) in enumerate(LOG_CASES):
        assert scan[i + 1] == level, line
        assert check[i + 1] == valid, line
    rej = logs.log_rejects(df).orderBy("line_no").collect()
    assert [r.reject_no for r in rej] == list(range(1, 6))
    assert rej[0].message == "Invalid format: [ERROR] no timestamp..."


JSON_CASES = [
    ('{"usuarios":[{"activo":true},{"activo":false}],"sesiones":[{}],"timestamp":"x"}', "ok", 2, 1, 1, None, None),
    ("{}", "ok", 0, 0, 0, None, None),
    ('{"usuarios":[{"activo":0},{"activo":"false"},{"activo":null},{}]}', "ok", 4, 0, 2, None, None),
    ('{"usuarios":[null]}', "ok", 1, 0, 0, None, "shape"),
    ('{"usuarios":[1]}', "ok", 1, 0, 0, "shape", "shape"),
    ('{"usuarios":null}', "shape_error", None, None, None, "shape", "shape"),
    ("[1]", "shape_error", None, None, None, "shape", "shape"),
    ('{"a":1} x', "syntax_error", None, None, None, "syntax", "syntax"),
    ('{"a":1}]', "syntax_error", None, None, None, "syntax", "syntax"),
    ("", "syntax_error", None, None, None, "syntax", "syntax"),
    ('{"a":1,"a":2}', "syntax_error", None, None, None, "syntax", "syntax"),
    ('﻿{"a":1}', "syntax_error", None, None, None, "syntax", "syntax"),
    ('{"a":NaN}', "syntax_error", None, None, None, "syntax", "syntax"),
    ("{'a':1}", "syntax_error", None, None, None, "syntax", "syntax"),
    ('{"a":1,}', "syntax_error", None, None, None, "syntax", "syntax"),
    ('{"a":1} // comment', "syntax_error", None, None, None, "syntax", "syntax"),
    ('{"usuarios":[{"activo":%s},{"x":%s1%s}],"sesiones":[1]}' % ("7" * 5000, "[" * 1200, "]" * 1200), "ok", 2, 1, 1, None, None),
    ('{"usuarios":[%s%s]}' % ("[" * 100_000, "]" * 100_000), "ok", 1, 0, 0, "shape", "shape"),
    ("[" * 1200 + "]" * 1200, "shape_error", None, None, None, "shape", "shape"),
    ('{"a":%s}' % ("[" * 1200 + "]" * 1199), "syntax_error", None, None, None, "syntax", "syntax"),
]


def test_activity_rules(spark):
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(JSON_CASES)], "file_id long, body string")
    scan = {r.file_id: r for r in activity.activity_scan(docs).collect()}
    metrics = {r.file_id: r for r in activity.activity_file_metrics(docs).collect()}
    audit = {r.file_id: r for r in activity.activity_audit(docs).collect()}
    for i, (body, state, users, sessions, active, metric_err, audit_err) in enumerate(JSON_CASES):
        assert scan[i].state == state, body
        assert scan[i].users == users and scan[i].sessions == sessions, body
        assert metrics[i].error_class == metric_err, body
        if metric_err is None:
            assert metrics[i].active_users == active, body
        assert audit[i].error_class == audit_err, body
    assert list(scan[0].root_keys) == ["sesiones", "timestamp", "usuarios"]
    pos = {r.file_id: r for r in activity.activity_error_positions(docs).collect()}
    assert pos[7].position == 8 and pos[10].message


def test_places_of_json_errors():
    places = {'{"NaN": [1,\n NaN]}': 13, '{"a":1,"\\u0061":2}': 7, "[" + "1" * 5000 + ",]": 5002, "[" * 100_000: 100_000, "\ufeff{}": 0, "": 0,
              "[01]": 2, '["a\tb"]': 1, '{"a" 1}': 5, "{,}": 1, "[1 2]": 3, "{} x": 3, "tru": 0, '{"a":1,}': 7}
    assert {text: describe_error(text)["position"] for text in places} == places
    assert (describe_error("[1,\n x]")["line"], describe_error("[1,\n x]")["column"]) == (2, 2)


@settings(max_examples=300, deadline=None)
@given(st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(),
                    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner)), st.integers(0, 60), st.sampled_from(',:]}["0\\ '))
def test_reader_accepts_what_the_standard_decoder_does(value, at, mark):
    """Also with one character replaced, which mostly breaks the text."""
    text = json.dumps(value)
    assert describe_error(text) is None and strict_decode(shortened(text)) is not _FAIL
    broken = text[:at] + mark + text[at + 1:]
    assert (describe_error(broken) is None) == (strict_decode(broken) is not _FAIL)


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_group_positions_any_block(spark, block):
    rows = [(f % 3, n * 7 + f) for f in range(3) for n in range(40)]
    df = spark.createDataFrame(rows, "g long, k long").repartition(5)
    got = group_positions(df, ["g"], "k", "pos", block=block).collect()
    for g in range(3):
        ks = sorted(r.k for r in got if r.g == g)
        assert {r.k: r.pos for r in got if r.g == g} == {k: i + 1 for i, k in enumerate(ks)}


def test_global_positions(spark):
    df = spark.range(0, 500, 1, 7).withColumn("v", (F.col("id") * 37) % 500)
    got = global_positions(df, [F.col("v").desc()], "pos").collect()
    assert sorted((r.pos, r.v) for r in got) == [(i + 1, 499 - i) for i in range(500)]


HIST = ("id long, timestamp timestamp, files string, mode string, total_time long, result string, status string, "
        "report_path string, inserted_at timestamp, updated_at timestamp")


def _hist(spark, rows):
    t = datetime(2026, 2, 14, 6, 39, tzinfo=timezone.utc)
    full = [(i, ts or t, "a.csv", mode, tt, "• ok", "success", None, t, t) for i, ts, mode, tt in rows]
    return spark.createDataFrame(full, HIST)


def test_history_stats(spark):
    assert history.history_stats(_hist(spark, [])).collect()[0].asDict() == {
        "total": 0, "sequential": 0, "parallel": 0, "benchmark": 0, "mean_time": 0}
    two = history.history_stats(_hist(spark, [(1, None, "sequential", 100), (2, None, "sequential", 200)])).first()
    assert two.mean_time == 150
    twice = _hist(spark, [(1, None, "sequential", 1), (2, None, "sequential", 2), (3, None, "parallel", 1),
                          (4, None, "turbo", None)])
    r = history.history_stats(twice).first()
    assert (r.total, r.sequential, r.parallel, r.mean_time) == (4, 2, 1, 1)


def test_history_page(spark):
    h = _hist(spark, [(i, None, "sequential", 42) for i in range(15)])
    p1 = history.history_page(h, 1, 10).collect()
    p2 = history.history_page(h, 2, 10).collect()
    assert len(p1) == 10 and len(p2) == 5 and {r.total_pages for r in p1 + p2} == {2}
    assert [r.id for r in sorted(p1, key=lambda r: r.position)][:3] == [14, 13, 12]
    empty = history.history_page(h, 5, 10).collect()
    assert len(empty) == 1 and empty[0].id is None and empty[0].total == 15
    clamped = history.history_page(h, 5, 10, clamp=True).collect()
    assert len(clamped) == 5
    assert history.history_page(h, 1, 10, mode="unknown").count() == 10


EDITS = ("edit_id long, target_id long, op string, set_columns array<string>, mode string, status string, "
         "total_time long, report_path string, files string, edited_at timestamp")


def test_history_edits(spark):
    h = _hist(spark, [(1, None, "sequential", 5), (2, None, "parallel", 6)])

    def t(d):
        return datetime(2026, 3, d, tzinfo=timezone.utc)

    edits = spark.createDataFrame([
        (10, 1, "update", ["mode", "status"], "parallel", "error", None, None, None, t(2)),
        (11, 1, "update", ["status"], None, "done", None, None, None, t(3)),  # invalid status: skipped
        (12, 1, "update", ["report_path"], None, None, None, "r.txt", None, t(4)),
        (9, 1, "update", ["mode"], "benchmark", None, None, None, None, t(1)),  # older: overridden
        (13, 2, "delete", [], None, None, None, None, None, t(1)),
        (14, 2, "update", ["status"], None, "partial", None, None, None, t(2)),
        (15, 99, "update", ["status"], None, "error", None, None, None, t(2)),
    ], EDITS)
    upd = {r.id: r for r in history.history_update(h, edits).collect()}
    assert (upd[1].mode, upd[1].status, upd[1].report_path) == ("parallel", "error", "r.txt")
    assert upd[1].updated_at == t(4).replace(tzinfo=None) and upd[2].status == "partial"
    applied = {r.id: r for r in history.history_apply_edits(h, edits).collect()}
    assert set(applied) == {1}
    assert history.history_delete(h, edits, all=True).count() == 0


def test_timings(spark):
    df = spark.createDataFrame([(1, 200, 80), (2, 0, 5), (3, 7, 7), (4, 80, 0)], "pair_id long, sequential_ms long, parallel_ms long")
    r = {x.pair_id: x for x in timings.compare_timings(df).collect()}
    assert (r[1].speedup, r[1].percent_faster, r[1].winner, r[1].recommend_parallel) == (2.5, 60.0, "parallel", True)
    assert (r[2].speedup, r[2].percent_faster, r[2].sym_ratio) == (0.0, 0.0, 1.0)
    assert r[3].winner == "tie" and r[3].sym_percent == 0.0
    assert r[4].speedup == 0.0 and r[4].abs_percent == 100.0


def test_rendered_reports_mine_back(spark):
    graded = spark.createDataFrame([
        (1, 5, "/x/v.csv", "v.csv", "csv", "success", None, 3, 2, "12.50", None, None, None, None, None, None, None, None, None),
        (2, 5, "/x/u [1].json", "u [1].json", "json", "partial", None, None, None, None, 0, 0, 0, None, None, None, None, None, None),
        (3, 5, "/x/s.log", "s.log", "log", "success", None, None, None, None, None, None, None, 9, 1, 2, 3, 0, 1),
        (4, 5, "/x/w.txt", "w.txt", "unsupported", "error", "unsupported", None, None, None, None, None, None, None, None, None, None, None, None),
    ], "file_id long, run_id long, file_path string, file_name string, file_type string, status string, error_class string, "
       "valid_records long, unique_products long, total_sales string, total_users long, active_users long, total_sessions long, "
       "total_lines long, n_debug long, n_info long, n_warn long, n_error long, n_fatal long"
    ).withColumn("total_sales", F.col("total_sales").cast("decimal(38,2)"))
    report = reports.run_reports(graded, "stored", "parallel", 120).first().report
    hist = spark.createDataFrame(
        [(5, datetime(2026, 1, 1, tzinfo=timezone.utc), "v.csv, u [1].json, s.log, w.txt", "parallel", 120, report,
          "partial", None, None, None)], HIST)
    sections = reports.report_sections(hist)
    status = {r.file_name: r.status for r in sections.collect()}
    assert status == {"v.csv": "success", "u [1].json": "partial", "s.log": "success", "w.txt": "error"}
    m = {r.pos: r for r in reports.report_metrics(sections).collect()}
    assert (m[1].valid_records, m[1].unique_products, m[1].total_sales) == (3, 2, 12.5)
    assert (m[3].total_lines, m[3].n_debug, m[3].n_fatal) == (9, 1, 1)
    out = reports.report_outcomes(hist).first()
    assert (out.successes, out.errors, out.sec_successes, out.sec_errors) == (2, 2, 2, 2)
    assert "Folder intake" in reports.run_reports(graded, "folder").first().report


def test_sales_quality_from_stored_line_audit(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    cat = catalog.file_catalog(t.upload_files)
    direct = sales.sales_quality(cat, t.csv_lines)
    via = sales.sales_quality(cat, t.csv_lines, sales.sales_line_audit(t.csv_lines))
    assert direct.exceptAll(via).count() == 0 and via.exceptAll(direct).count() == 0


def test_amounts_keep_every_written_digit(spark):
    """Invented sales: price, quantity, discount and the exact gross and net, NULL beyond 38 digits."""
    cases = [
        ("0.00005", "1000000", "0", 50.0, 50.0), ("1.23456", "1000", "0", 1234.56, 1234.56), ("0.00001", "1000000", "0", 10.0, 10.0),
        ("1e20", "100000", "0", 1e25, 1e25), ("10", "3", "12.5", 30.0, 26.25), ("10", "3", "1e1", 30.0, 27.0),
        ("19.99USD", "2", "100", 39.98, 0.0), ("1e30", "1000000000", "0", None, None), ("2.5e-3", "2", "50.00", 0.005, 0.0025),
        ("12.5" + "0" * 45, "2", "0", 25.0, 25.0), ("1e-7", "30000000", "0.00001", 3.0, 2.9999997), ("123456789.12345", "9000000000000000000", "0", 1.11111110211105e27, 1.11111110211105e27),
    ]
    rows = [(i, 2, f"2025-01-01,p,c,{p},{q},{d}") for i, (p, q, d, _, _) in enumerate(cases)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    for row in sales.sales_net(lines).collect():
        assert (row["gross"], row["net"]) == pytest.approx(cases[row["file_id"]][3:]), row
    together = [(7, i + 2, line) for i, (_, _, line) in enumerate(rows[:3] + rows[4:7])]
    thirds = [(8, i + 2, "2025-01-01,p,c,0.001,1,0") for i in range(1005)]
    metrics = {r["file_id"]: r for r in sales.sales_file_metrics(spark.createDataFrame(together + thirds, lines.schema)).collect()}
    assert str(metrics[7]["total_sales"]) == "1347.81" and str(metrics[8]["total_sales"]) == "1.01"
    assert not metrics[7]["overflow"]


def test_default_period_is_the_utc_week_in_any_zone(spark, tmp_path, monkeypatch):
    """A run early on a Monday in UTC, which is still Sunday in New York."""
    from fileintake.plans import batch

    row = "select 1L id, timestamp'2025-03-10 01:00:00 UTC' timestamp, '' files, 'parallel' mode, 1L total_time, '' result, 'success' status, " \
          "'' report_path, current_timestamp() inserted_at, current_timestamp() updated_at"
    spark.sql(row).write.parquet(f"{tmp_path}/run_history.parquet")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert batch.history_period(spark, str(tmp_path)).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_audit_report_text(spark, data_dir):
    base = Tables(spark, f"{data_dir}/sf0.001")
    rejects = sales.sales_rejects(base.csv_lines).orderBy("file_id", "line_no").first()
    text = batch.audit_texts(base).filter(F.col("file_id") == rejects.file_id).first().report
    assert text.startswith("Audit of sales file ")
    assert f"  {rejects.line_no}: {rejects.message}\n     {rejects.excerpt}" in text
    assert text.endswith(reports.ADVICE["csv_bad"] + "\n")

"""Queries that put files together: ledger, users, duplicates, error groups, audit results and timed runs."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pandas as pd
import pytest

from fileintake.operators import activity, catalog, duplicates, logs, reports, sales, sql_checks
from fileintake.plans import batch, jobs
from fileintake.plans.store import stored_rows

from compare import assert_same_rows, duckdb_frame
from plain_rules import activity as plain_activity
from plain_rules import strict_decode


@pytest.fixture(scope="module")
def files(spark):
    """An invented manifest: three sales files, two activity files, two logs, one missing and one unsupported file."""
    names = ["a.csv", "b.csv", "c.csv", "u.json", "v.json", "x.log", "y.log", "gone.csv", "notes.txt"]
    at = datetime(2025, 5, 1, tzinfo=timezone.utc)
    return spark.createDataFrame(
        [(i, 1 + i % 2, f"/up/{n}", n, None if n == "gone.csv" else 10, at + timedelta(hours=9 - i)) for i, n in enumerate(names)],
        "file_id long, run_id long, file_path string, file_name string, size_bytes long, uploaded_at timestamp")


# --- sales ledger ---------------------------------------------------------------------


def test_second_ledger_run_adds_no_sales(spark, data_dir, tmp_path):
    folder, root = f"{data_dir}/sf0.01", tmp_path / "ledger"
    first, second = (jobs.sales_ledger(spark, folder, str(root)).toPandas() for _ in range(2))
    assert_same_rows(second, first, ["month", "category"])
    assert first["records"].sum() == batch.sales_summary(spark, folder).toPandas()["valid_records"].sum()
    assert (root / "month=2025-03").is_dir()


# --- users ----------------------------------------------------------------------------

def _users_by_hand(docs):
    users = defaultdict(lambda: {"registered": False, "documents": set(), "sessions": 0, "total_seconds": 0, "total_pages": 0, "actions": 0, "last_session": None})

    def whole(x):
        return x if type(x) is int and -(1 << 63) <= x < 1 << 63 else None

    for file_id, body in docs:
        graded = plain_activity(body)
        if graded["state"] != "ok" or not graded["objects_or_null"]:
            continue
        doc = strict_decode(body)
        for user in doc.get("usuarios", []):
            if isinstance(user, dict) and whole(user.get("id")) is not None:
                users[user["id"]]["registered"] = True
                users[user["id"]]["documents"].add(file_id)
        for session in doc.get("sesiones", []):
            if not isinstance(session, dict) or whole(session.get("usuario_id")) is None:
                continue
            u = users[session["usuario_id"]]
            u["documents"].add(file_id)
            u["sessions"] += 1
            u["total_seconds"] += whole(session.get("duracion_segundos")) or 0
            u["total_pages"] += whole(session.get("paginas_visitadas")) or 0
            u["actions"] += len(session["acciones"]) if isinstance(session.get("acciones"), list) else 0
            start = session.get("inicio")
            if isinstance(start, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", start):
                try:
                    u["last_session"] = max(filter(None, [u["last_session"], pd.Timestamp(datetime.strptime(start, "%Y-%m-%dT%H:%M:%SZ"))]))
                except ValueError:
                    pass
    return pd.DataFrame([{"user_id": k, **v, "documents": len(v["documents"])} for k, v in users.items()])


def test_odd_users(spark, files):
    """Invented documents: users without sessions, sessions without users, odd ids, values and times."""
    first = {
        "usuarios": [{"id": 1}, {"id": 1}, {"id": "2"}, {"id": 3.0}, {"id": 1 << 63}, {"id": -4}, None, {}],
        "sesiones": [
            {"usuario_id": 1, "duracion_segundos": 9e3, "paginas_visitadas": 2, "acciones": ["a", [1], None], "inicio": "2025-02-30T00:00:00Z"},
            {"usuario_id": 1, "duracion_segundos": (1 << 63) - 1, "acciones": "abc", "inicio": "2025-02-03T04:05:06Z"},
            {"usuario_id": 1, "duracion_segundos": (1 << 63) - 1, "paginas_visitadas": "7", "inicio": "2025-02-03T04:05:06Z\n"},
            {"usuario_id": 8, "paginas_visitadas": None, "inicio": 5}, {"usuario_id": None}, 7, [1]],
    }
    bodies = [(3, json.dumps(first)), (4, json.dumps({"sesiones": [{"usuario_id": 1}, {"usuario_id": -4, "inicio": "2024-12-31T23:59:59Z"}]})),
              (5, json.dumps({"usuarios": [{"id": 99}]}))]
    docs = spark.createDataFrame(bodies, "file_id long, body string")
    got = activity.user_activity(activity.user_rows(catalog.file_catalog(files), docs)).toPandas()
    assert_same_rows(got, _users_by_hand(bodies[:2]), ["user_id"])  # the third is no JSON file
    assert set(got["user_id"]) == {1, -4, 8}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_users_of_a_folder(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    known = duckdb_frame(folder, sql_checks()["file_catalog"]).query("file_type == 'json' and problem.isna()")["file_id"]
    docs = duckdb_frame(folder, "SELECT file_id, body FROM activity_docs")
    expected = _users_by_hand(docs[docs["file_id"].isin(known)].itertuples(index=False))
    assert_same_rows(batch.user_activity(spark, folder).toPandas(), expected, ["user_id"])


# --- duplicates and errors --------------------------------------------------------------

def test_equal_contents(spark, files):
    """Copies of lines and their order do not matter; numbers, spaces and carriage returns do."""
    text = {0: ["h", "a b", "c"], 1: ["c", "h", "a b"], 2: ["h", "a b", "c"], 7: ["h", "a b", "c"]}
    rows = [(f, n, line) for f, lines in text.items() for n, line in enumerate(lines, 1)]
    csv_lines = spark.createDataFrame(rows + rows[-9:], "file_id long, line_no long, line string")
    log_lines = spark.createDataFrame([(5, 1, "h"), (5, 2, "a b"), (5, 3, "c"), (6, 1, "h"), (6, 2, "a b\r"), (6, 3, "c")], csv_lines.schema)
    docs = spark.createDataFrame([(3, ""), (4, "{}")], "file_id long, body string")
    found = duplicates.duplicate_files(
        catalog.file_catalog(files), files.select("file_id", "uploaded_at"), duplicates.file_contents(csv_lines, log_lines, docs))
    rows = {r.file_id: (r.original_id, r.copies, r.is_duplicate) for r in found.collect()}
    assert rows == {0: (2, 2, True), 2: (2, 2, False), 1: (1, 1, False), 4: (4, 1, False), 5: (5, 1, False), 6: (6, 1, False)}


# --- audit results ------------------------------------------------------------------------


def test_audit_reports_of_runs(spark, data_dir):
    """Every file has its block, in path order, with the figures of the audit."""
    folder = f"{data_dir}/sf0.01"
    audit = {r.file_id: r for r in jobs.audit_run(spark, folder).collect()}
    files = defaultdict(list)
    for r in batch.file_catalog(spark, folder).collect():
        files[r.run_id].append((r.file_path, r.file_id, r.file_name))
    texts = {r.run_id: r for r in batch.audit_run_reports(spark, folder).collect()}
    assert texts.keys() == files.keys()
    for run_id, listed in files.items():
        row, good = texts[run_id], 0
        blocks = re.split(r"\n(?=\[)", row.report)[1:]
        for (_, file_id, name), block in zip(sorted(listed), blocks, strict=True):
            found = audit.get(file_id)
            head, _, state, *figures = block.strip().splitlines()
            assert head == f"[{name}] - {found.file_type.upper() if found else 'ERROR'}"
            assert state == ("• Estado: éxito" if found and found.state == "success" else "• Estado: error")
            good += bool(found and found.state == "success")
            if found and found.total_lines is not None:
                assert f"• Total líneas: {found.total_lines}" in figures
            elif not found:
                assert figures[0].startswith("• Razón: ")
        assert (row.files, row.successes, row.errors) == (len(listed), good, len(listed) - good)
        assert f"✅ Exitosos: {good}\n❌ Errores:   {len(listed) - good}\n" in row.report


def test_audit_report_names_json_error(spark, files):
    docs = spark.createDataFrame([(3, '{"usuarios": [1,]}'), (4, "[]")], "file_id long, body string")
    none = spark.createDataFrame([], "file_id long, line_no long, line string")
    cat = catalog.file_catalog(files)
    texts = {r.file_id: r.report for r in reports.audit_reports(
        cat, sales.sales_quality(cat, none), sales.rejected_sales_lines(none), logs.log_quality(cat, none), logs.rejected_log_lines(none),
        activity.activity_audit(docs), activity.activity_error_positions(docs)).collect()}
    assert "Fault: syntax: Expected a JSON value (line 1, column 17)\n" in texts[3]
    assert "Fault: shape\n" in texts[4]


# --- timed runs -----------------------------------------------------------------------------

def test_finalize_runs(spark, data_dir, tmp_path):
    folder, added = f"{data_dir}/sf0.01", f"{tmp_path}/added"
    got = jobs.finalize_runs(spark, folder, added)
    expected = duckdb_frame(folder, """
        WITH f AS (SELECT DISTINCT run_id, file_id, file_path, file_name FROM upload_files),
        r AS (SELECT run_id, string_agg(file_name, ', ' ORDER BY file_path, file_id) AS files FROM f GROUP BY run_id)
        SELECT run_id AS id, date_trunc('second', started_at + to_milliseconds(total_ms)) AS timestamp, files, mode, total_ms AS total_time,
               CASE WHEN mode = 'benchmark' THEN coalesce(sequential_ms, 0) END AS sequential_ms,
               CASE WHEN mode = 'benchmark' THEN coalesce(parallel_ms, 0) END AS parallel_ms
        FROM run_timings JOIN r USING (run_id) LEFT JOIN timing_pairs USING (pair_id) WHERE run_id NOT IN (SELECT id FROM run_history)""")
    rows = got.toPandas()
    assert_same_rows(rows, expected, ["id"])
    status = {r.run_id: r.status for r in batch.run_status(spark, folder).collect()}
    compared = rows["mode"] == "benchmark"
    assert rows["status"].tolist() == ["success" if c else status[i] for i, c in zip(rows["id"], compared)]
    # The durations can be read back from the stored comparisons, the time from the other reports.
    assert_same_rows(reports.report_timings(got).toPandas(), rows.loc[compared, ["id", "sequential_ms", "parallel_ms"]], ["id"])
    assert all(f"Tiempo total: {ms} ms" in text for ms, text in zip(rows.loc[~compared, "total_time"], rows.loc[~compared, "result"]))
    assert jobs.finalize_runs(spark, folder, added).count() == 0
    assert stored_rows(spark, added, "id long").count() == len(rows)


def test_durations_in_reports(spark):
    """Invented report texts around the labels of durations."""
    texts = ["Sequential Mode: 1.2.3 Parallel Mode: 5.", "Sequential Mode: .5 Secuencial: 7 PARALLEL mode: fast, parallel mode:\n250ms", "Sequential Mode: .5 Paralelo: 3",
             "Sequential Mode: none. Sequential Mode: 4 Paralelo: 3"]
    history = spark.createDataFrame(list(enumerate(texts)), "id long, result string")
    assert sorted(map(tuple, reports.report_timings(history).collect())) == [(0, 1.2, 5.0), (1, 7.0, 250.0), (3, 4.0, 3.0)]

"""Queries without an SQL statement, checked against plain-Python versions over the sf0.01 tables."""

import pandas as pd

from fileintake.plans import batch, jobs

from compare import assert_same_rows, duckdb_frame
from plain_rules import activity, graded_files


def _docs(data_dir):
    return duckdb_frame(f"{data_dir}/sf0.01", "SELECT file_id, body FROM activity_docs")


def test_activity_scan(spark, data_dir):
    rows = []
    for r in _docs(data_dir).itertuples(index=False):
        a = activity(r.body)
        ok = a["state"] == "ok"
        rows.append({"file_id": r.file_id, "state": a["state"], "users": a.get("users") if ok else None,
                     "sessions": a.get("sessions") if ok else None, "root_keys": a.get("root_keys") if ok else None})
    actual = batch.activity_scan(spark, f"{data_dir}/sf0.01").toPandas()
    assert_same_rows(actual, pd.DataFrame(rows), ["file_id"])


def test_activity_audit(spark, data_dir):
    rows = []
    for r in _docs(data_dir).itertuples(index=False):
        a = activity(r.body)
        err = {"syntax_error": "syntax", "shape_error": "shape"}.get(a["state"])
        if err is None and not a["all_objects"]:
            err = "shape"
        ok = err is None
        rows.append({"file_id": r.file_id, "state": "success" if ok else "error", "error_class": err,
                     "users": a["users"] if ok else None, "active_users": a["active"] if ok else None,
                     "sessions": a["sessions"] if ok else None, "root_keys": a["root_keys"] if ok else None})
    actual = batch.activity_audit(spark, f"{data_dir}/sf0.01").toPandas()
    assert_same_rows(actual, pd.DataFrame(rows), ["file_id"])


def test_file_status_and_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = pd.DataFrame(graded_files(folder))
    actual = batch.file_status(spark, folder).toPandas()
    assert_same_rows(actual, expected[["file_id", "run_id", "file_type", "status", "error_class"]], ["file_id"])

    runs = []
    for run_id, g in expected.groupby("run_id"):
        n, s = len(g), int((g["status"] == "success").sum())
        runs.append({"run_id": run_id, "files": n, "csv_files": int((g["file_type"] == "csv").sum()),
                     "json_files": int((g["file_type"] == "json").sum()), "log_files": int((g["file_type"] == "log").sum()),
                     "successes": s, "errors": n - s, "success_rate": float(f"{100 * s / n:.10f}"),
                     "status": "success" if s == n else "error" if s == 0 else "partial"})
    runs = pd.DataFrame(runs)
    runs["success_rate"] = [round(x + 1e-9, 1) for x in runs["success_rate"]]
    assert_same_rows(batch.run_summary(spark, folder).toPandas(), runs.drop(columns="status"), ["run_id"])
    assert_same_rows(batch.run_status(spark, folder).toPandas(), runs[["run_id", "status"]], ["run_id"])
    assert_same_rows(
        jobs.intake_run(spark, folder).toPandas(),
        runs[["run_id", "files", "successes", "errors", "success_rate", "status"]],
        ["run_id"],
    )

    ordered = runs.sort_values("run_id").reset_index(drop=True)
    pairs = []
    for k in range(len(ordered) // 2):
        a, b = ordered.iloc[2 * k], ordered.iloc[2 * k + 1]
        pairs.append({"pair_no": k + 1, "a_run": a.run_id, "b_run": b.run_id, "a_successes": a.successes,
                      "a_errors": a.errors, "a_rate": a.success_rate, "b_successes": b.successes,
                      "b_errors": b.errors, "b_rate": b.success_rate, "success_delta": b.successes - a.successes,
                      "error_delta": b.errors - a.errors, "consistent": bool(a.successes == b.successes),
                      "reliable": bool(a.errors == 0 and b.errors == 0)})
    assert_same_rows(batch.compare_results(spark, folder).toPandas(), pd.DataFrame(pairs), ["pair_no"])

    failed = expected[expected["status"] == "error"]
    got = batch.failed_files(spark, folder).toPandas()
    assert sorted(got["file_id"]) == sorted(failed["file_id"])
    assert got["error_message"].notna().all()

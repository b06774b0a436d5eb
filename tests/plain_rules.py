"""The activity and grading rules restated in plain Python, to check the Spark jobs against."""

from __future__ import annotations

import json
import re

from compare import duckdb_frame

_FAIL = object()


def _no_dup(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def strict_decode(body: str):
    """The decoded value of one strict JSON text, or _FAIL."""
    if body.startswith("﻿"):
        return _FAIL
    try:
        return json.loads(body, object_pairs_hook=_no_dup, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return _FAIL


def activity(body: str) -> dict:
    doc = strict_decode(body)
    if doc is _FAIL:
        return {"state": "syntax_error"}
    if not isinstance(doc, dict):
        return {"state": "shape_error"}
    for k in ("usuarios", "sesiones"):
        if k in doc and not isinstance(doc[k], list):
            return {"state": "shape_error"}
    users = doc.get("usuarios", [])
    sessions = doc.get("sesiones", [])
    active = sum(1 for u in users if isinstance(u, dict) and "activo" in u and u["activo"] is not None and u["activo"] is not False)
    return {
        "state": "ok",
        "users": len(users),
        "sessions": len(sessions),
        "root_keys": sorted(doc.keys()),
        "active": active,
        "all_objects": all(isinstance(u, dict) for u in users),
        "objects_or_null": all(isinstance(u, dict) or u is None for u in users),
    }


_WS = "[\\s\x0b\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_TRIM = re.compile(rf"^{_WS}+|{_WS}+$")


def utrim(s: str) -> str:
    return _TRIM.sub("", s)


def graded_files(folder: str):
    """Per catalog file: file type, status and error class, built from DuckDB counts and Python JSON."""
    from fileintake.operators import sql_checks

    checks = sql_checks()
    cat = duckdb_frame(folder, checks["file_catalog"])
    csv = duckdb_frame(folder, checks["sales_summary"]).set_index("file_id")
    lines = duckdb_frame(folder, "SELECT DISTINCT file_id, line_no, line FROM csv_lines WHERE line_no > 1")
    lines = lines[lines["line"].map(lambda s: utrim(s) != "")]
    data_lines = lines.groupby("file_id").size().to_dict()
    docs = duckdb_frame(folder, "SELECT file_id, body FROM activity_docs").set_index("file_id")["body"].to_dict()
    out = []
    for r in cat.itertuples(index=False):
        status, err = "success", None
        if r.problem is not None and r.problem == r.problem:
            status, err = "error", r.problem
        elif r.file_type == "csv":
            valid = int(csv.loc[r.file_id, "valid_records"]) if r.file_id in csv.index else 0
            if valid < data_lines.get(r.file_id, 0):
                status = "partial"
        elif r.file_type == "json":
            body = docs.get(r.file_id, "")
            a = activity(body)
            if a["state"] == "syntax_error":
                status, err = "error", "syntax"
            elif a["state"] == "shape_error" or not a["objects_or_null"]:
                status, err = "error", "shape"
            elif len(body.encode("utf-8")) > 50 and a["users"] == 0 and a["sessions"] == 0:
                status = "partial"
        out.append({"file_id": int(r.file_id), "run_id": int(r.run_id), "file_type": r.file_type,
                    "status": status, "error_class": err})
    return out

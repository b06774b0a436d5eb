"""Comparing a Spark result with an expected pandas frame, row for row."""

from __future__ import annotations

import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "upload_files", "csv_lines", "log_lines", "activity_docs", "file_progress",
    "run_history", "history_edits", "timing_pairs", "run_timings",
]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, np.floating)):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str]) -> None:
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_rows = [[_norm(v) for v in r] for r in actual[cols].itertuples(index=False)]
    e_rows = [[_norm(v) for v in r] for r in expected[cols].itertuples(index=False)]
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    a_rows.sort(key=sort_key)
    e_rows.sort(key=sort_key)
    bad = []
    for ra, re_ in zip(a_rows, e_rows):
        for c, x, y in zip(cols, ra, re_):
            if not _same(x, y):
                bad.append((c, [ra[i] for i in idx], x, y))
    assert not bad, f"{len(bad)} differing cells, first ones: {bad[:5]}"

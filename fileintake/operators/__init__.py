"""DataFrame-to-DataFrame operators of the intake, audit, history and report jobs.

Beside the modules lie ``<query>.sql`` files: independent statements of what
some queries return, written for DuckDB over the same tables (registered as
views under their table names).  The first line names the result's key.
"""

from __future__ import annotations

from importlib import resources


def sql_checks() -> dict[str, str]:
    """SQL statement of each query that has one, by query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


def sql_key(sql: str) -> list[str]:
    """Key columns declared on the first line (``-- key: a, b``)."""
    first = sql.splitlines()[0]
    cols = first.split(":", 1)[1] if first.startswith("-- key:") else ""
    return [c.strip() for c in cols.split(",") if c.strip()]

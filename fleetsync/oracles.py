"""DuckDB SQL that states what a job returns, used to test the Spark jobs.

Each job's statement is the file ``plans/sql/<job>.sql``; files whose name starts with an
underscore define shared views (the catalog, classified health responses, history records)
that are inlined as common table expressions, so every statement runs on the stored tables
alone, registered as views under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"

# Shared views and the views each of them reads, in definition order.
HELPERS = {
    "catalog": [],
    "health_class": [],
    "newest": [],
    "records": [],
    "prod_seq": ["records"],
    "current_entries": ["newest"],
    "record_entries": ["records"],
    "status_docs": ["catalog", "health_class"],
    "synced_status": ["status_docs", "catalog"],
    "status_records": ["status_docs", "catalog"],
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _needed(sql: str) -> list[str]:
    wanted: list[str] = []

    def add(h):
        for dep in HELPERS[h]:
            add(dep)
        if h not in wanted:
            wanted.append(h)

    for helper in HELPERS:
        if re.search(rf"\b{helper}\b", sql):
            add(helper)
    return wanted


def statement(job: str) -> str:
    """The self-contained DuckDB statement for ``job``."""
    body = _read(job)
    helpers = _needed(body)
    if not helpers:
        return body
    ctes = ",\n".join(f"{h} AS (\n{_read('_' + h)}\n)" for h in helpers)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _jobs() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


ORACLE_SQL: dict[str, str] = {job: statement(job) for job in _jobs()}

"""Reference SQL kept beside the jobs: independent statements of what a query returns.

Each ``sql/{query}.sql`` is a single DuckDB-dialect SELECT over the extract
tables registered as views under their own names. Tests compare the Spark job
with it; it is never part of a job's plan.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def sql_text(query: str) -> str:
    return (SQL_DIR / f"{query}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

"""Plain-SQL statements of the jobs, kept as ``sql/<job>.sql`` beside the plans.

Each file states in plain SQL (runnable unchanged in DuckDB over the tables
registered as views under their names) what the job of that name returns.
The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(job: str) -> str:
    return (SQL_DIR / f"{job}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

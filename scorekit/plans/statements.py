"""DuckDB statements stating what some jobs return, kept beside the jobs.

Each ``sql/<name>.sql`` file reads the input tables by their names and computes
the job's result by a plain, independent route (window functions over one
machine's data). Tests run them next to the Spark jobs and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def duckdb_statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

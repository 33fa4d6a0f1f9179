"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/NAME.sql`` file is an independent statement of job NAME over views
named after the input tables; the test suite runs it in DuckDB and compares
the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

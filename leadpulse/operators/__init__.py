"""DataFrame operators. ``sql/`` holds reference SQL (DuckDB dialect) for the queries whose
result SQL can state; tests run it over the same tables and compare."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Reference SQL text for query ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))

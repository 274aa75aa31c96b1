"""SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes, over the input tables registered as
views under their own names, the rows the job of the same name in
:mod:`catalog_history.plans.catalog` returns. The files serve as an
independent statement of the job's result for tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()

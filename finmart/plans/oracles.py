"""DuckDB SQL stating what some jobs return, over the same tables registered as views.

Each ``sql/<job>.sql`` file beside this module computes the result of the job of that name
independently of Spark; the tests compare the two on the test tables.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_sql()

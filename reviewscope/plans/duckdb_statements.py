"""DuckDB statements stating what some analyses return, kept as ``sql/<analysis>.sql``.

They read the data folder's tables as views under their own names and serve as independent
checks of the Spark plans; nothing in the library executes them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def duckdb_statements() -> dict[str, str]:
    """Analysis name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

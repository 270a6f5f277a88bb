"""DuckDB statements that state what the exact queries return.

Each statement reads the raw tables as views under their own names and is
kept beside the jobs as an executable specification; the tests run both and
compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Statement text per query name, one ``<name>.sql`` file each."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` file reads the landed tables as views under their own
names and returns the rows the job of the same name must return. Only jobs
whose result plain SQL can state have one; the HTML extraction, the streams
and the sketches are tested by other means.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

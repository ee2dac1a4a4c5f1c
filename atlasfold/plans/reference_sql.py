"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is a DuckDB statement over views named like the
input tables.  Tests run it beside the Spark job and compare the results, as
an independent statement of what the job must return.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

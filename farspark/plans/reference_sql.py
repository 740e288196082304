"""Reference SQL for the jobs, written for DuckDB over the same tables registered as views.

Each ``.sql`` file beside this module states, in plain SQL without the distributed
plan, what the job of the same name returns.  The test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Reference SQL for the jobs, one ``<job>.sql`` file each.

Each file states in plain SQL what its job returns, over views named after the
input tables (``page_visits``, ``visit_log_lines``, ``people``,
``register_lines``, ``kin_questions``).  The test suite runs them in DuckDB and
compares the results with the Spark jobs.  Defaults: V = 1, U = 6, chains of at
most 100 links.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))

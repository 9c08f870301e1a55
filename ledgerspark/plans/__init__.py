"""Jobs over a folder of input tables, and the SQL statements that check them."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement stating their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL statement (DuckDB dialect, tables as views) stating a job's result.

    ``{{other}}`` inside a statement stands for the statement of job
    ``other``, so a statement can build on another job's result.
    """
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)

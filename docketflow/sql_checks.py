"""SQL statements that state what a query returns, for checking the Spark jobs.

Each `.sql` file sits in a `sql/` folder beside the module that computes the
query and is named after it. The statements run on DuckDB over the stored tables
registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "plans" / "sql")


def statements() -> dict[str, str]:
    """Query name to SQL text, for every query that has one."""
    out = {}
    for folder in _FOLDERS:
        for f in sorted(folder.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out

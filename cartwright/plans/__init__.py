"""Queries over a folder of shop tables, and the sync jobs built from them.

Each public function takes ``(spark, root, **params)``, reads the tables it
needs from ``root`` with their declared schemas and returns a DataFrame.
Where plain SQL can state a query's result, the SQL sits beside the code as
``<query>.sql`` (DuckDB dialect, tables as views under their names); the
tests compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """The SQL statement of every query that has one, keyed by query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out

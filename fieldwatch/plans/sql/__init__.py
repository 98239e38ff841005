"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``<query>.sql`` file reads the monitoring tables as views under their own
names and returns the query's rows and columns.  Tests run them with DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference SQL texts by query name."""
    out = {}
    for item in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out

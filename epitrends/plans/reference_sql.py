"""Reference SQL for queries whose result can be stated in plain SQL.

Each ``sql/<name>.sql`` file states, over tables registered under their own
names, exactly what the query of the same name returns.  Tests run it on an
independent SQL engine and compare the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference SQL texts by query name."""
    folder = resources.files("epitrends.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }

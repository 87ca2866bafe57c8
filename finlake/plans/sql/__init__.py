"""Reference SQL (DuckDB dialect) stating what some queries return, over the same tables.

Each file is named for the query it states; tests compare the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have a reference SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

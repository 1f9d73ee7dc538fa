"""Reference SQL (DuckDB dialect) stating what each market query returns.

Each ``NAME.sql`` file computes the result of the query of that name directly, over views
named after the tables; the tests compare the Spark jobs with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))

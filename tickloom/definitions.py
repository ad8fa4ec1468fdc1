"""Reference SQL definitions of the expected query results.

Each definition is in the ``sql`` folder of its query's package and runs on DuckDB against the
source tables. They favour clarity over scalability. Tests compare query output against them.
"""

from __future__ import annotations

from importlib.resources import files


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``readings``, to a SQL statement."""
    ctes = files("tickloom").joinpath("shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{statement}\n)"


def definition(package: str, name: str) -> str:
    """Load reference SQL with the shared CTEs, e.g. ``definition("plans", "wide_table")``."""
    sql_file = files("tickloom").joinpath(package, "sql", f"{name}.sql")
    return with_shared_ctes(sql_file.read_text(encoding="utf-8"))

"""Plain SQL statements of what some jobs compute, kept beside the jobs.

Each file in ``sql/`` is one SELECT over the source tables registered as views
under their own names.  They state the result of a job in a few lines, and the
test suite runs them on a second SQL engine to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored as ``sql/<name>.sql``."""
    return resources.files("strata.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all stored statements."""
    folder = resources.files("strata.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))

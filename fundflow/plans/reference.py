"""Reference SQL for the named jobs, written for DuckDB over the same stored tables.

Each ``sql/<job>.sql`` file states what its job returns in plain SQL, with the
tables registered as views under their own names. The test suite runs both
and compares the results; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    files = resources.files("fundflow.plans").joinpath("sql").iterdir()
    return sorted(f.name[: -len(".sql")] for f in files if f.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files("fundflow.plans").joinpath("sql", f"{name}.sql").read_text()

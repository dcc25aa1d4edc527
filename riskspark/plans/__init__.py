"""Jobs: each takes a session and the folder holding the tables, reads what
it needs, runs the operators and writes what the job must keep.  For every
job whose result is fixed by its definition, SQL stating that result (DuckDB
dialect, tables as views under their own names) sits beside the jobs as
``<job>.sql``; the tests compare the job with it."""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The SQL stating a job's result, or None when the result is not fixed."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None

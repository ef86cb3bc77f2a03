"""Registered jobs: each takes (spark, input folder) and returns a DataFrame.

`sql/` holds DuckDB reference SQL for the jobs whose result plain SQL can
state; the tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of job `name`."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

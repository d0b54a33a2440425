"""End-to-end jobs: each takes a session and a data folder and returns a DataFrame.

``reference_sql(name)`` returns the DuckDB statement, kept beside the jobs in
``sql/``, that states what the job of that name returns over the same tables;
the test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the expected result of job ``name`` (tables as views)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

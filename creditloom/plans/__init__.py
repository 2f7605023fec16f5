"""Jobs over a raw credit book: each takes a session and the folder holding the
book's Parquet tables and returns a DataFrame.

Some jobs also ship reference SQL (DuckDB dialect, over the raw tables
registered as views under their names) in a ``<name>.sql`` file beside their
module; it states what the job returns and is used to test it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))

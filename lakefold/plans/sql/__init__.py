"""Reference SQL statements that state what some jobs return.

Each ``.sql`` file here is one plain SQL statement over the raw tables
(registered as views under their table names), named for what it computes.
The tests run them in DuckDB and compare the rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()

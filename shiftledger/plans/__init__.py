"""Jobs: each reads named tables from a folder and returns a DataFrame.

Beside the jobs lie ``<name>.sql`` files: plain SQL over the same tables
(registered as views under their table names) stating what a job returns.
The tests run them on DuckDB and compare the rows with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The expected-result SQL stored beside the jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

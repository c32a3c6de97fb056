"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file is named after the query it specifies and reads the tables as
views under their own names.  The tests run it next to the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))

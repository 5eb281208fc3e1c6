"""Load the reference SQL kept beside a job's code (DuckDB dialect, for tests)."""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of `changeloom/<package>/<name>.sql`."""
    return resources.files(f"changeloom.{package}").joinpath(f"{name}.sql").read_text()

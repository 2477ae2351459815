"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

Each ``sql/<name>.sql`` file reads the input tables registered as views under
their own names and returns the rows of the job of the same name. The test
suite runs both and compares them; the SQL is a specification, not an
execution path (it cross-joins users and products, for example).
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("cartwise.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("cartwise.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}

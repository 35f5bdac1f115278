"""Plain-SQL statements of what some jobs return, for cross-checking.

Each ``sql/<name>.sql`` file states, in DuckDB SQL over the tables read as
views named after them, the rows the job of the same name returns. The
statements are deliberately naive (no bucketing, whole-group windows) so
they make an independent check of the distributed plans.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name.removesuffix(".sql") for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()

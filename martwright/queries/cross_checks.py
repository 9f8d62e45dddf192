"""DuckDB SQL reference implementations of the queries, written against views named after the source tables."""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def expand_shared_ctes(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the CTEs in ``sql/shared/name.sql``."""
    return re.sub(r"\$\{(\w+)\}", lambda match: sql(f"shared/{match[1]}"), statement)


def sql(name: str) -> str:
    return expand_shared_ctes(
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    )


def names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )

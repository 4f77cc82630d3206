"""Reference implementations of the queries in plain SQL for DuckDB.

The statements in ``sql/`` favour clarity over speed and share no code with the Spark jobs,
so either can be tested against the other. They read the raw tables by name and may reference
one another by file name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def load_sql(name: str) -> str:
    """Return the query in ``sql/<name>.sql`` with its dependencies prepended as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_read_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def has_plain_sql(name: str) -> bool:
    return name in _read_statements()


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_statements()[name])
    dependencies = [
        dep
        for table in filter(has_plain_sql, tables)
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _read_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__package__).joinpath("sql").iterdir()
    }

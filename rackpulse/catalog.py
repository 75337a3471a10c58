"""Registry of named queries and their reference SQL definitions.

A named query is a function that takes ``(spark, data_dir)``. Most have a ``<name>.sql`` file next
to their code: a plain DuckDB statement, written for clarity rather than speed, that the tests use
as a reference. A directive such as ``-- uses: readings, wide_cells as landed_cells`` includes other
SQL files as CTEs. An alias overrides that name in all subsequently included files.
"""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("rackpulse.plans", "rackpulse.streaming")
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_queries: dict[str, Query] = {}


def named_query(query: Query) -> Query:
    """Register a query in the catalog under its function name."""
    _queries[query.__name__] = query
    return query


def get_named_queries() -> dict[str, Query]:
    """Discover and return all named queries, sorted by name."""
    for package in map(importlib.import_module, _QUERY_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def load_sql_definitions() -> dict[str, str]:
    """Load a self-contained SQL statement for every named query that has a SQL file."""
    return {
        name: load_sql_definition(name)
        for name in get_named_queries()
        if name in _find_sql_files()
    }


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str, defined_ctes: frozenset[str] = frozenset()) -> str:
    """Load ``<name>.sql``, recursively inlining its dependencies as CTEs."""
    statement = _find_sql_files()[name].read_text(encoding="utf-8")
    ctes = []
    for directive in _USES_DIRECTIVE.findall(statement):
        for dependency in directive.split(", "):
            source, _, alias = dependency.partition(" as ")
            alias = alias or source
            if alias not in defined_ctes:
                ctes.append(
                    f"{alias} AS (\n{load_sql_definition(source, defined_ctes)})"
                )
                defined_ctes |= {alias}
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"
        if ctes
        else statement
    )

"""Discovery of queries and their reference SQL definitions."""

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

# Packages that contain a ``queries`` module. Most also have a ``sql`` directory.
AREAS = (
    "sources",
    "feeds",
    "universe",
    "plans",
    "streaming",
    "statements",
    "prices",
    "research",
    "quality",
    "models",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a SparkSession, a data directory and any options."""
    queries = {}
    for area in AREAS:
        module = importlib.import_module(f"tallyvane.{area}.queries")
        for name, member in vars(module).items():
            if inspect.isfunction(member) and member.__module__ == module.__name__:
                queries[name] = member
    return {name: query for name, query in queries.items() if not name.startswith("_")}


@cache
def sql_files() -> dict[str, str]:
    """Return the SQL text of every query and shared step, keyed by name."""
    sql_dirs = (resources.files(f"tallyvane.{area}").joinpath("sql") for area in AREAS)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def get_sql_definition(name: str) -> str:
    """Build the reference SQL for query ``name`` as one DuckDB statement over the input tables.

    The definitions favour readability over speed; tests compare query results against them.
    A file declares its dependencies in a ``-- uses: a, b`` line. To run a definition against
    tables that the file has redefined, it inlines the full definition with ``${name}``.
    """
    sql_by_name, ctes = sql_files(), {}

    def add_cte(cte_name: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql_by_name[cte_name], re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql = re.sub(
            r"\$\{(\w+)\}",
            lambda match: get_sql_definition(match[1]),
            sql_by_name[cte_name],
        )
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"

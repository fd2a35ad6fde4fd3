"""Discover runnable reports and the reference SQL that defines their expected results."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGE_DIR = Path(__file__).parent
RUN_PREFIX = "run_"
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming ``run_<name>(spark, data_dir)`` functions by report name."""
    registry = {}
    for package in map(import_module, ("tillroll.plans", "tillroll.streaming")):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if name.startswith(RUN_PREFIX):
                    registry[name.removeprefix(RUN_PREFIX)] = func
    return dict(sorted(registry.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's ``.sql`` files, keyed by file stem."""
    return {path.stem: path for path in sorted(PACKAGE_DIR.rglob("*.sql"))}


def load_sql_statement(name: str) -> str:
    """Load the SQL file ``name`` as a single DuckDB statement over the shop's tables."""
    return inline_sql_dependencies(sql_files()[name].read_text(encoding="utf-8"))


def inline_sql_dependencies(sql: str) -> str:
    """Recursively inline the SQL files listed in ``-- uses: a, b`` comments as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in ", ".join(USES_PATTERN.findall(query)).split(", "):
            if name and name not in ctes:
                cte_sql = sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(cte_sql)
                ctes[name] = cte_sql

    collect_dependencies(sql)
    definitions = [
        f"{name} AS (\n{cte_sql})" for name, cte_sql in {**ctes, "result": sql}.items()
    ]
    return "WITH " + ",\n".join(definitions) + "\nSELECT * FROM result"

"""Discovery of named queries: the package's public functions that take `(spark, data_dir)`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "jobs.rehearsals", "streaming", "models")


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by function name."""
    queries = {}
    for name in _PACKAGES:
        package = importlib.import_module(f"ledgermill.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            queries |= dict(inspect.getmembers(module, _is_query))
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL from its package, or None if it has none."""
    if not (package := inspect.getmodule(query).__package__):
        return None
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation == "DataFrame"

"""Built-in queries: all public functions that take `(spark, data_dir)` and return a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "plans", "audits", "reports", "models", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return the queries keyed by name, in package order. No query modifies its `data_dir`."""
    queries = {}
    for package in (import_module(f"lendlens.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), _is_query
            ):
                if function.__module__ == module.name and not name.startswith("_"):
                    queries[name] = function
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame

"""Registry of queries that can be run by name against a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "reports",
    "audits",
    "plans",
    "rotations",
    "streaming",
    "estimates",
    "models",
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a `queries` module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = (import_module(f"offblock.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }

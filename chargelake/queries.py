"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "deliveries",
    "quality",
    "changes",
    "reports",
    "geography",
    "models",
    "exports",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module, in definition order."""
    module = importlib.import_module(f"chargelake.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }

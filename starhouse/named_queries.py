"""Discover the named queries defined in each package."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "history",
    "incremental",
    "files",
    "quality",
    "reports",
    "identity",
    "baskets",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name.

    Each takes a SparkSession and an input folder.
    """
    modules = [import_module(f"starhouse.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

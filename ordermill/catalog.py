"""Discovers the built-in queries: functions that take a SparkSession and a dataset directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "sources.queries",
    "cleaning.queries",
    "cleaning.steps",
    "quality.queries",
    "analytics.queries",
    "analytics.basics",
    "plans.queries",
    "streaming.queries",
    "learning.queries",
)


def discover_queries() -> dict[str, Query]:
    modules = [importlib.import_module(f"ordermill.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

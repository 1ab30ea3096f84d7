"""Discover the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orbitmart.queries import (
    flybys,
    impacts,
    loading,
    quality,
    schedule,
    search,
    star,
    steps,
    streams,
    telemetry,
)

_QUERY_MODULES = (
    loading,
    quality,
    star,
    telemetry,
    flybys,
    impacts,
    schedule,
    search,
    streams,
    steps,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from larder.queries import (
    consumption,
    exports,
    incremental,
    inputs,
    models,
    ordering,
    sales,
    stock,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    return get_public_functions(
        exports, inputs, consumption, stock, ordering, sales, incremental, models
    )


def get_public_functions(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Predefined queries over a directory of the standard tables, each taking ``(spark, data_dir)``.

Queries that run a full job write its outputs to a new directory under ``spark.checkpoint.dir``.
Where a query can be expressed in SQL, an accompanying ``*_SQL`` constant holds the DuckDB
equivalent, which the tests use as a reference.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def building_block(function: Callable) -> Callable:
    """Mark a function as a shared helper, excluding it from the query catalogue."""
    function.is_building_block = True
    return function


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            parameters = list(inspect.signature(function).parameters)
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            is_candidate = is_public_definition and not hasattr(
                function, "is_building_block"
            )
            if is_candidate and parameters[:2] == ["spark", "data_dir"]:
                queries[name] = function
    return dict(sorted(queries.items()))

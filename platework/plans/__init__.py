"""Named queries over a folder of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that can be
expressed in SQL have an equivalent DuckDB query in an adjacent ``*_SQL`` constant, and the tests
compare the two. Queries that write output use scratch space; call the underlying job directly to
keep the output.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }

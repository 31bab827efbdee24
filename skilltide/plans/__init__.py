"""Named queries: each is a function of ``(spark, data_dir)`` that runs over a directory of input tables.

Queries are thin wrappers that pass inputs to the library. Those that write tables use a new lake under
``spark.checkpoint.dir``. If a query can be expressed in plain SQL, a ``.sql`` file with the same
name is in the same directory (see :mod:`skilltide.plans.statements`).
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in each subpackage's ``queries`` module, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    ]
    modules = [
        importlib.import_module(f"{__name__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

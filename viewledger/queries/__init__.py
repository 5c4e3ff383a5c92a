"""Predefined queries: functions of `(spark, data_dir)` over a store or exported tables.

Queries that write use a copy in a scratch store and never modify `data_dir`. Where a result can be
expressed in plain SQL, a `<QUERY>_SQL` constant next to the query holds the DuckDB equivalent, and
the tests compare the two.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public DataFrame-returning functions in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") == "DataFrame"
        and not name.startswith("_")
    }

"""Predefined queries. Each takes ``(spark, data_dir)`` and returns the result of one job or report on a site.

``data_dir`` is a store or a directory of ``<table>.parquet`` files, and is treated as read-only. Queries that publish
write to a new store in the cluster's shared directory and return what they read back from it.

Where a result can be expressed in plain SQL, the ``<NAME>_SQL`` constant next to the query is a reference
implementation in DuckDB's dialect, not optimized for scale. The tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

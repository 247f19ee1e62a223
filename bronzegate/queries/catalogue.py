"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from bronzegate.queries import (
    changes,
    crm,
    estimates,
    exports,
    fetching,
    learning,
    loading,
    quality,
    reconciliation,
    streams,
    syncing,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    fetching,
    crm,
    syncing,
    changes,
    tables,
    exports,
    reconciliation,
    quality,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return every function in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or None if there is none."""
    path = files(__package__) / "sql" / f"{name}.sql"
    return path.read_text("utf-8") if path.is_file() else None

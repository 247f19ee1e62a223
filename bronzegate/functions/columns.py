"""Column expression helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, lit, transform


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: object) -> str:
    """Render a value as an escaped SQL string literal, or ``NULL`` for ``None``."""
    if value is None:
        return "NULL"
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated for every element."""
    return transform(array(value), body)[0]

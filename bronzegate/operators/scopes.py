"""Scope filters that restrict a sync to a subset of a table."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from bronzegate.operators.joins import skew_safe_join

_PLACEHOLDER = r"\{([A-Za-z_]\w*)\}"
# Matches a bare or quoted placeholder, or any other quoted literal or identifier so that it can be skipped.
_TOKEN = re.compile(
    rf"""(['"]?){_PLACEHOLDER}\1|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""",
    re.DOTALL,
)


@dataclass(frozen=True)
class TemplateScope:
    """A parameterized SQL predicate, such as ``Period = {month} OR OwnerId = {owner}``, and its parameter values.

    Values are bound as parameters rather than interpolated, which prevents SQL injection. A list is bound as an
    array, as in ``array_contains({owners}, OwnerId)``. Raises ``ValueError`` if a placeholder has no value or is
    embedded in a longer string literal; use ``concat`` for the latter.
    """

    template: str
    parameters: Mapping[str, Any]

    def __post_init__(self) -> None:
        self._with_markers()

    def _with_markers(self) -> str:
        def to_parameter_marker(token: re.Match) -> str:
            if token[2] is None and re.search(_PLACEHOLDER, token[0]):
                raise ValueError(
                    f"the scope has a placeholder inside the text {token[0]}"
                )
            if token[2] is not None and token[2] not in self.parameters:
                raise ValueError(f"the scope needs a value for {token[2]!r}")
            return token[0] if token[2] is None else f"(:{token[2]})"

        return _TOKEN.sub(to_parameter_marker, self.template)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        condition = self._with_markers().replace("{", "{{").replace("}", "}}")
        query = f"SELECT *, ({condition}\n) AS _in_scope FROM {{rows}}"
        flagged_df = df.sparkSession.sql(query, args=dict(self.parameters), rows=df)
        in_scope_df, out_of_scope_df = split_by_scopes(flagged_df, [col("_in_scope")])
        return in_scope_df.drop("_in_scope"), out_of_scope_df.drop("_in_scope")


# A row predicate, a parameterized SQL predicate, or a DataFrame of the column values that are in scope.
Scope = Column | TemplateScope | DataFrame


def split_by_scopes(
    df: DataFrame, scopes: Sequence[Scope]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those matching every scope and the rest. A null predicate counts as out of scope."""
    out_of_scope_df = df.limit(0)
    for scope in scopes:
        if isinstance(scope, TemplateScope):
            df, excluded_df = scope.split(df)
        elif isinstance(scope, DataFrame):
            df, excluded_df = (
                skew_safe_join(df, scope, scope.columns, how)
                for how in ("semi", "anti")
            )
        else:
            df, excluded_df = df.filter(scope), df.filter(~coalesce(scope, lit(False)))
        out_of_scope_df = out_of_scope_df.unionByName(excluded_df)
    return df, out_of_scope_df

"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from bronzegate.functions.columns import quoted
from bronzegate.storage.scratch import materialize

ROWS_PER_TILE = 1_000


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not the case for an aggregate on the same key. The null-safe comparison forces a separate
    shuffle of the lookup, so a hot key in ``rows`` is spread over many tasks, or the lookup is
    broadcast if its runtime size is small enough.
    """
    aliases = {name: f"_lookup_{index}" for index, name in enumerate(key)}
    join_condition = reduce(
        and_,
        [col(quoted(name)).eqNullSafe(col(alias)) for name, alias in aliases.items()],
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_materialized_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``skew_safe_join`` with a lookup that is usually much smaller than the data it is derived from.

    The lookup is materialized first so that Spark knows its size at planning time. If it is small enough
    to broadcast, ``rows`` is not shuffled at all.
    """
    return skew_safe_join(rows, materialize(lookup_df, "lookup"), key, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    size: str,
    salt_source: Column,
) -> DataFrame:
    """Perform a salted inner join for keys that are skewed on both sides.

    On both sides, the ``size`` column must hold the key's left row count. Left rows are hashed on
    ``salt_source`` into tiles (salt buckets) of about ``ROWS_PER_TILE`` rows, and right rows are
    replicated to every tile of their key.
    """
    num_tiles = greatest(ceil(col(size) / ROWS_PER_TILE), lit(1))
    salted_df = left.withColumn("_tile", pmod(xxhash64(salt_source), num_tiles))
    replicated_df = right.withColumn(
        "_tile", explode(sequence(lit(0), num_tiles - 1))
    ).drop(size)
    # Force a sort-merge join: a broadcast join would not redistribute the left rows, defeating the salting.
    return salted_df.join(replicated_df.hint("merge"), [*key, "_tile"]).drop("_tile")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

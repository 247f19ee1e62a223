"""Helpers for comparing a source and a target DataFrame.

The two sides are tagged, unioned and aggregated rather than joined. The comparison takes a single shuffle,
key matching is null-safe, and duplicate keys are counted instead of causing join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from bronzegate.functions.columns import quoted

SOURCE_ONLY = "source_only"
TARGET_ONLY = "target_only"


def is_source_row() -> Column:
    return col("is_source")


def union_sides(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Union source and target with an ``is_source`` flag. Columns missing from one side are filled with nulls."""
    source_df = source_df.withColumn("is_source", lit(True))
    target_df = target_df.withColumn("is_source", lit(False))
    return source_df.unionByName(target_df, allowMissingColumns=True)


def side_counts() -> list[Column]:
    """Return the aggregate expressions for the ``source_rows`` and ``target_rows`` counts."""
    return [
        count_if(is_source_row()).alias("source_rows"),
        count_if(~is_source_row()).alias("target_rows"),
    ]


def pair_sides_by_key(
    sides_df: DataFrame, key: Sequence[str], row: Column
) -> DataFrame:
    """Return one row per key with each side's row count and a representative ``source`` and ``target`` row."""
    return sides_df.groupBy(*map(quoted, key)).agg(
        *side_counts(),
        F.max(when(is_source_row(), row)).alias("source"),
        F.max(when(~is_source_row(), row)).alias("target"),
    )


def orphan_side() -> Column:
    """For paired rows, return the only side that contains the key, or null if both do."""
    return when(col("target_rows") == 0, SOURCE_ONLY).when(
        col("source_rows") == 0, TARGET_ONLY
    )


def is_comparable() -> Column:
    return (col("source_rows") == 1) & (col("target_rows") == 1)


def is_duplicate() -> Column:
    return (col("source_rows") > 1) | (col("target_rows") > 1)

"""Infer column types per group from all values, in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_if, explode, when

from bronzegate.functions.fitting import is_bigint, is_decimal_text
from bronzegate.functions.raw_json import unquoted_scalar_text, raw_text
from bronzegate.storage.scratch import collect_bounded

# Field names are collected to the driver to become columns, so their number is capped.
MAX_FIELDS = 10_000

# Each type is a bit flag, so the set of types in a group can be aggregated as an integer bitmask.
_BIGINT, _DOUBLE, _BOOLEAN, _STRING = 1, 2, 4, 8


def _narrowest_type(type_flag: Column) -> Column:
    """Return an aggregate for the narrowest type that fits all values, given each value's type flag."""
    type_mask = bit_or(type_flag)
    return (
        when(type_mask.isNull(), "void")
        .when(type_mask == _BIGINT, "bigint")
        .when(type_mask.isin(_DOUBLE, _DOUBLE | _BIGINT), "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .otherwise("string")
    )


def infer_json_types(records: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the inferred type, record count and null count per group and ``field`` of the tagged ``record`` maps.

    Only unquoted numbers are treated as numeric, and missing values don't widen integers to doubles.
    """
    value, unquoted = col("value"), col("bare")
    fields = records.select(
        *group_columns, explode("record").alias("field", "value")
    ).withColumn("bare", unquoted_scalar_text(value))
    type_flag = (
        when(unquoted.isNull(), when(value.isNotNull(), _STRING))
        .when(unquoted.isin("true", "false"), _BOOLEAN)
        .when(is_bigint(unquoted), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return fields.groupBy(*group_columns, "field").agg(
        _narrowest_type(type_flag).alias("inferred_type"),
        F.count("*").alias("records"),
        count_if(value.isNull()).alias("nulls"),
    )


def infer_text_types(cells: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the inferred type and the non-null and null counts for each group of ``read_cells`` output."""
    value = col("value")
    type_flag = (
        when(is_decimal_text(value), when(is_bigint(value), _BIGINT).otherwise(_DOUBLE))
        .when(value.rlike(r"(?i)\A(?:true|false)\z"), _BOOLEAN)
        .when(value.isNotNull(), _STRING)
    )
    return cells.groupBy(*group_columns).agg(
        _narrowest_type(type_flag).alias("inferred_type"),
        F.count(value).alias("filled"),
        count_if(col("is_value") & value.isNull()).alias("nulls"),
    )


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make names unique by adding a numeric suffix to each case-insensitive duplicate of an earlier name."""
    seen, unique_names = set(), []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names


def read_with_inferred_schema(records: DataFrame, *columns: str) -> DataFrame:
    """Flatten tagged ``record`` maps into the given columns, then one column per field, typed and sorted by name.

    The records are scanned twice. A field whose name collides with another, ignoring case, gets a numeric suffix.
    """
    inferred_fields = sorted(
        collect_bounded(infer_json_types(records, []), MAX_FIELDS, "fields"),
        key=lambda row: row.field,
    )
    names = deduplicate_names([*columns, *(row.field for row in inferred_fields)])[
        len(columns) :
    ]
    typed_columns = []
    for row, name in zip(inferred_fields, names):
        text = raw_text(col("record")[row.field])
        typed_columns.append(
            text.cast(
                "string" if row.inferred_type == "void" else row.inferred_type
            ).alias(name)
        )
    return records.select(*columns, *typed_columns)

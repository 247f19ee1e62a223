"""Casting of raw records to typed rows, each with the validation errors that prevent it from being loaded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    lit,
    size,
    struct,
    transform,
    when,
)

from bronzegate.declarations import Declaration
from bronzegate.functions.columns import quoted
from bronzegate.functions.fitting import try_cast_json
from bronzegate.functions.nested_fitting import cast_field, is_nested, cast_error
from bronzegate.functions.raw_json import raw_text
from bronzegate.session import ALLOW_DUPLICATE_KEYS_CONF, ensure_settings

# Reasons for which a flat record can be rejected.
REJECTION_REASONS = ("misfit", "required_null", "outside_window")


def _raw_field(name: str) -> Column:
    return col(f"record.{quoted(name)}")


@cache
def _build_cast_expressions(
    declaration: Declaration,
) -> tuple[dict[str, Column], Column]:
    """Build the cast and error expressions for a table's flat columns. Cached because the expressions are large."""
    flat_fields = [
        field for field in declaration.fields if not is_nested(field.dataType)
    ]
    if not flat_fields:
        return {}, array()
    cast_exprs = {}
    error_conditions = []
    failures = []
    for field in flat_fields:
        raw_value = _raw_field(field.name)
        cast_exprs[field.name] = try_cast_json(raw_value, field.dataType)
        is_null_after_cast = col(quoted(field.name)).isNull()
        error_conditions.append(
            is_null_after_cast & raw_value.isNotNull()
            if field.nullable
            else is_null_after_cast
        )
        failures.append(
            when(
                error_conditions[-1],
                struct(lit(field.name).alias("name"), raw_value.alias("raw")),
            )
        )

    def build_error(failure: Column) -> Column:
        reason = when(failure["raw"].isNull(), "required_null").otherwise("misfit")
        return cast_error(failure["name"], reason, raw_text(failure["raw"]))

    errors = transform(array_compact(array(*failures)), build_error)
    return cast_exprs, when(
        array_contains(array(*error_conditions), True), errors
    ).otherwise(array())


def cast_records(records_df: DataFrame, declaration: Declaration) -> DataFrame:
    """Replace the tagged JSON values in ``record`` with typed columns and a ``problems`` array.

    A value that cannot be cast becomes null and is reported as ``misfit`` with its raw text; a null in a
    required column is reported as ``required_null``. Errors in nested columns, as detected by
    ``functions.nested_fitting``, are appended with their paths.
    """
    flat_casts, flat_errors = _build_cast_expressions(declaration)
    nested_casts = {
        field.name: cast_field(_raw_field(field.name), field)
        for field in declaration.fields
        if is_nested(field.dataType)
    }
    if not nested_casts:
        return (
            records_df.withColumns(flat_casts)
            .withColumn("problems", flat_errors)
            .drop("record")
        )
    ensure_settings(records_df.sparkSession, ALLOW_DUPLICATE_KEYS_CONF)
    unpack_exprs = {name: col(quoted(name))["value"] for name in nested_casts}
    unpack_exprs["problems"] = concat(
        flat_errors, *[col(quoted(name))["problems"] for name in nested_casts]
    )
    cast_exprs = {
        name: (flat_casts | nested_casts)[name] for name in declaration.columns
    }
    return records_df.withColumns(cast_exprs).withColumns(unpack_exprs).drop("record")


def flag_outside_window(
    typed_df: DataFrame, day_column: str, in_window: Column
) -> DataFrame:
    """Append an ``outside_window`` error to records whose day string is non-null but not in the load window."""
    day = col(day_column)
    window_error = cast_error(lit(day_column), lit("outside_window"), day)
    is_outside_window = day.isNotNull() & ~in_window
    return typed_df.withColumn(
        "problems",
        when(is_outside_window, array_append("problems", window_error)).otherwise(
            col("problems")
        ),
    )


def explode_problems(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per entry in ``problems``, with the given columns followed by the entry's fields."""
    # Spark adds a non-empty filter before a plain explode, which would evaluate every array twice.
    exploded_df = df.select(*columns, explode_outer("problems").alias("_problem"))
    return (
        exploded_df.filter(col("_problem").isNotNull())
        .select("*", "_problem.*")
        .drop("_problem")
    )


def is_loadable() -> Column:
    """Return a predicate matching typed records that have no validation errors."""
    return size("problems") == 0


def problem_rates(typed_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the records with each rejection reason per group, and compute the fraction quarantined."""
    reasons_df = typed_df.select(*group_cols, col("problems.reason").alias("reasons"))
    counts_df = reasons_df.groupBy(*group_cols).agg(
        count("*").alias("records"),
        count_if(size("reasons") > 0).alias("quarantined"),
        *[
            count_if(array_contains("reasons", reason)).alias(reason)
            for reason in REJECTION_REASONS
        ],
    )
    return counts_df.withColumn(
        "quarantined_share", col("quarantined") / col("records")
    )

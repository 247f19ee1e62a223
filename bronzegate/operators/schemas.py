"""Schema alignment: conform a DataFrame's column names, order and types to a declared schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DataType, StructField, StructType

from bronzegate.errors import SchemaMismatchError
from bronzegate.functions.columns import quoted
from bronzegate.functions.nested import (
    conform_to_type,
    field_paths,
    is_same_type,
    merge_types,
)

_ESCAPE_PREFIX = "_business_"


def check_columns(subject: str, source: Iterable[str], target: Iterable[str]) -> None:
    """Raise ``SchemaMismatchError`` unless source and target have the same column names, in any order."""
    source, target = set(source), set(target)
    if source != target:
        raise SchemaMismatchError(subject, source - target, target - source)


def align_schema(
    df: DataFrame, schema: StructType, on_error: Literal["fail", "null"] = "fail"
) -> DataFrame:
    """Cast and reorder columns to match a schema with the same names. Struct fields are also matched by name.

    ``on_error`` controls whether an invalid cast fails the job or yields null, regardless of the session's ANSI mode.
    """
    check_columns("rows", field_paths(df.schema), field_paths(schema))

    def cast_value(value: Column, data_type: DataType, path: str) -> Column:
        if on_error == "null":
            return value.try_cast(data_type)
        error_message = concat(
            lit(f"{path} is {data_type.simpleString()}, not "), value.cast("string")
        )
        return when(
            value.isNotNull(),
            coalesce(value.try_cast(data_type), raise_error(error_message)),
        )

    def align_field(field: StructField) -> Column:
        value = col(quoted(field.name))
        source_type = df.schema[field.name].dataType
        if is_same_type(source_type, field.dataType):
            return value
        return conform_to_type(
            value, source_type, field.dataType, field.name, cast_value
        ).alias(field.name)

    return df.select(*map(align_field, schema))


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any schema fields missing from the DataFrame as nulls, including nested fields."""
    source_types = {field.name: field.dataType for field in df.schema}
    column_updates = {}
    for field in schema:
        if field.name not in source_types:
            column_updates[field.name] = lit(None).cast(field.dataType)
        elif any(field_paths(field.dataType)) and not is_same_type(
            source_types[field.name], field.dataType
        ):
            merged_type = merge_types(
                source_types[field.name], field.dataType, field.name
            )
            column_updates[field.name] = conform_to_type(
                col(quoted(field.name)), source_types[field.name], merged_type
            )
    return df.withColumns(column_updates) if column_updates else df


def project_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the fields in the schema, pruning nested fields as well."""

    def project_field(field: StructField) -> Column | str:
        name = quoted(field.name)
        source_type = df.schema[field.name].dataType
        if is_same_type(source_type, field.dataType):
            return name
        return conform_to_type(col(name), source_type, field.dataType).alias(field.name)

    return df.select(*map(project_field, schema))


def escape_column_name(name: str, reserved_names: Collection[str]) -> str:
    """Prefix a business column name if it collides with one of the internal columns in ``reserved_names``."""
    return _ESCAPE_PREFIX + name if name.lower() in reserved_names else name


def own_name(name: str) -> str:
    return name.removeprefix(_ESCAPE_PREFIX)


def restore_column_names(df: DataFrame) -> DataFrame:
    """Restore the original names of escaped columns. Any column that would collide gets a leading underscore."""
    restored_names = {
        own_name(name).lower() for name in df.columns if name != own_name(name)
    }
    return (
        df.toDF(
            *[
                f"_{name}" if name in restored_names else own_name(name)
                for name in df.columns
            ]
        )
        if restored_names
        else df
    )


def nullable(schema: StructType) -> StructType:
    """Return the schema with all top-level columns nullable, for tables that accept unvalidated rows."""
    return StructType([StructField(field.name, field.dataType) for field in schema])

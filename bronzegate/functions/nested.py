"""Helpers that resolve nested fields by name at every depth. Spark itself casts and inserts structs by position."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from bronzegate.errors import IncompatibleSchemaChangeError


def _join_path(path: str, name: str) -> str:
    return f"{path}.{name}" if path else name


def is_same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types are equal, ignoring nullability."""
    return left.simpleString() == right.simpleString()


def field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Recursively yield the dotted path of every field. Arrays and maps don't add a path segment."""
    match data_type:
        case StructType():
            for field in data_type:
                yield _join_path(path, field.name)
                yield from field_paths(field.dataType, _join_path(path, field.name))
        case ArrayType():
            yield from field_paths(data_type.elementType, path)
        case MapType():
            yield from field_paths(data_type.keyType, path)
            yield from field_paths(data_type.valueType, path)


def merge_types(existing: DataType, target: DataType, path: str = "") -> DataType:
    """Merge the fields of two types. Any other difference raises ``IncompatibleSchemaChangeError``.

    A struct uses the target's field order if the target includes all existing fields. Otherwise new fields go last.
    """
    match existing, target:
        case StructType(), StructType():
            field_types = {field.name: field.dataType for field in existing}
            for field in target:
                existing_type = field_types.get(field.name, field.dataType)
                field_types[field.name] = merge_types(
                    existing_type, field.dataType, _join_path(path, field.name)
                )
            field_order = (
                target.names if len(target) == len(field_types) else field_types
            )
            return StructType(
                [StructField(name, field_types[name]) for name in field_order]
            )
        case ArrayType(), ArrayType():
            return ArrayType(
                merge_types(existing.elementType, target.elementType, path)
            )
        case MapType(), MapType() if is_same_type(existing.keyType, target.keyType):
            return MapType(
                existing.keyType,
                merge_types(existing.valueType, target.valueType, path),
            )
    if not is_same_type(existing, target):
        raise IncompatibleSchemaChangeError(
            f"{path} is {existing.simpleString()}, not {target.simpleString()}"
        )
    return existing


def conform_to_type(
    value: Column,
    source: DataType,
    target: DataType,
    path: str = "",
    cast: Callable[
        [Column, DataType, str], Column
    ] = lambda value, data_type, path: value.cast(data_type),
) -> Column:
    """Convert a value to the target type, matching struct fields by name and filling missing ones with null.

    Nulls are preserved at every depth. ``cast`` converts a leaf value, given its target type and path.
    """
    if is_same_type(source, target):
        return value
    match source, target:
        case StructType(), StructType():

            def conform_field(field: StructField) -> Column:
                if field.name not in source.names:
                    return lit(None).cast(field.dataType)
                field_path = _join_path(path, field.name)
                return conform_to_type(
                    value[field.name],
                    source[field.name].dataType,
                    field.dataType,
                    field_path,
                    cast,
                )

            return when(
                value.isNotNull(),
                struct(*[conform_field(field).alias(field.name) for field in target]),
            )
        case ArrayType(), ArrayType():
            return transform(
                value,
                lambda x: conform_to_type(
                    x, source.elementType, target.elementType, path, cast
                ),
            )
        case MapType(), MapType():
            rekeyed = transform_keys(
                value,
                lambda k, _: conform_to_type(
                    k, source.keyType, target.keyType, path, cast
                ),
            )
            return transform_values(
                rekeyed,
                lambda _, v: conform_to_type(
                    v, source.valueType, target.valueType, path, cast
                ),
            )
    return cast(value, target, path)

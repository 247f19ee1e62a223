"""Strict casts from nested JSON to a declared type, matching fields by name and reporting the path of each error.

Each value is parsed once into a variant, then cast recursively. The result is a struct of the typed ``value`` and
an array of cast errors, ``problems``. An invalid nested value becomes null, and its siblings are still cast:

* ``misfit``: a value that its type can't represent exactly, such as a string where an array is expected.
* ``required_null``: a non-nullable field, array element or map value that is null or missing.
* ``undeclared``: an object key with no matching struct field, which would otherwise be silently dropped.

If the session has ``ALLOW_DUPLICATE_KEYS_CONF`` set, the last value of a duplicate object key is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    flatten,
    is_variant_null,
    lit,
    map_keys,
    map_values,
    size,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from bronzegate.functions.columns import let
from bronzegate.functions.fitting import try_cast_json
from bronzegate.functions.raw_json import raw_text

_CAST_ERRORS_TYPE = (
    "array<struct<column_name: string, reason: string, raw_value: string>>"
)


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (StructType, ArrayType, MapType))


def cast_error(column_name: Column, reason: Column, raw_value: Column) -> Column:
    return struct(
        column_name.alias("column_name"),
        reason.alias("reason"),
        raw_value.alias("raw_value"),
    )


def _variant_cast_error(variant: Column, path: Column, reason: Column) -> Column:
    """Build a cast error for a variant. Objects in the raw value are rendered with sorted keys."""
    return cast_error(path, reason, raw_text(variant.cast("string")))


def _cast_result(value: Column, *error_arrays: Column) -> Column:
    non_null_arrays = [
        coalesce(errors, array().cast(_CAST_ERRORS_TYPE))
        for errors in error_arrays or [lit(None)]
    ]
    return struct(value.alias("value"), concat(*non_null_arrays).alias("problems"))


def _member_path(path: Column, name: Column) -> Column:
    return concat(path, lit("."), name)


def _cast_struct(members: Column, struct_type: StructType, path: Column) -> Column:
    def cast_member(field: StructField) -> Column:
        field_path = _member_path(path, lit(field.name))
        return cast_variant(
            members[field.name], field.dataType, field_path, field.nullable
        ).alias(field.name)

    def build_undeclared_error(name: Column) -> Column:
        return _variant_cast_error(
            members[name], _member_path(path, name), lit("undeclared")
        )

    def combine_results(results: Column) -> Column:
        value = struct(
            *[results[name]["value"].alias(name) for name in struct_type.names]
        )
        undeclared_errors = transform(
            array_except(map_keys(members), lit(struct_type.names)),
            build_undeclared_error,
        )
        return _cast_result(
            value,
            *[results[name]["problems"] for name in struct_type.names],
            undeclared_errors,
        )

    return when(
        members.isNotNull(),
        let(struct(*map(cast_member, struct_type)), combine_results),
    )


def _cast_array(elements: Column, array_type: ArrayType, path: Column) -> Column:
    def cast_element(element: Column, index: Column) -> Column:
        element_path = concat(path, lit("["), index.cast("string"), lit("]"))
        return cast_variant(
            element, array_type.elementType, element_path, array_type.containsNull
        )

    return let(
        transform(elements, cast_element),
        lambda results: _cast_result(results["value"], flatten(results["problems"])),
    )


def _cast_map(members: Column, map_type: MapType, path: Column) -> Column:
    def cast_member(key: Column, member: Column) -> Column:
        return cast_variant(
            member,
            map_type.valueType,
            _member_path(path, key),
            map_type.valueContainsNull,
        )

    def combine_results(results: Column) -> Column:
        value = transform_values(results, lambda _, result: result["value"])
        return _cast_result(value, flatten(map_values(results)["problems"]))

    return let(transform_values(members, cast_member), combine_results)


def cast_variant(
    variant: Column, data_type: DataType, path: Column, nullable: bool = True
) -> Column:
    """Cast a variant of tagged values to a struct of ``value`` and ``problems``. Error paths start with ``path``."""
    members = try_variant_get(variant, "$", "map<string, variant>")
    match data_type:
        case StructType():
            inner_result = let(
                members, lambda member_map: _cast_struct(member_map, data_type, path)
            )
        case ArrayType():
            inner_result = _cast_array(
                try_variant_get(variant, "$", "array<variant>"), data_type, path
            )
        case MapType(keyType=StringType()):
            inner_result = _cast_map(members, data_type, path)
        case _:
            inner_result = _cast_result(
                try_cast_json(variant.cast("string"), data_type)
            )
    is_missing = variant.isNull() | is_variant_null(variant)
    error = _variant_cast_error(
        variant, path, when(is_missing, "required_null").otherwise("misfit")
    )

    def validate_result(result: Column) -> Column:
        is_invalid = result["value"].isNull() & ~(is_missing & nullable)
        return _cast_result(
            result["value"],
            when(is_invalid, array(error)).otherwise(result["problems"]),
        )

    return let(inner_result, validate_result)


def cast_field(tagged: Column, field: StructField) -> Column:
    """Apply ``cast_variant`` to a field's tagged value, producing error paths such as ``lines[2].qty``."""
    # Parse only objects and arrays: a tagged scalar must stay a string, even if it would parse as another JSON type.
    parsed = when(tagged.substr(1, 1).isin("{", "["), try_parse_json(tagged))
    variant = coalesce(parsed, tagged.cast("variant"))
    return let(
        variant,
        lambda root: cast_variant(
            root, field.dataType, lit(field.name), field.nullable
        ),
    )


def try_cast_field(tagged: Column, field: StructField) -> Column:
    """Cast a tagged value to the field's scalar or nested type, returning null on a cast error at any depth."""
    if not is_nested(field.dataType):
        return try_cast_json(tagged, field.dataType)
    return let(
        cast_field(tagged, field),
        lambda result: when(size(result["problems"]) == 0, result["value"]),
    )

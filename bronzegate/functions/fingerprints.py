"""Row hashes for comparing rows without shuffling their full contents."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    map_values,
    sha2,
    sort_array,
    to_json,
    transform,
    transform_values,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from bronzegate.functions.columns import quoted

# Columns in which a bucketed table stores the output of ``digest_columns`` for each row.
DIGEST_COLUMNS = ["_digest0", "_digest1"]


def concat_values(values: Sequence[Column]) -> Column:
    """Concatenate the values as strings with no separator, skipping nulls."""
    return concat_ws("", *[value.cast("string") for value in values])


def concat_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hash of the columns concatenated in the given order.

    This is the hash that downstream tables already store. It can't distinguish ``('ab', 'c')`` from
    ``('a', 'bc')``, or null from an empty string, so this package never uses it for change detection.
    """
    return sha2(concat_values([col(quoted(name)) for name in columns]), 256)


def _sort_by_name(fields: Iterable[StructField]) -> list[StructField]:
    return sorted(fields, key=lambda field: field.name)


def _encode_nullable(value: Column, data_type: DataType) -> Column:
    return coalesce(canonical_text(value, data_type), lit("N"))


def _encode_named_field(value: Column, field: StructField) -> Column:
    return concat(
        lit(f"{len(field.name)}:{field.name}"), canonical_text(value, field.dataType)
    )


def canonical_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a canonical string that is unique within its type. Return null for null input.

    Scalars are encoded as ``length:text``, with timestamps at microsecond precision. Arrays list their elements, with
    ``N`` for null. Maps list their entries in sorted order. Structs list their non-null fields sorted by name, so
    neither reordering fields nor adding a null one changes the encoding.
    """
    match data_type:
        case StructType():
            encoded_fields = [
                _encode_named_field(value[field.name], field)
                for field in _sort_by_name(data_type)
            ]
            return when(
                value.isNotNull(), concat_ws("", lit("{"), *encoded_fields, lit("}"))
            )
        case ArrayType():
            elements = transform(
                value, lambda element: _encode_nullable(element, data_type.elementType)
            )
            return concat(lit("["), array_join(elements, ""), lit("]"))
        case MapType():

            def encode_entry(key: Column, map_value: Column) -> Column:
                return concat(
                    canonical_text(key, data_type.keyType),
                    _encode_nullable(map_value, data_type.valueType),
                )

            entries = sort_array(map_values(transform_values(value, encode_entry)))
            return concat(lit("<"), array_join(entries, ""), lit(">"))
        case TimestampType():
            # Casting a timestamp directly to a string would depend on the session time zone.
            value = unix_micros(value)
        case BinaryType():
            value = F.hex(value)
        case VariantType():
            value = to_json(value)
    text = value.cast("string")
    return concat(length(text).cast("string"), lit(":"), text)


def safe_hash(fields: Iterable[StructField]) -> Column:
    """Return the SHA-256 of an unambiguous encoding: each column's ``canonical_text`` in name order, ``N`` for null."""
    encoded_values = [
        _encode_nullable(col(quoted(field.name)), field.dataType)
        for field in _sort_by_name(fields)
    ]
    return sha2(concat(*encoded_values), 256)


def key_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash for sampling and sketching. Unlike plain ``xxhash64``, it is sensitive to null positions."""
    values = [col(quoted(name)) for name in columns]
    return xxhash64(*values, *[value.isNull() for value in values])


def digest_columns(fields: Iterable[StructField]) -> list[Column]:
    """Return a 128-bit digest of the fields as two 64-bit columns, which can be aggregated without sorting.

    Each value is hashed after its column name and nulls are skipped, so stored digests remain valid when a column
    is added to the table.
    """
    scalar_args_sql, nested_values = "", []
    for field in _sort_by_name(fields):
        name = quoted(field.name)
        if isinstance(field.dataType, (StructType, ArrayType, MapType, VariantType)):
            nested_values.append(_encode_named_field(col(name), field))
        else:
            scalar_args_sql += (
                f", if({name} IS NULL, NULL, {crc32(field.name.encode())}L), {name}"
            )
    return [
        xxhash64(expr(f"xxhash64({seed}{scalar_args_sql})"), *nested_values)
        for seed in (1, 2)
    ]

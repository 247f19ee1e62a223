"""Strict casts from strings to a declared type.

A plain cast would truncate ``1.5`` to an int, or parse ``2025`` as a date. These casts return null unless the
type represents the value exactly, so the caller can quarantine the record instead of storing a coerced value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampType,
)

from bronzegate.functions.raw_json import unquoted_scalar_text, scalar_text
from bronzegate.functions.text import ISO_DATE_PATTERN

_ISO_TIMESTAMP_PATTERN = (
    ISO_DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
)
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def _pattern_for_type(data_type: DataType) -> str:
    """Return a regex matching valid strings for the type. Its first group captures the part to cast."""
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return rf"(-?[0-9]++(?:\.[0-9]{{1,{data_type.scale}}})?)0*"
    if isinstance(data_type, (IntegralType, DecimalType)):
        return r"(-?[0-9]+)(?:\.0+)?"
    if isinstance(data_type, (FloatType, DoubleType)):
        return rf"({_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?)"
    if isinstance(data_type, BooleanType):
        return "(true|false)"
    if isinstance(data_type, DateType):
        return f"({ISO_DATE_PATTERN})"
    if isinstance(data_type, TimestampType):
        return f"({_ISO_TIMESTAMP_PATTERN})"
    raise TypeError(f"no strict conversion to {data_type.simpleString()}")


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Strictly cast a string to the given type, returning null on failure."""
    if isinstance(data_type, StringType):
        return text
    castable = regexp_extract(text, rf"\A{_pattern_for_type(data_type)}\z", 1)
    if isinstance(data_type, TimestampType):
        # Spark parses a UTC offset only if the timestamp includes seconds.
        castable = regexp_replace(castable, "(T[0-9]{2}:[0-9]{2})(?!:)", "$1:00")
    return castable.try_cast(data_type.simpleString())


def try_cast_json(tagged: Column, data_type: DataType) -> Column:
    """Apply ``try_cast_text`` to a tagged JSON value. Numbers may be quoted; booleans may not."""
    text = (
        unquoted_scalar_text(tagged)
        if isinstance(data_type, BooleanType)
        else scalar_text(tagged)
    )
    return try_cast_text(text, data_type)


def is_decimal_text(text: Column) -> Column:
    """Return whether the string is a plain decimal number with no exponent, plus sign or thousands separators."""
    return text.rlike(rf"\A{_DECIMAL_PATTERN}\z")


def is_bigint(text: Column) -> Column:
    """Return whether the string is a 64-bit integer with no decimal point."""
    return text.rlike(r"\A-?[0-9]+\z") & text.try_cast("bigint").isNotNull()


def normalize_decimal_text(text: Column) -> Column:
    """Normalize decimal strings of any length so that ``012.50`` equals ``12.5``. Other strings are unchanged."""
    unpadded = regexp_replace(text, r"\A(-?)0+(?=[0-9])", "$1")
    normalized = regexp_replace(unpadded, r"\.0+\z|(\.[0-9]*[1-9])0+\z", "$1")
    return when(
        is_decimal_text(text), regexp_replace(normalized, r"\A-0\z", "0")
    ).otherwise(text)

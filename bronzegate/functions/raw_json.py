"""Lossless JSON parsing.

``from_json`` converts numbers to doubles before storing them in a string field, and the result doesn't
distinguish ``7`` from ``"7"``. Both matter here: amounts have twenty digits, and quarantined values must
be reported as received. ``tag_scalars`` therefore rewrites the JSON first, so that ``from_json`` returns:

===========================================  ==========================
JSON value                                   tagged value
===========================================  ==========================
``12.50``, ``true``                          ``|12.50|``, ``|true|``
object or array                              its tagged JSON text
string that could be mistaken for the above  its content after ``||``
any other string                             its content
``null``                                     null
===========================================  ==========================

The ``*_text`` functions in this module decode these tagged values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    regexp_replace,
    replace,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Spark accepts single quotes and NaN by default, but the JSON standard doesn't.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SCALAR_PATTERN = (
    r"true|false|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
)
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'


def _skip_to_scalar_pattern(leading_chars: str) -> str:
    """Return a regex that skips to the next number, boolean, or string value starting with one of ``leading_chars``."""
    return rf'\G((?:[^"\-0-9tf]++|"(?![{leading_chars}]){_STRING_CONTENT_PATTERN}"|"{_STRING_CONTENT_PATTERN}"(?=\s*+:))*+)'


def is_json(text: Column | str) -> Column:
    """Return whether the string is a single JSON value with no trailing content.

    Spark's parsers stop after the first value, so the string is checked in two wrappers. Inside an object, it must
    parse completely for the next key to be reached. Inside an array, it must be exactly one element.
    """
    wrapper = from_json(
        concat(lit('{"value":'), text, lit(',"parsed":true}')),
        "parsed boolean",
        STRICT_JSON_OPTIONS,
    )
    element_count = json_array_length(concat(lit("["), text, lit("]")))
    return wrapper["parsed"].isNotNull() & element_count.eqNullSafe(1)


def parse_json_strict(text: Column | str) -> Column:
    """Parse a string to a variant, or null unless it is a single JSON value of at most 128 MB with no trailing content.

    Parsing and validation share one pass. The string is wrapped in an array, followed by its own hash as a sentinel.
    It can't contain its own hash, so the sentinel is the second element only if the string was one complete value.
    Duplicate object keys are allowed if the session has ``ALLOW_DUPLICATE_KEYS_CONF`` set.
    """

    def parse_with_sentinel(json_text: Column) -> Column:
        sentinel = xxhash64(json_text)
        parsed = array(
            try_parse_json(
                concat(lit("["), json_text, lit(","), sentinel.cast("string"), lit("]"))
            )
        )
        validated = F.filter(
            parsed, lambda pair: try_variant_get(pair, "$[1]", "bigint") == sentinel
        )
        return try_variant_get(get(validated, 0), "$[0]", "variant")

    return transform(array(text), parse_with_sentinel)[0]


def tag_scalars(json_text: Column | str) -> Column:
    """Replace numbers, booleans and ambiguous strings with tagged strings, without changing whether the JSON is valid."""
    # A leading escape sequence could encode any character, so such strings are also treated as ambiguous.
    pattern = (
        _skip_to_scalar_pattern(r"|{\[\\")
        + rf'(?:"({_STRING_CONTENT_PATTERN})"|({_SCALAR_PATTERN})(?=\s*+(?:[,\]}}]|\z)))'
    )
    return regexp_replace(json_text, pattern, '$1"|$3|$2"')


def unquoted_scalar_text(tagged: Column) -> Column:
    """Return the original text of a number or boolean, or null for any other value."""
    return when(
        tagged.startswith("|") & ~tagged.startswith("||"), replace(tagged, lit("|"))
    )


def scalar_text(tagged: Column) -> Column:
    """Return a string's content or the original text of a number or boolean. Return null for objects and arrays."""
    return (
        when(~tagged.substr(1, 1).isin("|", "{", "["), tagged)
        .when(tagged.startswith("||"), substr(tagged, lit(3)))
        .when(tagged.startswith("|"), replace(tagged, lit("|")))
    )


def raw_text(tagged: Column) -> Column:
    """Like ``scalar_text``, but return objects and arrays as untagged JSON strings."""
    pattern = (
        _skip_to_scalar_pattern("|")
        + rf'(?:(")\|\|({_STRING_CONTENT_PATTERN}")|"\|([^"]*)\|")'
    )
    return coalesce(scalar_text(tagged), regexp_replace(tagged, pattern, "$1$2$3$4"))

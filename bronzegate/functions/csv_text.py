"""CSV line parsing for files whose columns are known only from their header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)'


def _unquote(field: Column) -> Column:
    """Unquote a CSV field, keeping any characters after the closing quote as literal text."""
    content, suffix = (
        regexp_extract(field, f'(?s){_QUOTED_FIELD_PATTERN}"(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def ends_in_quotes(line: Column, separator: str) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    sep_pattern = rf"\x{{{ord(separator):x}}}"
    return line.rlike(
        rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^{sep_pattern}]*+{sep_pattern})*+{_QUOTED_FIELD_PATTERN}\z'
    )


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line on a single-character separator and unquote the fields. Return null if a quote is unclosed.

    A quote opens a quoted field only at the start of the field. Quotes inside it are escaped by doubling.
    """
    # Java's split skips regex compilation for a single-character pattern, escaped or not.
    sep_pattern = when(
        separator.isin(*".$|()[]{}^?*+\\"), concat(lit("\\"), separator)
    ).otherwise(separator)
    field_pattern = concat(
        lit('((?:"(?:[^"]++|"")*+"|(?!"))[^'), sep_pattern, lit("]*+)"), sep_pattern
    )
    terminated_line = concat(line, separator)
    all_quotes_closed = rlike(
        terminated_line, concat(lit(r"\A(?:"), field_pattern, lit(r")++\z"))
    )
    parsed_fields = transform(
        regexp_extract_all(terminated_line, field_pattern), _unquote
    )
    return when(~line.contains('"'), split(line, sep_pattern)).when(
        all_quotes_closed, parsed_fields
    )

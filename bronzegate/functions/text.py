"""String helpers for source data: whitespace, null placeholders, and dates stored as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    right,
    substring,
    timestamp_add,
    unix_micros,
    when,
)

# All characters with the Unicode White_Space property. Spark's trim removes only the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder that source systems use for missing values. It is stored unchanged.
BLANK_PLACEHOLDER = "-"

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    text = col(text) if isinstance(text, str) else text
    whitespace = lit(WHITESPACE)
    one = lit(1)
    # Most values aren't padded, and checking the first and last characters costs half as much as trimming.
    is_padded = whitespace.contains(left(text, one)) | whitespace.contains(
        right(text, one)
    )
    return when(is_padded, btrim(text, whitespace)).otherwise(text)


def is_blank(text: Column | str) -> Column:
    """Return whether the string is null, or is empty or ``BLANK_PLACEHOLDER`` after trimming."""
    return coalesce(strip(text).isin("", BLANK_PLACEHOLDER), lit(True))


def null_if_blank(column_name: str) -> Column:
    """Replace blank values with null, leaving other values unchanged."""
    return when(~is_blank(column_name), col(column_name))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the string and remove everything except letters and decimal digits."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def parse_day(day: Column | str) -> Column:
    """Parse the first ten characters as an ISO date, returning null if they aren't a valid date."""
    return regexp_extract(day, f"^{ISO_DATE_PATTERN}", 0).try_cast("date")


def to_utc(timestamp: Column | str) -> Column:
    """Convert a timestamp to UTC wall-clock time (``TIMESTAMP_NTZ``), regardless of the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return substring(to_utc(timestamp).cast("string"), 1, 19)

"""Look up stored rows by key without a full table scan.

The keys become a predicate that is pushed down to the Parquet reader, which skips every row group that statistics,
dictionaries or Bloom filters rule out. A table declared with ``searched_by`` has such Bloom filters, so the lookup
is selective even when keys are spread evenly across all partitions.

With too many keys for an IN list, their min/max range is pushed down instead, and a Bloom filter drops nearly all other
rows during the scan. Either way, the amount of table data shuffled scales with the number of keys, not the table size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DateType, IntegralType, StringType, StructField

from bronzegate.functions.columns import quoted, sql_literal
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.sieves import bloom_filter_rows
from bronzegate.storage.tables import Table

# Maximum number of keys to collect to the driver and push down as IN lists.
MAX_PROBED_KEYS = 10_000

_LOSSLESS_STRING_TYPES = (StringType, IntegralType, DateType)


def _build_typed_literal(field: StructField, value: object) -> str:
    return f"CAST({sql_literal(value)} AS {field.dataType.simpleString()})"


def _build_predicate(field: StructField, condition: str, include_nulls: bool) -> str:
    name = quoted(field.name)
    return (
        f"({name} {condition} OR {name} IS NULL)"
        if include_nulls
        else f"({name} {condition})"
    )


def _build_in_predicates(
    fields: Sequence[StructField], keys: Sequence[Row]
) -> Iterator[str]:
    for field, values in zip(fields, map(set, zip(*keys))):
        in_list = ", ".join(
            _build_typed_literal(field, value)
            for value in sorted(values - {None}) or [None]
        )
        yield _build_predicate(field, f"IN ({in_list})", None in values)


def _build_range_predicates(
    fields: Sequence[StructField], keys: DataFrame
) -> Iterator[str]:
    names = [quoted(field.name) for field in fields]
    ranges = keys.selectExpr(
        *[f"struct(min({name}), max({name}), any({name} IS NULL))" for name in names]
    ).first()
    for field, (min_value, max_value, has_null) in zip(fields, ranges):
        yield _build_predicate(
            field,
            f"BETWEEN {_build_typed_literal(field, min_value)} AND {_build_typed_literal(field, max_value)}",
            has_null,
        )


def candidates(stored_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to the rows matching ``keys`` without shuffling it. May include a few false positives."""
    fields = [
        field
        for field in keys.schema
        if isinstance(field.dataType, _LOSSLESS_STRING_TYPES)
    ]
    if not fields:
        return bloom_filter_rows(stored_df, keys)
    distinct_keys = (
        keys.select(*[quoted(field.name) for field in fields])
        .distinct()
        .limit(MAX_PROBED_KEYS + 1)
        .collect()
    )
    if len(distinct_keys) > MAX_PROBED_KEYS:
        return bloom_filter_rows(
            stored_df.filter(" AND ".join(_build_range_predicates(fields, keys))), keys
        )
    return stored_df.filter(
        " AND ".join(_build_in_predicates(fields, distinct_keys)) or "false"
    )


def find_rows_by_key(table: Table, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the table rows whose key appears in ``rows`` (null-safe). ``rows`` is evaluated multiple times."""
    keys = rows.select(*map(quoted, key))
    return skew_safe_join(candidates(table.read(), keys), keys, key, "semi")

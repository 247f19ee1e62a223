"""Line-by-line reader for the CSV exports on both sides of a validation.

Each line row has ``file_id``, ``line_no`` (the header is line 1), ``entity``, ``side``, ``sep`` and the
raw ``line``. Every file is parsed with its own header and separator, so one pass handles exports with
different schemas, and a malformed line is reported with its location instead of failing the file. A
quoted multiline record is a single line row, numbered by the line on which it starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    nullif,
    posexplode,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from bronzegate.declarations import EXPORT_MARKER
from bronzegate.functions.csv_text import split_fields
from bronzegate.functions.fitting import try_cast_text
from bronzegate.functions.text import strip
from bronzegate.sources.csv_records import read_records
from bronzegate.storage.scratch import materialize

# Lineage columns as named in lakehouse exports, plus the record marker of CRM exports.
TECHNICAL_COLUMNS = [
    "TechExecutorRunID",
    "TechProcessorRunID",
    "TechProcessingDateTime",
    "TechBusinessDateTime",
    EXPORT_MARKER,
]


def read_export_lines(
    spark: SparkSession, path: str, entity: str, side: str, separator: str
) -> DataFrame:
    """Read the CSV files at or under ``path`` into line rows using ``read_records``."""
    return read_records(spark, path, separator).select(
        xxhash64(lit(entity), lit(side), "file").alias("file_id"),
        "line_no",
        lit(entity).alias("entity"),
        lit(side).alias("side"),
        lit(separator).alias("sep"),
        "line",
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file, with its column names in ``header``.

    The result is materialized so that Spark knows its size and can broadcast it when joining to the lines.
    """
    header = coalesce(split_fields(col("line"), col("sep")), array()).alias("header")
    return materialize(
        lines.filter(col("line_no") == 1).select("file_id", "entity", "side", header),
        "headers",
    )


def business_column_names(header: Column | str) -> Column:
    """Return the header's column names, excluding technical columns."""
    return F.filter(header, lambda name: ~name.isin(TECHNICAL_COLUMNS))


def read_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each data line to its file's row in ``headers`` and split it into ``fields``.

    ``fields`` is null for a malformed line: one with an unclosed quote or the wrong number of fields.
    """
    data_lines = lines.filter(col("line_no") > 1).join(
        headers.drop("entity", "side"), "file_id"
    )
    valid_fields = F.filter(
        array(split_fields(col("line"), col("sep"))),
        lambda fields: size(fields) == size("header"),
    )
    # Using a generator makes Spark evaluate the split only once, even when later steps filter on it.
    return data_lines.withColumn("fields", explode_outer(valid_fields))


def place_in_header(name: Column | str) -> Column:
    """Return a column's zero-based header index for ``field_at``, which yields null if the column is absent."""
    return (array_position("header", name) - 1).cast("int")


def field_at(place: Column) -> Column:
    """Return the field at the given index, converting an empty string to null."""
    return nullif(get("fields", place), lit(""))


def read_typed_lines(lines: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Cast data lines to the declared types and add a ``status`` of ``ok``, ``misfit`` or ``broken``.

    Strings are preserved exactly; other values are stripped before casting. A failed cast yields null.
    """
    field_indexes = array(*[place_in_header(field.name) for field in fields])
    data_lines = read_data_lines(
        lines, read_headers(lines).withColumn("places", field_indexes)
    )
    text_columns = {}
    typed_columns = {}
    cast_failures = []
    for index, field in enumerate(fields):
        text = get("fields", col("places")[index])
        name = f"_text_{index}"
        text_columns[name] = nullif(
            text if field.dataType == StringType() else strip(text), lit("")
        )
        typed_columns[field.name] = try_cast_text(col(name), field.dataType)
        cast_failures.append(col(name).isNotNull() & col(field.name).isNull())
    status = when(col("fields").isNull(), "broken").when(
        array_contains(array(*cast_failures), True), "misfit"
    )
    typed_df = data_lines.withColumns(text_columns).withColumns(typed_columns)
    return typed_df.select(
        "file_id",
        "line_no",
        "entity",
        "side",
        status.otherwise("ok").alias("status"),
        *typed_columns,
    )


def read_cells(lines: DataFrame) -> DataFrame:
    """Unpivot lines to one row per stripped ``value``, with ``column_name`` and ``position``. Empty values become null.

    Each header also adds one row per column with ``is_value`` false, so columns without data still appear.
    """
    headers = read_headers(lines)
    data_lines = read_data_lines(lines, headers).filter(col("fields").isNotNull())
    rows = data_lines.select("entity", "side", "header", "fields").unionByName(
        headers.drop("file_id"), True
    )
    cells = rows.select(
        "entity", "side", "fields", posexplode("header").alias("place", "column_name")
    )
    return cells.select(
        "entity",
        "side",
        "column_name",
        (col("place") + 1).alias("position"),
        col("fields").isNotNull().alias("is_value"),
        nullif(strip(get("fields", col("place"))), lit("")).alias("value"),
    )

"""Read CSV files of any size as a table, regardless of how they were written."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    posexplode,
    transform,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from bronzegate.operators.inference import MAX_FIELDS, infer_text_types
from bronzegate.operators.schemas import align_schema
from bronzegate.sources.exports import (
    field_at,
    place_in_header,
    read_cells,
    read_data_lines,
    read_export_lines,
    read_headers,
)
from bronzegate.storage.scratch import collect_bounded, materialize


class CsvTable:
    """A table over the CSV files at or below a path. Each file is read in splits and parsed with its own header.

    Backslashes, and quotes inside unquoted values, are literal. Values are not trimmed; only empty fields are null.
    """

    def __init__(self, spark: SparkSession, path: str, separator: str = ","):
        self._lines = materialize(
            read_export_lines(spark, path, "", "", separator), "csv-records"
        )
        self._headers = read_headers(self._lines)

    @cached_property
    def columns(self) -> list[str]:
        """The column names from all headers, in order. Raises ``ValueError`` on case-insensitive duplicates."""
        grouped_by_name = self._headers.select(
            "file_id", posexplode("header").alias("place", "name")
        ).groupBy("name")
        names_df = grouped_by_name.agg(
            F.min("place").alias("place"),
            (count("*") > count_distinct("file_id")).alias("repeats"),
        )
        column_rows = sorted(
            collect_bounded(names_df, MAX_FIELDS, "columns"),
            key=lambda row: (row.place, row.name),
        )
        if any(row.repeats for row in column_rows) or len(
            {row.name.lower() for row in column_rows}
        ) < len(column_rows):
            raise ValueError(
                f"a header names a column twice: {[row.name for row in column_rows]}"
            )
        return [row.name for row in column_rows]

    def inferred_types(self) -> dict[str, DataType]:
        """Infer the narrowest type (bigint, double, boolean or string) for each column, skipping all-null columns."""
        types_df = infer_text_types(read_cells(self._lines), ["column_name"]).filter(
            col("inferred_type") != "void"
        )
        type_rows = collect_bounded(types_df, MAX_FIELDS, "columns")
        return {
            row.column_name: DataType.fromDDL(row.inferred_type) for row in type_rows
        }

    def rows(self, column_types: Mapping[str, DataType] | None = None) -> DataFrame:
        """Return the well-formed records cast to ``column_types``, defaulting to string. An invalid cast fails the job."""
        positions = transform(lit(self.columns).cast("array<string>"), place_in_header)
        valid_df = read_data_lines(
            self._lines, self._headers.withColumn("places", positions)
        ).dropna(subset="fields")
        string_cols = [
            field_at(col("places")[index]).alias(name)
            for index, name in enumerate(self.columns)
        ]
        fields = [
            StructField(name, (column_types or {}).get(name, StringType()))
            for name in self.columns
        ]
        return align_schema(valid_df.select(*string_cols), StructType(fields))

    def broken(self) -> DataFrame:
        """Return the malformed records (unclosed quote or wrong field count) with their file ID and line number."""
        records_df = read_data_lines(self._lines, self._headers)
        return records_df.filter(isnull("fields")).select("file_id", "line_no", "line")

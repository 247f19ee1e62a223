"""CSV export with round-trip verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StringType

from bronzegate.functions.columns import quoted
from bronzegate.operators.sides import side_counts, union_sides
from bronzegate.storage.files import read_csv, write_csv


def export_and_verify(df: DataFrame, path: str, separator: str = ",") -> DataFrame:
    """Export ``df`` to CSV and return the rows read back, raising ``ValueError`` if they differ as a multiset.

    CSV can't distinguish an empty string from null, so the two compare equal and both are read back as null.
    """
    write_csv(df, path, separator)
    actual_df = read_csv(df.sparkSession, path, separator, df.schema)
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    expected_df = df.withColumns(
        {name: nullif(quoted(name), lit("")) for name in string_columns}
    )
    counts_df = (
        union_sides(expected_df, actual_df)
        .groupBy(*map(quoted, df.columns))
        .agg(*side_counts())
    )
    if mismatch_count := counts_df.filter(
        col("source_rows") != col("target_rows")
    ).count():
        raise ValueError(
            f"{mismatch_count} distinct rows did not survive the export to {path}"
        )
    return actual_df

"""CSV and JSON readers and writers configured to round-trip data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults would trim values, escape quotes with a backslash and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV files with headers to a new directory. Nulls and empty strings both become empty fields."""
    df.write.options(**_CSV_OPTIONS, sep=separator).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    schema: StructType | None = None,
) -> DataFrame:
    """Read CSV files with headers, inferring the schema unless one is given.

    Values may contain line breaks, so each file is read by a single task. A malformed record, or a
    header that doesn't match the schema, raises an error.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        sep=separator,
        multiLine="true",
        mode="FAILFAST",
        enforceSchema="false",
    )
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    # Set lineSep explicitly, based on the first header line, to preserve carriage returns inside values.
    header = spark.read.text(path, lineSep="\n").first()
    return (
        reader.schema(schema)
        .option("lineSep", "\r\n" if header and header.value.endswith("\r") else "\n")
        .csv(path)
    )


def write_json(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write UTF-8 JSON Lines, overwriting only the partitions present in ``df``."""
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .json(path)
        .select(*schema.names)
    )

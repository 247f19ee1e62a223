"""Load statistics: one flat record per run and entity, and the nested JSON document built from those records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    collect_list,
    date_trunc,
    lit,
    sort_array,
    struct,
    to_json,
    unix_micros,
)

from bronzegate.functions.text import format_utc
from bronzegate.runs import Run, create_runs_df


def to_load_stats(loads_df: DataFrame) -> DataFrame:
    """Replace ``first_requested_at`` and ``last_received_at`` with second-precision timestamps and a duration."""
    duration_micros = unix_micros("last_received_at") - unix_micros(
        "first_requested_at"
    )
    timing_columns = {
        "start_utc": date_trunc("second", "first_requested_at"),
        "end_utc": date_trunc("second", "last_received_at"),
        "duration_seconds": bround(
            duration_micros.cast("decimal(20,0)") / 1_000_000, 2
        ).cast("decimal(18,2)"),
    }
    return loads_df.withColumns(timing_columns).drop(
        "first_requested_at", "last_received_at"
    )


def _entity_stats_struct(stats_df: DataFrame) -> Column:
    # Field names of the statistics document, in the order that downstream consumers expect.
    column_by_field = {
        "entityName": "entity",
        "recordsCount": "records_count",
        "pagesCount": "pages_count",
        "durationSeconds": "duration_seconds",
        "targetDataVolumeMB": "volume_mb",
    }
    available_fields = [
        col(column).alias(name)
        for name, column in column_by_field.items()
        if column in stats_df.columns
    ]
    return struct(
        *available_fields,
        format_utc("start_utc").alias("startDateTimeUTC"),
        format_utc("end_utc").alias("endDateTimeUTC"),
    )


def build_stats_documents(
    stats_df: DataFrame, runs: Sequence[Run], step: str, schema_name: str
) -> DataFrame:
    """Build one statistics row per run, with its records nested by step, system and schema as JSON.

    ``stats_df`` must have ``run_id``, ``source_system``, ``entity``, ``start_utc`` and ``end_utc``; metric
    columns are included when present. The ``schema_name`` argument is the default if that column is missing.
    Arrays are sorted by the ``place`` column if present, otherwise by name. A run has one record per
    configured entity, which bounds the array sizes.
    """

    def collect_sorted(item: Column) -> Column:
        return sort_array(collect_list(struct("place", item.alias("item"))))["item"]

    defaults = {"schema_name": lit(schema_name), "place": col("entity")}
    stats_df = stats_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in stats_df.columns
        }
    )
    # Repartition once so that all three aggregation levels share a single shuffle.
    stats_df = stats_df.repartition("run_id")
    schemas_df = stats_df.groupBy(
        "run_id", "source_system", col("schema_name").alias("schemaName")
    ).agg(
        collect_sorted(_entity_stats_struct(stats_df)).alias("byEntity"),
        F.min("place").alias("place"),
    )
    systems_df = schemas_df.groupBy(
        "run_id", col("source_system").alias("systemName")
    ).agg(collect_sorted(struct("schemaName", "byEntity")).alias("bySchema"))
    by_system = sort_array(collect_list(struct("systemName", "bySchema")))
    steps = array(struct(lit(step).alias("step"), by_system.alias("bySystem")))
    documents_df = systems_df.groupBy("run_id").agg(steps.alias("document"))
    return documents_df.join(
        create_runs_df(stats_df.sparkSession, runs), "run_id"
    ).select(
        "run_id",
        col("techexecutorrunid").alias("created_by"),
        col("techexecutorrunid").alias("updated_by"),
        format_utc("techbusinessdatetime").alias("business_datetime"),
        to_json("document").alias("stats"),
    )

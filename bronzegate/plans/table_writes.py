"""Shared write helpers for staging tables, per-run logs and partition-pruned upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from bronzegate.functions.columns import quoted
from bronzegate.operators.changes import upsert
from bronzegate.operators.lineage import add_lineage
from bronzegate.operators.schemas import nullable, add_missing_columns
from bronzegate.runs import Run
from bronzegate.storage.key_search import find_rows_by_key
from bronzegate.storage.scratch import collect_bounded, write_with_metrics
from bronzegate.storage.tables import MAX_PARTITIONS, Table


def evolve_schema_and_align(
    table: Table, rows: DataFrame, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Create the table or evolve its schema to fit ``rows``, and return ``rows`` with missing columns added as nulls."""
    table.declare(nullable(rows.schema), partition_by)
    return add_missing_columns(rows, table.layout.schema)


def overwrite_staging_table(staging_table: Table, rows: DataFrame, run: Run) -> int:
    """Overwrite a staging table with a run's extract and return the row count. Existing columns are never dropped."""
    _, metrics = write_with_metrics(
        evolve_schema_and_align(staging_table, add_lineage(rows, run)),
        staging_table.replace,
        rows=count("*"),
    )
    return metrics["rows"]


def replace_run_rows(
    table: Table, rows: DataFrame, run: Run, known_empty: bool = False
) -> None:
    """Overwrite the run's partition with ``rows``, so that retries do not create duplicates."""
    rows = evolve_schema_and_align(
        table, rows.withColumn("run_id", lit(run.run_id).cast("bigint")), ["run_id"]
    )
    run_partitions = [
        partition for partition in table.partitions() if partition == (str(run.run_id),)
    ]
    if known_empty:
        table.drop_partitions(run_partitions)
    else:
        table.replace_partitions(rows, vacate=run_partitions)


def partitions_of(table: Table, rows: DataFrame) -> list[tuple]:
    """Return the distinct values of the table's partition columns in ``rows``."""
    partition_values = rows.select(*map(quoted, table.layout.partition_by)).distinct()
    return [
        tuple(row)
        for row in collect_bounded(
            partition_values, MAX_PARTITIONS, f"partitions of {table.name}"
        )
    ]


def upsert_into(
    table: Table, rows: DataFrame, key: Sequence[str], keys_move: bool = True
) -> None:
    """Upsert ``rows`` into the table by ``key``, rewriting only the affected partitions.

    ``rows`` is evaluated several times. Pass ``keys_move=False`` if the key determines the partition, to
    skip the lookup for keys that moved to another partition.
    """
    current_df = table.read()
    if not table.layout.partition_by:
        table.replace(upsert(current_df, rows, key))
        return
    matched_df = find_rows_by_key(table, rows, key) if keys_move else rows.limit(0)
    if affected_partitions := partitions_of(table, rows.unionByName(matched_df)):
        merged_df = upsert(
            current_df.filter(table.within(affected_partitions)), rows, key
        )
        table.replace_partitions(
            merged_df, vacate=affected_partitions if keys_move else ()
        )

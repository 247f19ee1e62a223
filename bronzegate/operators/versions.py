"""Query a current table and its history table as row versions over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, lit, row_number

from bronzegate.operators.lineage import (
    LINEAGE_COLUMNS,
    ORIGINAL_LINEAGE_COLUMNS,
    WRITTEN_RUN_ID_COLUMN,
)
from bronzegate.runs import Run, create_runs_df


def split_current_and_history(
    spans_df: DataFrame, columns: Sequence[str], runs: Sequence[Run]
) -> tuple[DataFrame, DataFrame]:
    """Split the row versions from ``timeline.spans`` into a current table and a history table."""
    lineage_df = create_runs_df(spans_df.sparkSession, runs).select(
        "run_id", *LINEAGE_COLUMNS
    )
    versions_df = spans_df.join(
        lineage_df.withColumnRenamed("run_id", "from_run_id"), "from_run_id"
    )
    versions_df = versions_df.withColumnRenamed("from_run_id", WRITTEN_RUN_ID_COLUMN)
    current_df = versions_df.filter(isnull("to_run_id")).select(
        *LINEAGE_COLUMNS, *columns, WRITTEN_RUN_ID_COLUMN
    )
    column_renames = {
        "to_run_id": "run_id",
        "ended_by": "techoperationtype",
        **dict(zip(LINEAGE_COLUMNS, ORIGINAL_LINEAGE_COLUMNS)),
    }
    archived_df = versions_df.withColumnsRenamed(column_renames).join(
        lineage_df, "run_id"
    )
    return current_df, archived_df.select(
        "run_id",
        *LINEAGE_COLUMNS,
        "techoperationtype",
        *ORIGINAL_LINEAGE_COLUMNS,
        *columns,
        WRITTEN_RUN_ID_COLUMN,
    )


def union_versions(current_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return every version of every row, with the lineage and ``written_run_id`` of the run that wrote it.

    ``archived_run_id``, ``archived_at`` (a business time) and ``techoperationtype`` record how a version was
    closed, and are null for current versions. ``written_run_id`` is null for rows that predate the first sync.
    """
    archived_df = (
        history_df.withColumnsRenamed(
            {"run_id": "archived_run_id", "techbusinessdatetime": "archived_at"}
        )
        .drop(*LINEAGE_COLUMNS)
        .withColumnsRenamed(dict(zip(ORIGINAL_LINEAGE_COLUMNS, LINEAGE_COLUMNS)))
    )
    return current_df.unionByName(archived_df, allowMissingColumns=True)


def version_intervals(
    versions_df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Number each key's versions and add their validity intervals in business time (SCD Type 2)."""
    # A run writes at most one version per key, which bounds the window size.
    key_window = Window.partitionBy(*key).orderBy(WRITTEN_RUN_ID_COLUMN)
    return versions_df.select(
        row_number().over(key_window).alias("version_no"),
        col("techbusinessdatetime").alias("valid_from"),
        col("archived_at").alias("valid_to"),
        col("techoperationtype").alias("ended_by"),
        *columns,
    )


def restore_as_of(
    current_df: DataFrame, history_df: DataFrame, run_id: int
) -> DataFrame:
    """Reconstruct the current table as it was immediately after the given run.

    Only history archived after that run is read. Rows that predate the first sync are treated as older than any run.
    """
    versions_df = union_versions(current_df, history_df.filter(col("run_id") > run_id))
    return versions_df.filter(
        coalesce(col(WRITTEN_RUN_ID_COLUMN) <= run_id, lit(True))
    ).select(*current_df.columns)

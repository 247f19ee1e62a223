"""Detect drift in a source's nested schema across runs.

All runs are compared in one pass over their path statistics, so no document is re-read, and each window partition
holds at most one row per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    nullif,
    when,
)

from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.nested_inference import (
    can_read_types,
    format_type_mask,
    format_json_path,
)


def _with_run_history(path_stats: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Add each path's types and null count from earlier runs, and the previous and next run per path and per group."""
    group_window = Window.partitionBy(*group_columns).orderBy("run_id")
    path_window = Window.partitionBy(*group_columns, "steps").orderBy("run_id")
    preceding_window = path_window.rowsBetween(Window.unboundedPreceding, -1)
    adjacent_runs = {
        "_previous_run": lag("run_id").over(group_window),
        "_next_run": lead("run_id").over(group_window),
    }
    path_history = {
        "_last_seen": lag("run_id").over(path_window),
        "_next_seen": lead("run_id").over(path_window),
        "_earlier_kinds": bit_or("kinds").over(preceding_window),
        "_earlier_nulls": F.sum("nulls").over(preceding_window),
    }
    runs = (
        path_stats.select(*group_columns, "run_id")
        .distinct()
        .withColumns(adjacent_runs)
    )
    return skew_safe_join(
        path_stats.withColumns(path_history), runs, [*group_columns, "run_id"], "inner"
    )


def _select_drift_records(
    df: DataFrame, group_columns: Sequence[str], drift_type: Column
) -> DataFrame:
    def format_types(mask_column: str) -> Column:
        return nullif(format_type_mask(col(mask_column)), lit(""))

    return df.select(
        *group_columns,
        "run_id",
        format_json_path().alias("path"),
        drift_type.alias("drift"),
        format_types("_earlier_kinds").alias("earlier_types"),
        format_types("kinds").alias("types"),
        col("_last_seen").alias("last_seen_run_id"),
        "occurrences",
        "nulls",
    )


def detect_schema_drift(
    path_stats: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run, ``path`` and type of drift from the group's earlier runs.

    ``path_stats`` is the output of ``collect_path_stats`` grouped by ``group_columns`` and ``run_id``. A group's first
    run is its baseline, and runs in which it has no JSON objects are skipped. ``drift`` is one of:

    * ``new``: no earlier run had the path;
    * ``gone``: the previous run had the path, but this one doesn't;
    * ``returned``: an earlier run had the path, but the previous run didn't;
    * ``retyped``: the path has a type it never had before, other than an integer where there were doubles;
    * ``first_null``: the path has null values for the first time.

    ``types`` and ``earlier_types`` list the value types in this run and in all earlier runs, or are null if empty.
    """
    paths = _with_run_history(path_stats, group_columns)
    type_mask = col("kinds")
    earlier_type_mask = col("_earlier_kinds")
    conditions = {
        "new": col("_last_seen").isNull(),
        "returned": col("_last_seen") != col("_previous_run"),
        "retyped": ~can_read_types(earlier_type_mask, type_mask),
        "first_null": (col("_earlier_nulls") == 0) & (col("nulls") > 0),
    }
    drift_types = explode(
        array_compact(
            array(*[when(condition, name) for name, condition in conditions.items()])
        )
    )
    present_paths = paths.filter(col("_previous_run").isNotNull())
    missing_paths = paths.filter(
        ~col("_next_run").eqNullSafe(col("_next_seen"))
    ).select(
        *group_columns,
        "steps",
        col("_next_run").alias("run_id"),
        col("run_id").alias("_last_seen"),
        type_mask.bitwiseOR(coalesce(earlier_type_mask, lit(0))).alias(
            "_earlier_kinds"
        ),
        *[lit(0).alias(name) for name in ("kinds", "occurrences", "nulls")],
    )
    return _select_drift_records(present_paths, group_columns, drift_types).unionByName(
        _select_drift_records(missing_paths, group_columns, lit("gone"))
    )

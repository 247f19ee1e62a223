"""Reconstruct the change history of a synced table from all of its snapshots at once.

Rows are first aggregated to one per run and key, so a window partitioned by key holds at most one row per run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from bronzegate.functions.columns import has_null
from bronzegate.operators.changes import (
    CONFLICT,
    CHANGE_TYPE_BY_METRIC,
    DELETE,
    INSERT,
    NULL_KEY,
    UNCHANGED,
    UPDATE,
)
from bronzegate.operators.snapshots import SnapshotSeries
from bronzegate.runs import Run
from bronzegate.storage.scratch import create_small_df


def replay_snapshots(series: SnapshotSeries, row_image: Column) -> DataFrame:
    """Simulate syncing the snapshots in order, without reading or writing a target table.

    Returns one row per run and key with its ``change`` type, its snapshot row count in ``rows`` and its
    ``image``. The ``row_image`` expression must differ whenever the underlying rows differ.
    """
    images_df = series.numbered().select("turn", *series.key, row_image.alias("image"))
    states_df = images_df.groupBy("turn", *series.key).agg(
        count("*").alias("rows"),
        F.max("image").alias("image"),
        (F.min("image") != F.max("image")).alias("conflict"),
    )
    key_window = Window.partitionBy(*series.key).orderBy("turn")
    # Gaps and islands: "stay" identifies consecutive snapshots containing the key. Its state resets at each gap.
    islands_df = states_df.withColumns(
        {
            "stay": col("turn") - row_number().over(key_window),
            "leaves": ~lead("turn").over(key_window).eqNullSafe(col("turn") + 1),
        }
    )
    preceding_window = (
        Window.partitionBy(*series.key, "stay")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stored_image = last(when(~col("conflict"), col("image")), ignorenulls=True).over(
        preceding_window
    )
    change_type = (
        when(has_null(series.key), NULL_KEY)
        .when(col("conflict"), CONFLICT)
        .when(col("stored").isNull(), INSERT)
        .when(col("stored") != col("image"), UPDATE)
        .otherwise(UNCHANGED)
    )
    in_table = ~has_null(series.key) & (col("stored").isNotNull() | ~col("conflict"))
    is_deleted = in_table & col("leaves") & (col("turn") < len(series.run_ids) - 1)
    events_df = islands_df.withColumn("stored", stored_image).select(
        *series.key,
        "turn",
        "rows",
        "image",
        change_type.alias("change"),
        explode(when(is_deleted, lit([False, True])).otherwise(lit([False]))).alias(
            "gone"
        ),
    )
    is_tombstone = col("gone")
    return events_df.select(
        series.run_at(col("turn") + is_tombstone.cast("int")).alias("run_id"),
        *series.key,
        when(is_tombstone, DELETE).otherwise(col("change")).alias("change"),
        when(is_tombstone, 0).otherwise(col("rows")).alias("rows"),
        when(~is_tombstone, col("image")).alias("image"),
    )


def sync_counts(series: SnapshotSeries) -> DataFrame:
    """Return the metrics that syncing each snapshot would report, and the table's resulting row count."""
    change_type = col("change")
    run_counts_df = (
        replay_snapshots(series, series.fingerprint())
        .groupBy("run_id")
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.sum(when(change_type == NULL_KEY, col("rows")).otherwise(0)).alias(
                "null_key_rows"
            ),
            *[
                count_if(change_type == counted_type).alias(metric)
                for metric, counted_type in CHANGE_TYPE_BY_METRIC.items()
            ],
        )
    )
    # An unpartitioned window is safe here because there is only one row per run.
    running_row_count = F.sum(col("inserted") - col("deleted")).over(
        Window.orderBy("run_id")
    )
    return run_counts_df.withColumn("current_rows", running_row_count)


def spans(series: SnapshotSeries, columns: Sequence[str] | None = None) -> DataFrame:
    """Return every row version a synced table would hold, with all columns or only the key and ``columns``.

    A version is written in ``from_run_id`` and closed in ``to_run_id`` by the change type in ``ended_by``.
    """
    non_key_columns = [name for name in series.columns if name not in series.key]
    row_image = (
        struct(*non_key_columns)
        if columns is None
        else struct(series.fingerprint().alias("_row"), *columns)
    )
    changes_df = replay_snapshots(series, row_image).filter(
        col("change").isin(INSERT, UPDATE, DELETE)
    )
    key_window = Window.partitionBy(*series.key).orderBy("run_id")
    end_columns = {
        "to_run_id": lead("run_id").over(key_window),
        "ended_by": lead("change").over(key_window),
    }
    versions_df = changes_df.withColumns(end_columns).filter(col("change") != DELETE)
    value_columns = [
        f"image.{name}" for name in (non_key_columns if columns is None else columns)
    ]
    return versions_df.select(
        col("run_id").alias("from_run_id"), *end_columns, *series.key, *value_columns
    )


def join_as_of(
    series: SnapshotSeries,
    facts_df: DataFrame,
    date: Column,
    runs: Sequence[Run],
    columns: Sequence[str],
) -> DataFrame:
    """Enrich each fact with its key's ``columns`` as of its date (a point-in-time join) and a ``matched`` flag.

    Uses the table state after the latest snapshot with a business date on or before the fact's date, or after
    the first snapshot for older facts. A key has at most one version per run, which bounds the join.
    """
    snapshot_run_ids = set(series.run_ids)
    latest_run_by_date = {
        run.business_time.date(): run.run_id
        for run in runs
        if run.run_id in snapshot_run_ids
    }
    first_date = min(latest_run_by_date)
    last_date = max(latest_run_by_date)
    # One row per day between the first and last snapshot, so the lookup is small enough to broadcast.
    dates = [
        first_date + timedelta(days)
        for days in range((last_date - first_date).days + 1)
    ]
    effective_run_ids = accumulate(
        (latest_run_by_date.get(day, series.run_ids[0]) for day in dates), max
    )
    calendar_df = broadcast(
        create_small_df(
            facts_df.sparkSession,
            list(zip(dates, effective_run_ids)),
            "_date date, _run bigint",
        )
    )
    facts_with_run_df = facts_df.withColumn(
        "_date", when(date > last_date, last_date).otherwise(date)
    ).join(calendar_df, "_date", "left")
    facts_with_run_df = facts_with_run_df.withColumn(
        "_run", coalesce("_run", lit(series.run_ids[0]))
    )
    versions_df = spans(series, columns).withColumnsRenamed(
        {name: f"_span_{name}" for name in series.key}
    )
    join_condition = (col("_run") >= col("from_run_id")) & coalesce(
        col("_run") < col("to_run_id"), lit(True)
    )
    for name in series.key:
        join_condition &= col(name).eqNullSafe(col(f"_span_{name}"))
    return facts_with_run_df.join(versions_df, join_condition, "left").select(
        *facts_df.columns, col("from_run_id").isNotNull().alias("matched"), *columns
    )

"""Read the date windows of runs from a date-partitioned table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from bronzegate.runs import DateWindow, Run
from bronzegate.storage.scratch import create_small_df


def read_windows(
    df: DataFrame, date_column: str, windows: Sequence[DateWindow]
) -> DataFrame:
    """Return rows whose date is in any of the windows. The filter uses literals to allow partition pruning."""
    date_col = col(date_column)
    if not all(window.bounded for window in windows):
        return df.filter(date_col.isNotNull())
    return df.filter(_in_any_window(date_col, merge_windows(windows)))


def merge_windows(windows: Sequence[DateWindow]) -> list[DateWindow]:
    """Merge overlapping and adjacent bounded windows, and return them sorted by start date."""
    merged: list[DateWindow] = []
    for start, end in sorted(
        (window.start, window.end) for window in windows if window.start <= window.end
    ):
        if merged and (start - merged[-1].end).days <= 1:
            merged[-1] = DateWindow(merged[-1].start, max(end, merged[-1].end))
        else:
            merged.append(DateWindow(start, end))
    return merged


def _in_any_window(date_col: Column, windows: Sequence[DateWindow]) -> Column:
    """Combine the window predicates in a balanced OR tree to keep the expression depth logarithmic."""
    if len(windows) <= 1:
        return (
            date_col.between(windows[0].start, windows[0].end)
            if windows
            else lit(False)
        )
    middle = len(windows) // 2
    return _in_any_window(date_col, windows[:middle]) | _in_any_window(
        date_col, windows[middle:]
    )


def window_dates(
    spark: SparkSession, runs: Sequence[Run], date_column: str
) -> DataFrame:
    """Return one row per run and date in its window, skipping runs with unbounded windows."""
    bounds = [
        (run.run_id, run.window.start, run.window.end)
        for run in runs
        if run.window.bounded
    ]
    windows_df = create_small_df(
        spark, bounds, "run_id bigint, first date, last date"
    ).filter("first <= last")
    return windows_df.select(
        "run_id", explode(sequence("first", "last")).alias(date_column)
    )


def totals_per_window_date(
    df: DataFrame, date_column: str, runs: Sequence[Run], measures: Mapping[str, str]
) -> DataFrame:
    """Compute row counts and measure sums per run and window date, including dates with no rows.

    Overlapping windows share one scan. A run with an unbounded window gets the dates present in ``df``.
    """
    totals_df = (
        read_windows(df, date_column, [run.window for run in runs])
        .groupBy(date_column)
        .agg(
            count("*").alias("row_count"),
            *[F.sum(column).alias(name) for name, column in measures.items()],
        )
    )
    dates_df = window_dates(df.sparkSession, runs, date_column)
    result_df = (
        dates_df.join(totals_df, date_column, "left")
        .fillna({"row_count": 0})
        .select("run_id", *totals_df.columns)
    )
    if unbounded_ids := [run.run_id for run in runs if not run.window.bounded]:
        return result_df.unionByName(
            totals_df.withColumn(
                "run_id", explode(lit(unbounded_ids).cast("array<bigint>"))
            )
        )
    return result_df

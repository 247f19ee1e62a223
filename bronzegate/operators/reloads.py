"""Analysis of repeated date-window reloads: restatements, stale partitions and late-arriving documents.

Throughout, ``delivered_df`` holds the loadable records of valid deliveries, with their ``run_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    struct,
)

from bronzegate.functions.columns import total
from bronzegate.functions.text import parse_day, to_utc
from bronzegate.operators.joins import join_materialized_lookup
from bronzegate.operators.windows import window_dates
from bronzegate.runs import Run


def find_restatements(
    delivered_df: DataFrame, columns: Sequence[str], day_col: str, amount_col: str
) -> DataFrame:
    """Compare each delivery of a day with the previous one as multisets of rows. Reads ``delivered_df`` twice."""
    # Window partitions stay small: each day has one row per run.
    previous_run_id = lag("run_id").over(Window.partitionBy(day_col).orderBy("run_id"))
    run_pairs_df = (
        delivered_df.select(day_col, "run_id")
        .distinct()
        .withColumn("previous_run_id", previous_run_id)
        .dropna(subset="previous_run_id")
    )
    run_lookup_df = run_pairs_df.withColumn(
        "delivered_in", explode(array("previous_run_id", "run_id"))
    )
    records_df = delivered_df.select(col("run_id").alias("delivered_in"), *columns)
    joined_df = join_materialized_lookup(
        records_df, run_lookup_df, [day_col, "delivered_in"], "inner"
    )
    is_later_run = col("delivered_in") == col("run_id")
    row_counts_df = joined_df.groupBy("run_id", "previous_run_id", *columns).agg(
        count_if(~is_later_run).alias("before"), count_if(is_later_run).alias("after")
    )
    count_delta = col("after") - col("before")
    return row_counts_df.groupBy(day_col, "run_id", "previous_run_id").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.sum(greatest(count_delta, lit(0))).alias("rows_added"),
        F.sum(greatest(-count_delta, lit(0))).alias("rows_removed"),
        total(col(amount_col) * count_delta).alias("amount_change"),
    )


def find_stale_partitions(
    stored_df: DataFrame,
    delivered_df: DataFrame,
    valid_runs: Sequence[Run],
    day_col: str,
    amount_col: str,
) -> DataFrame:
    """Find days in a valid run's load window for which it delivered no rows, leaving older rows in place."""
    loads_df = delivered_df.select(
        day_col, amount_col, col("run_id").alias("loaded_run_id")
    )
    combined_df = loads_df.unionByName(
        stored_df.select(day_col, amount_col), allowMissingColumns=True
    )
    versions_df = combined_df.groupBy(day_col, "loaded_run_id").agg(
        count("*").alias("kept_rows"), F.sum(amount_col).alias("kept_amount")
    )
    # Each day has one row per run in this window. The stored rows have a null run ID, so they sort first.
    version_window = Window.partitionBy(day_col).orderBy("loaded_run_id")
    history_df = versions_df.withColumn(
        "replaced_by", lead("loaded_run_id").over(version_window)
    )
    history_df = history_df.withColumn("_date", parse_day(day_col)).filter(
        col("_date").isNotNull()
    )
    unbounded_run_ids = lit(
        [run.run_id for run in valid_runs if not run.window.bounded]
    ).cast("array<bigint>")
    in_window_df = history_df.join(
        window_dates(history_df.sparkSession, valid_runs, "_date"), "_date"
    )
    loaded_before_run = coalesce(col("loaded_run_id") < col("run_id"), lit(True))
    replaced_after_run = coalesce(col("replaced_by") > col("run_id"), lit(True))
    return (
        in_window_df.unionByName(
            history_df.withColumn("run_id", explode(unbounded_run_ids))
        )
        .filter(loaded_before_run & replaced_after_run)
        .select("run_id", day_col, "loaded_run_id", "kept_rows", "kept_amount")
    )


def arrival_lag_distribution(
    stored_df: DataFrame, delivered_df: DataFrame, key: str, day_col: str
) -> DataFrame:
    """Compute the distribution of days from document date to first arrival, for keys not already stored."""
    arrival_date = to_utc("techbusinessdatetime").cast("date").alias("arrived")
    arrivals_df = delivered_df.select(
        key,
        struct("run_id", parse_day(day_col).alias("date"), arrival_date).alias(
            "arrival"
        ),
    )
    combined_df = arrivals_df.unionByName(
        stored_df.select(key), allowMissingColumns=True
    )
    per_key_df = combined_df.groupBy(key).agg(
        F.min("arrival").alias("first"), bool_or(isnull("arrival")).alias("was_stored")
    )
    grouped_by_lag = per_key_df.filter(~col("was_stored")).groupBy(
        datediff("first.arrived", "first.date").alias("lag_days")
    )
    # Unpartitioned windows are safe here: there is one row per lag in days, so the date range bounds their size.
    cumulative_share = F.sum("documents").over(Window.orderBy("lag_days")) / F.sum(
        "documents"
    ).over(Window.partitionBy())
    return grouped_by_lag.agg(count("*").alias("documents")).withColumn(
        "cumulative_share", cumulative_share
    )

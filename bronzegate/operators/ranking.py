"""Distributed row numbering that avoids shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from bronzegate.operators.joins import join_materialized_lookup
from bronzegate.storage.scratch import materialize


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    This is a ``row_number`` that scales to groups of any size. Rows are range-partitioned, sorted and
    numbered within each partition; only the partition sizes go through a window, to compute each
    partition's offset. The partitions are materialized first so that both downstream reads see the
    same boundaries even if tasks are retried.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    numbered_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "ranges",
    )
    partition_sizes_df = numbered_df.groupBy(*group_cols, "_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("size").over(group_window.orderBy("_range")) - col("size")
    offsets_df = partition_sizes_df.select(
        *group_cols,
        "_range",
        (preceding_rows + 1 - col("first")).alias("_offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    return join_materialized_lookup(
        numbered_df, offsets_df, [*group_cols, "_range"], "inner"
    ).select(
        *df.columns, (col("_serial") + col("_offset")).alias("position"), "group_size"
    )

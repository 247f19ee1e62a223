"""Data quality checks on stored tables for assumptions that the loaders do not validate.

The checks use map-side aggregation before any window function, so a skewed value, such as a placeholder
in a third of the rows, costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lag,
    length,
    lit,
    struct,
    when,
)

from bronzegate.functions.columns import has_null, total
from bronzegate.functions.text import BLANK_PLACEHOLDER, parse_day, to_utc, strip
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.lineage import drop_lineage
from bronzegate.operators.sides import side_counts, union_sides
from bronzegate.storage.scratch import materialize, write_with_metrics

# Approximate number of (document, total) pairs that each task deduplicates when counting distinct documents.
PAIRS_PER_TASK = 1_000_000


def profile_key_uniqueness(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of key uniqueness metrics, including how many duplicate keys have conflicting values."""
    non_key_values = struct(
        *[name for name in drop_lineage(table).columns if name not in key]
    )
    per_key_df = table.groupBy(*key).agg(
        count("*").alias("copies"),
        (F.min(non_key_values) != F.max(non_key_values)).alias("conflict"),
    )
    return per_key_df.agg(
        total("copies").alias("row_count"),
        total(when(has_null(key), col("copies"))).alias("null_key_rows"),
        count("*").alias("distinct_keys"),
        count_if(col("copies") > 1).alias("repeated_keys"),
        count_if("conflict").alias("conflicting_keys"),
        coalesce(F.max("copies"), lit(0)).alias("max_rows_per_key"),
    )


def find_orphan_foreign_keys(
    fact_df: DataFrame, day: str, dimension_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Find foreign key values that are missing from the column of the same name in their dimension table.

    The fact table is scanned once for all columns, and the dimensions are unioned into the same aggregation.
    """
    foreign_keys_df = fact_df.select(
        parse_day(day).alias("date"),
        *[col(name).cast("string") for name in dimension_dfs],
    )
    values_df = foreign_keys_df.unpivot(
        "date", list(dimension_dfs), "column_name", "missing_value"
    ).withColumn("known", lit(False))
    for name, dimension_df in dimension_dfs.items():
        dimension_keys_df = dimension_df.select(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("missing_value"),
            lit(True).alias("known"),
        )
        values_df = values_df.unionByName(dimension_keys_df, allowMissingColumns=True)
    per_value_df = (
        values_df.filter(col("missing_value").isNotNull())
        .groupBy("column_name", "missing_value")
        .agg(
            bool_or("known").alias("known"),
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return per_value_df.filter(~col("known")).drop("known")


def reconcile_lines_with_headers(
    lines: DataFrame, headers_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Find documents with no header, no lines, or a column whose distinct values differ between the two."""
    combined_df = union_sides(
        lines.select(key, *columns), headers_df.select(key, *columns)
    ).filter(col(key).isNotNull())
    row_counts_df = combined_df.groupBy(key, *columns).agg(*side_counts())
    count_cols = ["source_rows", "target_rows"]
    strings_df = row_counts_df.select(
        key, *count_cols, *[col(name).cast("string") for name in columns]
    )
    unpivoted_df = strings_df.unpivot(
        [key, *count_cols], list(columns), "column_name", "value"
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    value_counts_df = unpivoted_df.groupBy(key, "column_name", "value").agg(*sum_exprs)
    is_unmatched = (col("source_rows") == 0) | (col("target_rows") == 0)
    per_column_df = (
        value_counts_df.withColumn("one_sided", is_unmatched)
        .groupBy(key, "column_name")
        .agg(*sum_exprs, bool_or("one_sided").alias("differs"))
    )
    # A document missing from one side differs in every column, so report it only once, for the first column.
    mismatches_df = per_column_df.filter(
        col("differs") & (~is_unmatched | (col("column_name") == columns[0]))
    )
    problem = when(col("target_rows") == 0, "no_header").when(
        col("source_rows") == 0, "no_lines"
    )
    return mismatches_df.select(
        key,
        problem.otherwise(col("column_name")).alias("problem"),
        col("source_rows").alias("line_rows"),
        col("target_rows").alias("header_rows"),
    )


def find_keys_in_multiple_days(table: DataFrame, key: str, day: str) -> DataFrame:
    """Find keys stored under more than one day, reporting the most recently written day as the one to keep."""
    key_days_df = (
        table.filter(col(key).isNotNull())
        .groupBy(key, day)
        .agg(F.max("techprocessingdatetime").alias("written"), count("*").alias("rows"))
    )
    latest_write = F.max(struct("written", day, "rows"))
    per_key_df = key_days_df.groupBy(key).agg(
        count("*").alias("day_count"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.sum("rows").alias("row_count"),
        latest_write[day].alias("keep_day"),
        (F.sum("rows") - latest_write["rows"]).alias("stale_rows"),
    )
    return per_key_df.filter(col("day_count") > 1)


def find_date_gaps(
    source: DataFrame, stored_df: DataFrame, owner: str, day: str
) -> DataFrame:
    """Find gaps in each owner's stored dates, with the number of source rows that fall in each gap."""
    combined_df = union_sides(source.select(owner, day), stored_df.select(owner, day))
    daily_counts_df = (
        combined_df.groupBy(owner, parse_day(day).alias("date"))
        .agg(*side_counts())
        .dropna(subset=[owner, "date"])
    )
    # Window partitions stay small: each owner has one row per date.
    date_window = Window.partitionBy(owner).orderBy("date")
    cumulative_df = daily_counts_df.withColumn(
        "source_through", F.sum("source_rows").over(date_window)
    )
    stored_dates_df = cumulative_df.filter(col("target_rows") > 0)
    source_rows_in_gap = (
        col("source_through")
        - col("source_rows")
        - lag("source_through").over(date_window)
    )
    gaps_df = stored_dates_df.select(
        owner,
        date_add(lag("date").over(date_window), 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", lag("date").over(date_window)) - 1).alias("gap_days"),
        source_rows_in_gap.alias("source_rows"),
    )
    return gaps_df.filter(col("gap_days") > 0).withColumn(
        "lost", col("source_rows") > 0
    )


def summarise_partition_lineage(table: DataFrame, day: str) -> DataFrame:
    """Summarise which runs wrote each day partition and when. A day written by one overwrite is never ``mixed``."""
    per_run_df = table.groupBy(day, col("techexecutorrunid").alias("run")).agg(
        count("*").alias("rows"), F.max("techprocessingdatetime").alias("processed")
    )
    latest_run = F.max(when(col("processed").isNotNull(), struct("processed", "run")))
    return per_run_df.groupBy(day).agg(
        F.sum("rows").alias("row_count"),
        count("run").alias("run_count"),
        total(when(col("run").isNull(), col("rows"))).alias("unstamped_rows"),
        latest_run["processed"].alias("last_processed"),
        latest_run["run"].alias("last_run"),
        datediff(to_utc(latest_run["processed"]).cast("date"), parse_day(day)).alias(
            "lag_days"
        ),
        (count("*") > 1).alias("mixed"),
    )


def profile_columns(
    rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile each column per group: null, empty, placeholder, padded and distinct counts, and maximum length."""
    strings_df = rows.select(
        *group_cols, *[col(name).cast("string") for name in columns]
    )
    unpivoted_df = strings_df.unpivot(
        list(group_cols), list(columns), "column_name", "value"
    )
    value_counts_df = (
        unpivoted_df.groupBy(*group_cols, "column_name", "value")
        .count()
        .withColumn("stripped", strip("value"))
    )
    value = col("value")
    stripped = col("stripped")
    conditions = {
        "nulls": value.isNull(),
        "empties": stripped == "",
        "placeholders": stripped == BLANK_PLACEHOLDER,
        "padded": stripped != value,
    }
    return value_counts_df.groupBy(*group_cols, "column_name").agg(
        F.sum("count").alias("row_count"),
        *[
            total(when(condition, col("count"))).alias(name)
            for name, condition in conditions.items()
        ],
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
    )


def add_dimension_attribute(
    fact_df: DataFrame, dimension_df: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Join a dimension attribute to the facts without fan-out, using the minimum value for duplicate keys."""
    deduplicated_df = (
        dimension_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(attribute).alias(attribute))
    )
    return skew_safe_join(fact_df, deduplicated_df, [key])


def _expand_grouping_sets(
    rows: DataFrame, dimensions: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Emit each row once per grouping set of the dimensions. Unlike ``cube``, this preserves the partitioning."""

    def build_grouping_set(grouping_id: int) -> Column:
        included_flags = [
            not grouping_id >> bit & 1 for bit in reversed(range(len(dimensions)))
        ]
        values = [
            when(lit(is_included), col(name)).alias(name)
            for name, is_included in zip(dimensions, included_flags)
        ]
        return struct(lit(grouping_id).alias("rolled_up"), *values)

    return rows.select(
        inline(array(*map(build_grouping_set, range(1 << len(dimensions))))),
        *passthrough_cols,
    )


def control_totals(
    fact_df: DataFrame,
    dimensions: Sequence[str],
    document_col: str,
    measures: dict[str, str],
) -> DataFrame:
    """Compute row counts, distinct document counts and sums for every combination of the dimensions.

    ``rolled_up`` is the grouping ID: one bit per omitted dimension, with the first dimension most significant.
    Row counts and sums are rolled up from the finest-grained aggregate. Documents are hash-partitioned over a
    number of tasks that scales with the fact table, and each task counts its own documents for all totals, so
    neither a task's memory nor a shuffle has to hold every (document, total) pair.
    """
    base_agg_df = fact_df.groupBy(*dimensions).agg(
        count("*").alias("row_count"),
        *[F.sum(column).alias(name) for name, column in measures.items()],
    )
    base_agg_df, metrics = write_with_metrics(
        base_agg_df,
        lambda observed_df: materialize(observed_df, "control-cells"),
        rows=total("row_count"),
    )
    num_partitions = max(
        (metrics["rows"] << len(dimensions)) // PAIRS_PER_TASK,
        fact_df.sparkSession.sparkContext.defaultParallelism,
    )
    documents_df = fact_df.select(
        *dimensions, col(document_col).alias("_document")
    ).filter(col("_document").isNotNull())
    pairs_df = _expand_grouping_sets(
        documents_df.distinct().repartition(num_partitions, "_document"),
        dimensions,
        "_document",
    ).distinct()
    document_counts_df = pairs_df.groupBy("rolled_up", *dimensions).agg(
        count("*").alias("documents")
    )
    combined_df = _expand_grouping_sets(
        base_agg_df, dimensions, "row_count", *measures
    ).unionByName(document_counts_df, allowMissingColumns=True)
    return combined_df.groupBy("rolled_up", *dimensions).agg(
        F.sum("row_count").alias("row_count"),
        total("documents").alias("documents"),
        *[F.sum(name).alias(name) for name in measures],
    )

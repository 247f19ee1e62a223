"""Approximate aggregations for monitoring. Each task shuffles a fixed-size sketch per group instead of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    substring,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from bronzegate.functions.fingerprints import key_hash
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.sides import is_source_row, side_counts

# Standard error is 0.8% with 2^14 HLL registers and 0.6% with 2^15 retained Theta hashes.
HLL_PRECISION = 14
THETA_PRECISION = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# The error in a frequent value's count is at most 3.5 / MAX_TRACKED_VALUES of the total row count.
MAX_TRACKED_VALUES = 4_096

# Sketches are merged in two stages so that no single task receives a sketch from every upstream task.
MERGE_BUCKETS = 1_024

# Decimals of up to 15 digits round-trip through a double without loss.
_DOUBLE_DIGITS = 15


def _add_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)


def distinct_counts_by_period(
    df: DataFrame, date: Column, columns_by_metric: dict[str, Sequence[str]]
) -> DataFrame:
    """Return row counts and approximate distinct counts at the ``day``, ``month`` and ``all`` grains.

    ``columns_by_metric`` maps each output name to the columns whose distinct combinations it counts. Single-column
    metrics ignore nulls. Monthly and overall counts are unions of the daily sketches, so they need no extra scan.
    """

    def hash_columns(columns: Sequence[str]) -> Column:
        return (
            key_hash(columns)
            if len(columns) > 1
            else when(col(columns[0]).isNotNull(), key_hash(columns))
        )

    daily_sketches_df = (
        _add_merge_bucket(df)
        .groupBy(date.cast("string").alias("day"), "lane")
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(hash_columns(columns), HLL_PRECISION).alias(name)
                for name, columns in columns_by_metric.items()
            ],
        )
    )
    periods = create_map(
        lit("day"), "day", lit("month"), substring("day", 1, 7), lit("all"), lit("all")
    )
    exploded_df = daily_sketches_df.filter(col("day").isNotNull()).select(
        explode(periods).alias("grain", "period"), "row_count", *columns_by_metric
    )
    return exploded_df.groupBy("grain", "period").agg(
        F.sum("row_count").alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in columns_by_metric
        ],
    )


def decimal_quantiles(
    df: DataFrame, group_by: Sequence[str], column: str, quantiles: dict[str, float]
) -> DataFrame:
    """Return each group's exact count, min and max, and approximate quantiles that are actual values in the group.

    The sketch uses doubles, which lose precision for decimals of more than 15 digits. Those few values are
    read a second time, using predicate pushdown, to recover the exact decimal.
    """
    value = col(column)
    decimal_type = df.schema[column].dataType
    non_null_df = df.filter(value.isNotNull())
    estimates = percentile_approx(
        value.cast("double"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    summary_df = non_null_df.groupBy(*group_by).agg(
        count("*").alias("value_count"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        estimates.alias("estimates"),
    )
    lossless_limit = 10 ** (_DOUBLE_DIGITS - decimal_type.scale)
    large_values_df = non_null_df.filter(
        (value >= lossless_limit) | (value <= -lossless_limit)
    )
    originals_df = large_values_df.groupBy(
        *group_by, value.cast("double").alias("estimate")
    ).agg(F.min(value).alias("original"))
    estimates_df = summary_df.select(
        *group_by,
        "value_count",
        "least",
        "greatest",
        posexplode("estimates").alias("place", "estimate"),
    )
    decimal_value = coalesce("original", col("estimate").try_cast(decimal_type))
    return (
        skew_safe_join(estimates_df, originals_df, [*group_by, "estimate"])
        .groupBy(*group_by, "value_count", "least", "greatest")
        .agg(
            *[
                F.max(when(col("place") == index, decimal_value)).alias(name)
                for index, name in enumerate(quantiles)
            ]
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's values, including null, with an estimated relative frequency of at least ``min_share``."""
    top_k = lit(int(1 / min_share) + 1)
    max_tracked = lit(MAX_TRACKED_VALUES)
    partial_sketches_df = (
        _add_merge_bucket(df)
        .groupBy("lane")
        .agg(
            count("*").alias("total_rows"),
            *[
                call_function(
                    "approx_top_k_accumulate", col(name).cast("string"), max_tracked
                ).alias(name)
                for name in columns
            ],
        )
    )
    merged_sketches = {
        name: call_function("approx_top_k_combine", col(name), max_tracked)
        for name in columns
    }
    top_k_df = partial_sketches_df.agg(
        F.sum("total_rows").alias("total_rows"),
        *[
            call_function("approx_top_k_estimate", sketch, top_k).alias(name)
            for name, sketch in merged_sketches.items()
        ],
    )
    value_counts_df = top_k_df.unpivot(
        "total_rows", list(columns), "column_name", "top"
    ).select(
        "column_name", inline("top").alias("key_value", "estimated_rows"), "total_rows"
    )
    return value_counts_df.filter(
        col("estimated_rows") >= min_share * col("total_rows")
    )


def key_overlap(
    sides_df: DataFrame, group_by: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Estimate the number of common, source-only and target-only keys per group of ``union_sides`` output."""
    hashed_df = _add_merge_bucket(
        sides_df.select(*group_by, "is_source", key_hash(key).alias("hash"))
    )
    partial_sketches_df = hashed_df.groupBy(*group_by, "lane").agg(
        *side_counts(),
        theta_sketch_agg(when(is_source_row(), col("hash")), THETA_PRECISION).alias(
            "source"
        ),
        theta_sketch_agg(when(~is_source_row(), col("hash")), THETA_PRECISION).alias(
            "target"
        ),
    )
    sketches_df = partial_sketches_df.groupBy(*group_by).agg(
        *[F.sum(name).alias(name) for name in ("source_rows", "target_rows")],
        *[
            theta_union_agg(name, THETA_PRECISION).alias(name)
            for name in ("source", "target")
        ],
    )
    return sketches_df.select(
        *group_by,
        "source_rows",
        "target_rows",
        theta_sketch_estimate(theta_intersection("source", "target")).alias(
            "common_keys"
        ),
        theta_sketch_estimate(theta_difference("source", "target")).alias(
            "source_only_keys"
        ),
        theta_sketch_estimate(theta_difference("target", "source")).alias(
            "target_only_keys"
        ),
    )

"""Low-cost approximate sales metrics, for monitoring and for deciding whether a full check is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from bronzegate.functions.text import parse_day
from bronzegate.operators import sketches
from bronzegate.operators.sides import is_source_row
from bronzegate.queries.inputs import Inputs
from bronzegate.trade import SALES

# A 0.75% threshold allows for sketch error: every value with a share of 1% or more is reported, and none below 0.5%.
HOT_KEY_MIN_SHARE = 0.0075


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct documents, outlets and keys in the stored sales per day, per month and overall."""
    distinct_columns = {
        "documents": ["docref"],
        "outlets": ["outletref"],
        "sales_keys": SALES.key,
    }
    return sketches.distinct_counts_by_period(
        Inputs(spark, data_dir).stored(SALES), parse_day("day"), distinct_columns
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount quantiles per buyer in the source and target, to reveal unit and scale errors."""
    combined_df = (
        Inputs(spark, data_dir)
        .sales_sides()
        .sides.withColumn("side", when(is_source_row(), "source").otherwise("target"))
    )
    quantiles = sketches.decimal_quantiles(
        combined_df, ["side", "buyerid"], "sum", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )
    return quantiles.select(
        "side",
        "buyerid",
        "value_count",
        col("least").alias("min_sum"),
        "p05",
        "p50",
        "p95",
        col("greatest").alias("max_sum"),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for a large share of the stored sales rows and would skew a naive join."""
    columns = ["buyerid", "outletref", "docref", "productid", "empref"]
    return sketches.frequent_values(
        Inputs(spark, data_dir).stored(SALES), columns, HOT_KEY_MIN_SHARE
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per buyer, how many sales keys are in both the source and target and how many are in only one."""
    return sketches.key_overlap(
        Inputs(spark, data_dir).sales_sides().sides, ["buyerid"], SALES.key
    )

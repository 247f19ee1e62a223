"""Change detection between snapshots, computed for all runs at once without writing any tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from bronzegate.functions.fingerprints import concat_hash, safe_hash
from bronzegate.functions.text import parse_day, is_blank
from bronzegate.operators.guards import DeleteGuard
from bronzegate.operators.snapshot_audit import (
    column_changes,
    find_concat_hash_collisions,
    find_reappearing_keys,
    find_rekey_chains,
    find_tracking_violations,
)
from bronzegate.operators.timeline import join_as_of, sync_counts
from bronzegate.queries.inputs import Inputs
from bronzegate.storage.scratch import create_small_df
from bronzegate.trade import OUTLETS


def hash_outlet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row's key with two hashes: the existing concatenation hash and an unambiguous one."""
    return (
        Inputs(spark, data_dir)
        .outlet_snapshots()
        .rows.select(
            "run_id",
            "outletref",
            concat_hash(OUTLETS.columns).alias("row_hash"),
            safe_hash(OUTLETS.fields).alias("safe_hash"),
        )
    )


def diff_outlet_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted, updated, deleted and conflicting outlet keys between consecutive snapshots."""
    return Inputs(spark, data_dir).outlet_snapshots().changed_keys()


def count_sync_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and keys that a sync stages, quarantines, writes, deletes and leaves unchanged per snapshot."""
    return sync_counts(Inputs(spark, data_dir).outlet_snapshots())


def outlet_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level change log for outlets, with the run and the old and new value of each change."""
    return column_changes(Inputs(spark, data_dir).outlet_snapshots())


def hash_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlet updates that the concatenation hash misses because it has no separator and skips nulls."""
    return find_concat_hash_collisions(Inputs(spark, data_dir).outlet_snapshots())


def audit_tracking_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the owners' modification timestamp for missed updates and for timestamp changes without a data change."""
    return find_tracking_violations(
        Inputs(spark, data_dir).owner_snapshots(), "systemmodstamp"
    )


def returning_outlet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlet keys that disappeared and later reappeared, which indicates a truncated snapshot."""
    return find_reappearing_keys(Inputs(spark, data_dir).outlet_snapshots())


def guard_mass_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's outlet snapshot is complete enough to be merged."""
    inputs = Inputs(spark, data_dir)
    assessments = DeleteGuard().assess(
        inputs.outlet_snapshots(), [run.run_id for run in inputs.runs()]
    )
    schema = "run_id bigint, baseline_run_id bigint, key_count bigint, absent_keys bigint, new_keys bigint, accepted boolean"
    return create_small_df(spark, list(assessments), schema)


def rekeyed_outlet_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlets that a distributor deleted and recreated under a new key, and resolve each to its latest key."""
    has_natural_key = ~is_blank("outletuniqueref") & col("buyerid").isNotNull()
    natural_key = when(has_natural_key, struct("outletuniqueref", "buyerid"))
    return find_rekey_chains(Inputs(spark, data_dir).outlet_snapshots(), natural_key)


def sales_with_outlet_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by each outlet's region and chain as of the sale date."""
    inputs = Inputs(spark, data_dir)
    # Pre-aggregate so the join gets one row per date and outlet, regardless of the number of sales lines.
    daily_sales = (
        inputs.source_sales()
        .groupBy(parse_day("day").alias("sale_date"), "outletref")
        .agg(count("*").alias("row_count"), F.sum("sum").alias("amount"))
    )
    dated_sales = daily_sales.filter(col("sale_date").isNotNull())
    enriched_sales = join_as_of(
        inputs.outlet_snapshots(),
        dated_sales,
        col("sale_date"),
        inputs.runs(),
        ["region", "chainname"],
    )
    return enriched_sales.groupBy("sale_date", "matched", "region", "chainname").agg(
        F.sum("row_count").alias("row_count"), F.sum("amount").alias("amount")
    )

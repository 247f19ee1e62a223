"""Queries that sync all snapshots and read the resulting current and history tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from bronzegate.functions.text import parse_day
from bronzegate.operators.lineage import (
    LINEAGE_COLUMNS,
    ORIGINAL_LINEAGE_COLUMNS,
    WRITTEN_RUN_ID_COLUMN,
)
from bronzegate.operators.snapshots import SnapshotSeries
from bronzegate.operators.versions import restore_as_of, version_intervals
from bronzegate.plans.nested_sync import NestedSync
from bronzegate.plans.provisioning import import_rows
from bronzegate.plans.snapshot_sync import SnapshotSync
from bronzegate.queries.inputs import Inputs
from bronzegate.runs import Run
from bronzegate.storage.tables import Lakehouse
from bronzegate.trade import OUTLETS, SALES

log = logging.getLogger(__name__)

# Sales on or after this date are still open to correction; earlier days are closed.
OPEN_SALES_FROM = date(2025, 3, 20)

# Exclusive business-time cutoff for the point-in-time restore of the outlets.
RESTORE_BEFORE = datetime(2025, 4, 4, tzinfo=UTC)


def iter_nightly_snapshots(
    inputs: Inputs, series: SnapshotSeries
) -> Iterator[tuple[Run, DataFrame]]:
    """Yield ``(run, snapshot)`` pairs in run order, skipping runs without a snapshot."""
    return (
        (run, series.snapshot(run.run_id))
        for run in inputs.runs()
        if run.run_id in series.run_ids
    )


def _sync_outlets(inputs: Inputs, lake: Lakehouse) -> SnapshotSync:
    series = inputs.outlet_snapshots()
    # Use one bucket per input partition so that no bucket is larger than an input split.
    sync = SnapshotSync(
        lake, OUTLETS.name, OUTLETS.key, buckets=series.rows.rdd.getNumPartitions()
    )
    for run, snapshot_df in iter_nightly_snapshots(inputs, series):
        log.info("run %s: %s", run.run_id, sync.run(run, snapshot_df))
    return sync


def _backfill_outlets(inputs: Inputs, lake: Lakehouse) -> SnapshotSync:
    sync = SnapshotSync(lake, OUTLETS.name, OUTLETS.key)
    sync.backfill(inputs.outlet_snapshots().rows, inputs.runs())
    return sync


def sync_outlets_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all snapshots and return the current outlets, each with the lineage of its latest change."""
    return (
        _sync_outlets(Inputs(spark, data_dir), Lakehouse.scratch(spark))
        .current.read()
        .drop(WRITTEN_RUN_ID_COLUMN)
    )


def sync_outlets_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior version of each updated or deleted outlet row, with its original and archiving lineage."""
    return (
        _sync_outlets(Inputs(spark, data_dir), Lakehouse.scratch(spark))
        .read_history()
        .drop(WRITTEN_RUN_ID_COLUMN)
    )


def sync_outlets_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop the last sync after archiving, retry it, then rerun it in full."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)

    def create_sync() -> SnapshotSync:
        return SnapshotSync(lake.reopened(), OUTLETS.name, OUTLETS.key)

    sync = create_sync()
    *earlier_snapshots, last_snapshot = iter_nightly_snapshots(
        inputs, inputs.outlet_snapshots()
    )
    for run, snapshot_df in earlier_snapshots:
        sync.run(run, snapshot_df)
    sync.archive(sync.prepare(*last_snapshot))
    for _ in range(2):
        sync = create_sync()
        log.info("restarted: %s", sync.run(*last_snapshot))
    return sync.read_versions().select(
        when(isnull("archived_run_id"), "current")
        .otherwise("history")
        .alias("location"),
        "outletref",
        "outletname",
        "written_run_id",
        "archived_run_id",
        "techoperationtype",
    )


def sync_owners_by_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current product owners, detecting changes only by the CRM's modification timestamp."""
    inputs = Inputs(spark, data_dir)
    series = inputs.owner_snapshots()
    sync = SnapshotSync(
        Lakehouse.scratch(spark), "owners", series.key, tracking="systemmodstamp"
    )
    for run, snapshot_df in iter_nightly_snapshots(inputs, series):
        log.info("run %s: %s", run.run_id, sync.run(run, snapshot_df))
    return sync.current.read().drop(WRITTEN_RUN_ID_COLUMN)


def sync_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync one nested record per product with all its owners, and return the owners in every record version."""
    inputs = Inputs(spark, data_dir)
    series = inputs.owner_snapshots()
    sync = NestedSync(
        Lakehouse.scratch(spark),
        "product_owners",
        parent="productref",
        member="id",
        column="owners",
    )
    for run, snapshot_df in iter_nightly_snapshots(inputs, series):
        log.info("run %s: %s", run.run_id, sync.run(run, snapshot_df))
    return sync.entries(
        sync.tables.read_versions(),
        WRITTEN_RUN_ID_COLUMN,
        "archived_run_id",
        "techoperationtype",
    )


def sync_sales_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source into the open days of the sales table by key and return it; closed days are unchanged."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    (table,) = import_rows(lake, {SALES: inputs.stored(SALES)})
    is_open = parse_day("day") >= OPEN_SALES_FROM
    sync = SnapshotSync(lake, SALES.name, SALES.key, allow_empty=True)
    log.info(
        "%s",
        sync.run(
            inputs.runs()[-1], inputs.source_sales().filter(is_open), scope=is_open
        ),
    )
    return table.read().drop(WRITTEN_RUN_ID_COLUMN)


def restore_outlets_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the outlets as of an earlier business time, using only the current and history tables."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    sync = _backfill_outlets(inputs, lake)
    runs = inputs.runs()
    current_df = sync.current.read()
    prior_run_ids = [run.run_id for run in runs if run.business_time < RESTORE_BEFORE]
    restored_table = lake.table("outlets_restored")
    restored_table.recreate(
        restore_as_of(current_df, sync.read_history(), prior_run_ids[-1])
        if prior_run_ids
        else current_df.limit(0)
    )
    return restored_table.read().select(*LINEAGE_COLUMNS, *OUTLETS.columns)


def outlet_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outlet version with its validity interval in business time (SCD Type 2)."""
    inputs = Inputs(spark, data_dir)
    sync = _backfill_outlets(inputs, Lakehouse.scratch(spark))
    return version_intervals(sync.read_versions(), OUTLETS.key, OUTLETS.columns)


def backfill_outlet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current and history outlet tables from all snapshots in one pass and return their union."""
    sync = _backfill_outlets(Inputs(spark, data_dir), Lakehouse.scratch(spark))
    current_df = sync.current.read().withColumn("location", lit("current"))
    history_df = sync.read_history().withColumnRenamed("run_id", "archived_run_id")
    history_df = history_df.withColumn("location", lit("history"))
    return current_df.unionByName(history_df, allowMissingColumns=True).select(
        "location",
        WRITTEN_RUN_ID_COLUMN,
        "archived_run_id",
        *LINEAGE_COLUMNS,
        "techoperationtype",
        *ORIGINAL_LINEAGE_COLUMNS,
        *OUTLETS.columns,
    )

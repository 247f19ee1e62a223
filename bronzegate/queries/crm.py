"""Nightly CRM sync over all landed responses, plus data quality reports on those responses."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from bronzegate.declarations import Entity
from bronzegate.operators.drift import detect_schema_drift
from bronzegate.operators.joins import union_all
from bronzegate.operators.lineage import WRITTEN_RUN_ID_COLUMN
from bronzegate.operators.nested_inference import (
    infer_path_types,
    collect_path_stats,
    parse_json_column,
)
from bronzegate.operators.records import explode_problems
from bronzegate.plans.entity_fetch import RESPONSES_TABLE, fetch_and_sync
from bronzegate.plans.entity_sync import (
    BUCKET_COLUMN,
    EntityFeed,
    EntitySync,
    SyncReport,
)
from bronzegate.plans.snapshot_sync import SnapshotSync
from bronzegate.queries.inputs import Inputs
from bronzegate.session import run_concurrently
from bronzegate.sources.clients import EntityClient
from bronzegate.sources.entity_responses import (
    SNAPSHOT_KEY,
    validate_snapshots,
    find_failed_attempts,
    find_invalid_values,
    read_elements,
    snapshot_elements,
)
from bronzegate.sources.recorded_service import (
    build_entity_recordings,
    make_replay_request_fn,
)
from bronzegate.storage.scratch import materialize
from bronzegate.storage.tables import Lakehouse
from bronzegate.trade import CONTACT, ENTITIES, ENTITIES_BY_SCHEMA, SALES_PLAN

log = logging.getLogger(__name__)

# After the initial load, only the current month's plans and all plans of one key account can still change.
OPEN_PLANS = replace(SALES_PLAN, scope="Period = {month} OR OwnerId = {owner}")
KEY_ACCOUNT = "C00004"

_ROW_COUNT_COLUMNS = ["current_rows", "history_rows"]


def _log_failures(report: SyncReport) -> None:
    if report.failures:
        log.warning("run %s: %s", report.run.run_id, "; ".join(report.failures))


def _count_tenant_rows(sync: EntitySync, run_id: int) -> DataFrame:
    """Materialize the current row counts per tenant and entity, tagged with the run ID."""
    counts = [
        feed.tenant_rows().withColumn("entity", lit(feed.entity.full_name))
        for feed in sync.feeds
    ]
    return materialize(
        union_all(counts).withColumn("run_id", lit(run_id).cast("bigint")), "table-rows"
    )


def _sync_entity(inputs: Inputs, entity: Entity) -> SnapshotSync:
    feed = EntityFeed(Lakehouse.scratch(inputs.spark), inputs.crm_responses(), entity)
    for run in inputs.runs():
        log.info("run %s: %s", run.run_id, feed.sync(run))
    return feed.tables


def sync_crm_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every entity for every run and return the outcome per tenant. A failed sync doesn't block the others."""
    inputs = Inputs(spark, data_dir)
    sync = EntitySync(Lakehouse.scratch(spark), inputs.crm_responses(), ENTITIES)
    for run in inputs.runs():
        _log_failures(sync.run(run))
    return sync.outcomes()


def fetch_and_sync_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run end to end against the recorded CRM and report each snapshot's status and failed attempts."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    client = EntityClient(
        make_replay_request_fn(), credentials=lambda: "", waits=(0, 0)
    )
    recordings = materialize(
        build_entity_recordings(inputs.crm_responses()), "recordings"
    )
    sync = EntitySync(lake, recordings, ENTITIES)
    row_counts = []
    for run in inputs.runs():
        _log_failures(
            fetch_and_sync(
                lake,
                run,
                ENTITIES,
                client,
                recordings.filter(col("run_id") == run.run_id),
            )
        )
        row_counts.append(_count_tenant_rows(sync, run.run_id))
    join_keys = [*SNAPSHOT_KEY, "entity"]
    causes = array_join(
        sort_array(collect_list(struct("attempt", "cause")))["cause"], ","
    )
    requests = (
        lake.table(RESPONSES_TABLE)
        .read()
        .groupBy(*join_keys)
        .agg(count("*").alias("requests"), causes.alias("causes"))
    )
    status = when(
        col("status").isin("fetch_failed", "synced"), col("status")
    ).otherwise("invalid")
    outcomes = sync.outcomes().select(*join_keys, status.alias("status"))
    return (
        outcomes.join(requests, join_keys)
        .join(union_all(row_counts), join_keys, "left")
        .fillna(0, _ROW_COUNT_COLUMNS)
    )


def sync_crm_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync schema-qualified entities, two of which share a name, and return each run's nested statistics."""
    inputs = Inputs(spark, data_dir)
    sync = EntitySync(
        Lakehouse.scratch(spark), inputs.crm_responses(), ENTITIES_BY_SCHEMA
    )
    row_counts = []
    for run in inputs.runs():
        _log_failures(sync.run(run))
        row_counts.append(_count_tenant_rows(sync, run.run_id))
    totals = (
        union_all(row_counts)
        .groupBy("run_id", "entity")
        .agg(*[F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS])
    )
    synced = (
        sync.outcomes().filter(col("status") == "synced").groupBy("run_id", "entity")
    )
    synced = synced.agg(F.sum("records").alias("records_count")).join(
        totals, ["run_id", "entity"], "left"
    )
    stats_df = (
        sync.statistics.read()
        if sync.statistics.exists()
        else spark.sql("SELECT 0L run_id, '' stats LIMIT 0")
    )
    return (
        synced.fillna(0, _ROW_COUNT_COLUMNS)
        .join(stats_df, "run_id")
        .select(
            "run_id",
            substring_index("entity", ".", 1).alias("schema_name"),
            substring_index("entity", ".", -1).alias("entity_name"),
            "records_count",
            *_ROW_COUNT_COLUMNS,
            "stats",
        )
    )


def sync_crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all runs and return every tenant's current contacts, each with the lineage of its latest change."""
    return (
        _sync_entity(Inputs(spark, data_dir), CONTACT)
        .current.read()
        .drop(WRITTEN_RUN_ID_COLUMN, BUCKET_COLUMN)
    )


def sync_crm_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all runs and return the previous version of every updated or deleted sales plan row."""
    return (
        _sync_entity(Inputs(spark, data_dir), SALES_PLAN)
        .read_history()
        .drop(WRITTEN_RUN_ID_COLUMN, BUCKET_COLUMN)
    )


def sync_configured_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync sales plans, limiting each run after the first to its configured scope, and return all row versions."""
    inputs = Inputs(spark, data_dir)
    sync = EntitySync(Lakehouse.scratch(spark), inputs.crm_responses(), [OPEN_PLANS])
    first_run, *later_runs = inputs.runs()
    _log_failures(sync.run(first_run))
    for run in later_runs:
        month = run.business_time.date().replace(day=1)
        _log_failures(
            sync.run(run, {OPEN_PLANS.name: {"month": month, "owner": KEY_ACCOUNT}})
        )
    versions = sync.feeds[0].tables.read_versions()
    return versions.select(
        "tenant_id",
        *OPEN_PLANS.columns,
        WRITTEN_RUN_ID_COLUMN,
        "archived_run_id",
        "techoperationtype",
    )


def infer_nested_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every JSON path in each entity's responses, to help declare its record path and fields."""
    path_types = infer_path_types(
        collect_path_stats(Inputs(spark, data_dir).crm_responses(), "body", ["entity"]),
        ["entity"],
    )
    return path_types.select("entity", "path", "inferred_type", "occurrences", "nulls")


def find_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find added, removed, restored, retyped or newly null JSON paths per tenant, to debug a rejected snapshot."""
    feed_key = ["tenant_id", "entity"]
    return detect_schema_drift(
        collect_path_stats(
            Inputs(spark, data_dir).crm_responses(), "body", [*feed_key, "run_id"]
        ),
        feed_key,
    )


def read_inferred_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every contact response with an inferred nested schema, for exploration without a declared one."""
    responses = (
        Inputs(spark, data_dir).crm_responses().filter(col("entity") == CONTACT.name)
    )
    return parse_json_column(
        responses.select("response_id", *SNAPSHOT_KEY, "attempt", "body"), "body"
    )


def report_crm_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fetch attempts that returned no record array, and whether a retry succeeded."""
    return find_failed_attempts(Inputs(spark, data_dir).crm_responses(), ENTITIES)


def check_record_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extra, missing, null and mistyped fields across all records of every snapshot, not just the first."""
    responses = Inputs(spark, data_dir).crm_responses()

    def find_violations(entity: Entity) -> DataFrame:
        elements = materialize(read_elements(responses, entity), "elements")
        invalid_elements = snapshot_elements(
            elements.filter(size("problems") > 0), validate_snapshots(elements, entity)
        )
        return explode_problems(
            invalid_elements, *SNAPSHOT_KEY, lit(entity.name).alias("entity")
        )

    return (
        union_all(
            run_concurrently(
                spark, [partial(find_violations, entity) for entity in ENTITIES]
            )
        )
        .filter(col("problem") != "not_object")
        .groupBy("run_id", "entity", "field", "problem")
        .agg(count("*").alias("records"), count_distinct("tenant_id").alias("tenants"))
    )


def locate_crm_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON path and raw text of each value that violates the declared schema, so tenants can fix it."""
    responses = Inputs(spark, data_dir).crm_responses()
    return union_all(
        [
            find_invalid_values(responses, entity).select(
                lit(entity.name).alias("entity"), "*"
            )
            for entity in ENTITIES
        ]
    )

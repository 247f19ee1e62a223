"""Nightly CRM sync: merge raw responses into tables for every configured entity and tenant.

Each entity has one table shared by all tenants, keyed by ``tenant_id`` and the entity's key. A run
syncs all tenants with a valid snapshot in one scoped merge, so the number of Spark jobs doesn't grow
with the tenant count. An invalid snapshot leaves that tenant's rows unchanged and doesn't block others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from bronzegate.declarations import Entity
from bronzegate.errors import RunFailedError
from bronzegate.functions.columns import quoted
from bronzegate.operators.changes import CHANGE, CHANGE_TYPE_BY_METRIC, upsert
from bronzegate.operators.joins import union_all
from bronzegate.operators.scopes import TemplateScope
from bronzegate.operators.statistics import to_load_stats, build_stats_documents
from bronzegate.plans.snapshot_sync import SnapshotSync, SyncCounts
from bronzegate.plans.statistics_log import publish_statistics
from bronzegate.runs import MAX_RUNS, Run
from bronzegate.session import run_concurrently
from bronzegate.sources.entity_responses import (
    SNAPSHOT_KEY,
    STATUSES,
    validate_snapshots,
    read_elements,
    snapshot_elements,
)
from bronzegate.storage.scratch import collect_bounded, materialize
from bronzegate.storage.tables import Lakehouse

# Pipeline step under which these syncs report their statistics.
STEP = "bronzeStg"

BUCKET_COLUMN = "tenant_bucket"

# Maps an entity's full name to the values of its scope placeholders for one run.
ScopeParameters = Mapping[str, Mapping[str, Any]]

_BUCKETS_PROPERTY = "tenant_buckets"
_OUTCOME_SCHEMA = (
    "run_id bigint, tenant_id bigint, entity string, status string, "
    "records bigint, inserted bigint, updated bigint, deleted bigint"
)


def build_entity_load_stats(
    responses: DataFrame, validation_df: DataFrame, entity: Entity
) -> DataFrame:
    """Build load statistics for each run with a valid snapshot. Timings include failed requests."""
    counts_df = (
        validation_df.filter(col("status") == "valid")
        .groupBy("run_id")
        .agg(F.sum("records").alias("records_count"))
    )
    timings_df = (
        responses.filter(col("entity") == entity.response_name)
        .groupBy("run_id")
        .agg(
            F.min("requested_at").alias("first_requested_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    source_columns = {"source_system": lit("crm"), "entity": lit(entity.name)}
    return to_load_stats(
        counts_df.join(timings_df, "run_id").withColumns(source_columns)
    )


class EntityFeed:
    """Syncs one entity's responses to its tables, fully validating them before any write."""

    def __init__(self, lake: Lakehouse, responses: DataFrame, entity: Entity):
        self.entity = entity
        self.responses = responses
        target_schema = lake.schema(entity.schema_name)
        partition_columns = [BUCKET_COLUMN] if entity.tenant_buckets else []
        key = [*partition_columns, "tenant_id", *(name.lower() for name in entity.key)]
        tracking = entity.tracking and entity.tracking.lower()
        self.tables = SnapshotSync(
            target_schema,
            entity.table_name,
            key,
            tracking=tracking,
            allow_empty=True,
            partition_by=partition_columns,
        )
        self.outcomes = target_schema.table(f"{entity.table_name}_outcomes")

    @cached_property
    def _elements(self) -> DataFrame:
        return materialize(read_elements(self.responses, self.entity), "elements")

    @cached_property
    def verdicts(self) -> DataFrame:
        return materialize(
            validate_snapshots(self._elements, self.entity), "snapshot-verdicts"
        )

    @cached_property
    def _tenants_by_status(self) -> list[Row]:
        return collect_bounded(
            self.verdicts.groupBy("run_id", "status").count(),
            MAX_RUNS * len(STATUSES),
            "verdicts",
        )

    @cached_property
    def loads(self) -> DataFrame:
        return materialize(
            build_entity_load_stats(self.responses, self.verdicts, self.entity),
            "entity-loads",
        )

    def tenants_by_status(self, run: Run) -> dict[str, int]:
        return {
            row.status: row["count"]
            for row in self._tenants_by_status
            if row.run_id == run.run_id
        }

    def sync(
        self,
        run: Run,
        parameters: Mapping[str, Any] | None = None,
        meanwhile: Sequence[Callable[[], object]] = (),
    ) -> SyncCounts:
        """Sync the run's valid snapshots, leaving other tenants' rows unchanged.

        The ``meanwhile`` tasks run concurrently with archiving. The entity's scope applies only when
        ``parameters`` are given. Each snapshot is validated as a whole; its out-of-scope records are then
        quarantined, and existing out-of-scope rows are left unchanged.
        """
        if not self.outcomes.exists():
            self.outcomes.declare(StructType.fromDDL(_OUTCOME_SCHEMA), ["run_id"])
        run_filter = col("run_id") == run.run_id
        valid_df = self.verdicts.filter(run_filter & (col("status") == "valid"))
        tenants_df = valid_df.select("tenant_id")
        records_df = snapshot_elements(self._elements.filter(run_filter), valid_df)
        snapshot_df = records_df.select("tenant_id", *map(quoted, self.entity.columns))
        if self.entity.tenant_buckets:
            snapshot_df = snapshot_df.withColumn(BUCKET_COLUMN, self._bucket())
        scopes = (
            [TemplateScope(self.entity.scope, parameters)]
            if self.entity.scope and parameters
            else []
        )
        pending = self.tables.prepare(
            run, snapshot_df, scope=[*scopes, tenants_df], check_scope=False
        )
        # Write outcomes before the merge, because a retry after it would find no changes to count.
        steps = [
            partial(step, pending)
            for step in (self.tables.set_aside, self.tables.archive)
        ]
        run_concurrently(
            tenants_df.sparkSession, [*steps, partial(self._log, run), *meanwhile]
        )
        self.tables.merge(pending)
        return pending.counts

    def _bucket(self) -> Column:
        """Return the tenant's hash bucket. The first run fixes the bucket count, as tenants must not change bucket."""
        table = self.outcomes
        if not table.get_property(_BUCKETS_PROPERTY):
            table.set_property(_BUCKETS_PROPERTY, str(self.entity.tenant_buckets))
        return pmod(
            xxhash64("tenant_id"), lit(int(table.get_property(_BUCKETS_PROPERTY)))
        ).cast("int")

    def tenant_rows(self) -> DataFrame:
        """Count ``current_rows`` and ``history_rows`` per tenant, omitting tenants with neither."""
        is_current = isnull("archived_run_id")
        return (
            self.tables.read_versions()
            .groupBy("tenant_id")
            .agg(
                count_if(is_current).alias("current_rows"),
                count_if(~is_current).alias("history_rows"),
            )
        )

    def _log(self, run: Run) -> None:
        """Write each tenant's outcome for the run, with null counts for failed tenants.

        Tenants synced by an earlier attempt of the same run keep that attempt's counts.
        """
        metric_names = ("inserted", "updated", "deleted")
        counts_df = (
            self.tables.changes.read()
            .groupBy("tenant_id")
            .agg(
                *[
                    count_if(col(CHANGE) == CHANGE_TYPE_BY_METRIC[name]).alias(name)
                    for name in metric_names
                ]
            )
        )
        is_valid = col("status") == "valid"
        outcomes_df = (
            self.verdicts.filter(col("run_id") == run.run_id)
            .join(counts_df, "tenant_id", "left")
            .select(
                *SNAPSHOT_KEY,
                lit(self.entity.full_name).alias("entity"),
                when(is_valid, "synced").otherwise(col("status")).alias("status"),
                *[
                    when(is_valid, coalesce(name, lit(0))).alias(name)
                    for name in ("records", *metric_names)
                ],
            )
        )
        if (str(run.run_id),) in self.outcomes.partitions():
            synced_df = self.outcomes.read().filter(
                (col("run_id") == run.run_id) & (col("status") == "synced")
            )
            outcomes_df = upsert(outcomes_df, synced_df, ["tenant_id"])
        self.outcomes.replace_partitions(outcomes_df)


@dataclass(frozen=True)
class SyncReport:
    """Result of a sync. ``tenants`` holds tenant counts by entity and status; tenant IDs are in the outcome tables."""

    run: Run
    tenants: dict[str, dict[str, int]]

    @property
    def failures(self) -> list[str]:
        return [
            f"{entity}: {status} for {count} tenants"
            for entity, status_counts in self.tenants.items()
            for status, count in sorted(status_counts.items())
            if status != "valid"
        ]

    def raise_for_failures(self) -> None:
        if self.failures:
            raise RunFailedError(self.run.run_id, self.failures)


class EntitySync:
    """Syncs the configured entities from ``responses``, which may cover one run or a backlog of runs.

    Statistics for entities without their own schema are reported under ``schema_name``.
    """

    def __init__(
        self,
        lake: Lakehouse,
        responses: DataFrame,
        entities: Sequence[Entity],
        schema_name: str = "sales",
    ):
        self.spark = lake.spark
        self.schema_name = schema_name
        self.feeds = [EntityFeed(lake, responses, entity) for entity in entities]
        self.statistics = lake.table("sync_statistics")

    def run(
        self, run: Run, scope_parameters: ScopeParameters | None = None
    ) -> SyncReport:
        """Sync all entities concurrently and publish one statistics row covering those that were synced.

        Rejected snapshots are listed in the report. An error in one entity doesn't block the others;
        errors are raised together after all entities finish.
        """
        volume_mb_by_feed: dict[EntityFeed, Decimal] = {}
        scope_parameters = scope_parameters or {}
        if unknown_entities := scope_parameters.keys() - {
            feed.entity.full_name for feed in self.feeds
        }:
            raise ValueError(
                f"there are scope parameters for {sorted(unknown_entities)}, but no such entities"
            )

        def sync_feed(feed: EntityFeed) -> None:
            feed.sync(
                run,
                scope_parameters.get(feed.entity.full_name),
                meanwhile=[feed.tables.stage.volume],
            )
            if feed.tenants_by_status(run).get("valid"):
                volume_mb_by_feed[feed] = feed.tables.stage.volume().megabytes(6)

        try:
            run_concurrently(
                self.spark, [partial(sync_feed, feed) for feed in self.feeds]
            )
        finally:
            if volume_mb_by_feed:
                publish_statistics(
                    self.statistics, self._statistics_row(run, volume_mb_by_feed)
                )
        return SyncReport(
            run,
            {feed.entity.full_name: feed.tenants_by_status(run) for feed in self.feeds},
        )

    def outcomes(self) -> DataFrame:
        """Return all synced and rejected outcomes, one row per run, tenant and entity."""
        return union_all([feed.outcomes.read() for feed in self.feeds])

    def _statistics_row(
        self, run: Run, volume_mb_by_feed: dict[EntityFeed, Decimal]
    ) -> DataFrame:
        stats_dfs = [
            feed.loads.withColumns(
                {
                    "volume_mb": lit(volume_mb_by_feed[feed]).cast("decimal(18,6)"),
                    "schema_name": lit(feed.entity.schema_name or self.schema_name),
                    "place": lit(index),
                }
            )
            for index, feed in enumerate(self.feeds)
            if feed in volume_mb_by_feed
        ]
        run_stats_df = union_all(stats_dfs).filter(col("run_id") == run.run_id)
        return build_stats_documents(
            run_stats_df.drop("duration_seconds"), [run], STEP, self.schema_name
        )

"""Sync a current-state table from full snapshots and archive the replaced rows in a history table.

Each table ``<name>`` has the companion tables ``<name>_stage`` (the latest snapshot), ``<name>_changes`` (the
keys it changed), ``<name>_quarantine`` (rows with a null or conflicting key) and ``<name>_history`` (the
pre-image of every updated or deleted row). Pre-images are archived before the merge. If a run fails
between those two steps, the next run first rolls back the pre-images of rows that are still current. A run
that fails at any point can therefore be safely retried or abandoned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from bronzegate.errors import SnapshotRejectedError
from bronzegate.functions.columns import total
from bronzegate.functions.fingerprints import DIGEST_COLUMNS, digest_columns
from bronzegate.operators.changes import (
    CHANGE,
    CHANGE_TYPE_BY_METRIC,
    DELETE,
    INSERT,
    NULL_KEY,
    REASON,
    UNCHANGED,
    UPDATE,
    ChangeSet,
    changed_bytes,
    compare_snapshot,
    empty_history,
    history_rows,
)
from bronzegate.operators.guards import DeleteGuard
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.lineage import (
    LINEAGE_COLUMNS,
    WRITTEN_RUN_ID_COLUMN,
    add_lineage,
    drop_lineage,
    is_written_by,
)
from bronzegate.operators.schemas import (
    project_to_schema,
    nullable,
    add_missing_columns,
)
from bronzegate.operators.scopes import Scope, split_by_scopes
from bronzegate.operators.snapshots import SnapshotSeries
from bronzegate.operators.timeline import spans
from bronzegate.operators.versions import union_versions, split_current_and_history
from bronzegate.plans.table_writes import (
    partitions_of,
    replace_run_rows,
    overwrite_staging_table,
    evolve_schema_and_align,
)
from bronzegate.runs import Run, create_runs_df
from bronzegate.session import run_concurrently
from bronzegate.storage.scratch import materialize, write_with_metrics
from bronzegate.storage.tables import BucketSpec, Lakehouse

OUT_OF_SCOPE = "OutOfScope"

_LAST_RUN_PROPERTY = "last_synced_run"
_OPEN_RUN_PROPERTY = "archived_by_open_run"
_SCHEMA_EVOLUTION_RUN_PROPERTY = "widened_by_run"


@dataclass(frozen=True)
class SyncCounts:
    """Metrics for one sync. ``staged_rows`` and ``null_key_rows`` count snapshot rows; the other fields count keys."""

    staged_rows: int
    null_key_rows: int
    conflict_keys: int
    inserted: int
    updated: int
    unchanged: int
    deleted: int


@dataclass(frozen=True)
class PendingSync:
    """A snapshot that has been staged and diffed, but not yet applied to the history or current table."""

    run: Run
    snapshot: DataFrame
    changes: ChangeSet
    # Rows outside the scope: ``out_of_scope`` holds the stored rows and ``strays`` the snapshot rows.
    out_of_scope: DataFrame
    strays: DataFrame | None
    widens: bool
    counts: SyncCounts


def _key_counts(key: Sequence[str]) -> dict[str, Column]:
    change = col(CHANGE)
    return {
        "null_key_rows": total(when(change == NULL_KEY, col("_snapshot_rows"))),
        **{
            name: count_if(change == change_type)
            for name, change_type in CHANGE_TYPE_BY_METRIC.items()
        },
        "stored_keys": count_if((col("_stored_rows") > 0) & (change != NULL_KEY)),
        "changed_bytes": changed_bytes(key),
        "repeated_keys": count_if(
            change.isin(INSERT, UPDATE) & (col("_snapshot_rows") > 1)
        ),
    }


class SnapshotSync:
    """Syncs snapshots into the table ``name`` by ``key``, creating it on the first run.

    With ``tracking``, only that column is used to detect updates to existing keys. An empty snapshot would
    delete every row, so it requires ``allow_empty``; a ``guard`` also rejects snapshots that delete too many keys.
    A snapshot that adds a column causes every row to be archived and rewritten. If the table is created
    with ``partition_by``, a run rewrites only the affected partitions. If it is created with
    ``buckets``, a run never shuffles the table and compares rows by their stored digests.

    Nested columns are supported. Column names must not start with an underscore or be ``run_id``.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        key: Sequence[str],
        *,
        tracking: str | None = None,
        allow_empty: bool = False,
        guard: DeleteGuard | None = None,
        partition_by: Sequence[str] | None = None,
        buckets: int | None = None,
    ):
        self.key = list(key)
        self.tracking = tracking
        self.allow_empty = allow_empty
        self.guard = guard
        self.partition_by = partition_by
        self.buckets = (
            BucketSpec(tuple(key), buckets, (*LINEAGE_COLUMNS, WRITTEN_RUN_ID_COLUMN))
            if buckets
            else None
        )
        self.current = lake.table(name)
        self.stage = lake.table(f"{name}_stage")
        self.changes = lake.table(f"{name}_changes")
        self.quarantine = lake.table(f"{name}_quarantine")
        self.history = lake.table(f"{name}_history")

    def run(
        self, run: Run, snapshot: DataFrame, scope: Scope | list[Scope] | None = None
    ) -> SyncCounts:
        """Sync one snapshot. Stored rows outside ``scope`` are never matched or deleted."""
        pending = self.prepare(run, snapshot, scope)
        run_concurrently(
            self.current.spark,
            [partial(self.set_aside, pending), partial(self.archive, pending)],
        )
        self.merge(pending)
        return pending.counts

    @property
    def last_run_id(self) -> int | None:
        """The ID of the last run whose merge completed."""
        run_id = (
            self.current.get_property(_LAST_RUN_PROPERTY)
            if self.current.exists()
            else None
        )
        return None if run_id is None else int(run_id)

    def prepare(
        self,
        run: Run,
        snapshot: DataFrame,
        scope: Scope | list[Scope] | None = None,
        check_scope: bool = True,
    ) -> PendingSync:
        """Stage the snapshot, diff it against the current table, and validate that it can be merged.

        Multiple scopes are combined with AND. A snapshot with out-of-scope rows is rejected. With ``check_scope=False``,
        rows that fail a predicate scope are quarantined instead, and the caller must enforce any DataFrame scopes.
        """
        scopes = scope if isinstance(scope, list) else [] if scope is None else [scope]
        if self.last_run_id is not None and run.run_id < self.last_run_id:
            raise self._refused(
                f"is older than that of run {self.last_run_id}, which it would undo"
            )
        if "run_id" in snapshot.columns:
            raise self._refused(
                "has a column run_id, which the history needs for itself"
            )
        staged_count = overwrite_staging_table(self.stage, snapshot, run)
        # Project to this snapshot's schema: the staging table retains fields of earlier, possibly rejected, snapshots.
        staged_df = project_to_schema(
            self.stage.read(), add_lineage(snapshot, run).schema
        )
        staged_out_of_scope_df = None
        if not staged_count and not self.allow_empty:
            raise self._refused("is empty")
        if (
            scopes
            and check_scope
            and not split_by_scopes(staged_df, scopes)[1].isEmpty()
        ):
            raise self._refused("has rows outside its scope")
        if not check_scope and (
            predicates := [s for s in scopes if not isinstance(s, DataFrame)]
        ):
            staged_df, staged_out_of_scope_df = split_by_scopes(staged_df, predicates)

        staged_df = staged_df.withColumn(
            WRITTEN_RUN_ID_COLUMN, lit(run.run_id).cast("bigint")
        )
        stored_df = staged_df.limit(0)
        evolves_schema = False
        num_buckets = self._stored_buckets()
        if self.current.exists():
            self._take_back_open_run()
            is_evolution_retry = self.current.get_property(
                _SCHEMA_EVOLUTION_RUN_PROPERTY
            ) == str(run.run_id)
            evolves_schema = (
                bool(self.current.missing_fields(drop_lineage(staged_df).schema))
                or is_evolution_retry
            )
            stored_df = add_missing_columns(
                self.current.read(digest=bool(num_buckets)), staged_df.schema
            )
        staged_df = add_missing_columns(
            staged_df, stored_df.drop(*DIGEST_COLUMNS).schema
        )
        needs_rewrite = ~is_written_by(run) if evolves_schema else None
        diff_df = compare_snapshot(
            split_by_scopes(stored_df, scopes)[0],
            staged_df,
            self.key,
            self.tracking,
            needs_rewrite,
            num_buckets,
        )
        is_changed = col(CHANGE) != UNCHANGED
        _, metrics = write_with_metrics(
            diff_df,
            lambda df: self.changes.recreate(df.filter(is_changed)),
            **_key_counts(self.key),
        )

        counts = SyncCounts(
            staged_count,
            metrics["null_key_rows"],
            **{name: metrics[name] for name in CHANGE_TYPE_BY_METRIC},
        )
        keyed_row_count = staged_count - counts.null_key_rows
        stored_key_count = metrics["stored_keys"]
        if self.guard and not self.guard.accepts(
            keyed_row_count, counts.deleted, stored_key_count
        ):
            raise self._refused(f"lacks {counts.deleted} of {stored_key_count} keys")
        # Rows outside a DataFrame scope of key columns never have a changed key, so the merge need not split on it.
        merge_scopes = [
            s
            for s in scopes
            if not isinstance(s, DataFrame) or not set(s.columns) <= set(self.key)
        ]
        in_scope_df, out_of_scope_df = split_by_scopes(
            stored_df.drop(*DIGEST_COLUMNS), merge_scopes
        )
        changes = ChangeSet(
            self.changes.read(),
            self.key,
            in_scope_df,
            staged_df,
            metrics["changed_bytes"],
            metrics["repeated_keys"] > 0,
            num_buckets,
        )
        return PendingSync(
            run,
            staged_df,
            changes,
            out_of_scope_df,
            staged_out_of_scope_df,
            evolves_schema,
            counts,
        )

    def _refused(self, reason: str) -> SnapshotRejectedError:
        return SnapshotRejectedError(f"{self.current.name}: the snapshot {reason}")

    def _stored_buckets(self) -> int | None:
        """Return the table's bucket count if its bucket key and digested columns match this sync, otherwise None."""
        if not self.current.exists():
            return None
        bucket_spec = self.current.declare(
            self.current.layout.schema, self.partition_by, self.buckets
        ).layout.buckets
        is_compatible = bucket_spec and (bucket_spec.key, bucket_spec.undigested) == (
            tuple(self.key),
            (*LINEAGE_COLUMNS, WRITTEN_RUN_ID_COLUMN),
        )
        return bucket_spec.count if is_compatible else None

    def _take_back_open_run(self) -> None:
        """Roll back rows that an unfinished run archived but never replaced. Some partitions may already be merged."""
        run_id = self.current.get_property(_OPEN_RUN_PROPERTY)
        if not run_id:
            return
        if self.history.exists():
            current_df = self.current.read()
            columns = [field.name for field in drop_lineage(current_df).schema]

            def add_digests(df: DataFrame) -> DataFrame:
                fields = [
                    field
                    for field in df.schema
                    if field.name in (*columns, WRITTEN_RUN_ID_COLUMN)
                ]
                return df.withColumns(dict(zip(DIGEST_COLUMNS, digest_columns(fields))))

            archived_df = add_digests(
                self.history.read().filter(col("run_id") == int(run_id))
            )
            replaced_df = skew_safe_join(
                archived_df,
                add_digests(current_df).select(*DIGEST_COLUMNS),
                DIGEST_COLUMNS,
                "anti",
            ).drop(*DIGEST_COLUMNS)
            self.history.replace_partitions(replaced_df, vacate=[(run_id,)])
        self.current.set_property(_OPEN_RUN_PROPERTY, "")

    def set_aside(self, pending: PendingSync) -> None:
        """Quarantine snapshot rows that have a null or conflicting key or are out of scope."""
        rejected_df = pending.changes.rejected().drop(WRITTEN_RUN_ID_COLUMN)
        known_empty = (
            pending.counts.null_key_rows + pending.counts.conflict_keys == 0
            and pending.strays is None
        )
        if pending.strays is not None:
            rejected_df = rejected_df.unionByName(
                pending.strays.withColumn(REASON, lit(OUT_OF_SCOPE)),
                allowMissingColumns=True,
            )
        replace_run_rows(
            self.quarantine, rejected_df, pending.run, known_empty=known_empty
        )

    def archive(self, pending: PendingSync) -> None:
        """Append to the history table the pre-image of every row that the merge will update or delete."""
        if not pending.counts.updated + pending.counts.deleted:
            return
        run = pending.run
        columns = drop_lineage(pending.snapshot).columns
        self.current.set_property(_OPEN_RUN_PROPERTY, str(run.run_id))
        history_df = history_rows(pending.changes.replaced(), run, columns)
        self.history.append(
            evolve_schema_and_align(self.history, history_df, ["run_id"])
        )

    def merge(self, pending: PendingSync) -> None:
        """Apply the changes to the current table. If it is partitioned, only affected partitions are rewritten."""
        if pending.widens:
            self.current.set_property(
                _SCHEMA_EVOLUTION_RUN_PROPERTY, str(pending.run.run_id)
            )
        self.current.declare(
            nullable(pending.snapshot.schema), self.partition_by, self.buckets
        )
        if pending.counts.inserted + pending.counts.updated + pending.counts.deleted:
            self._write(pending)
        self.current.set_properties(
            {_LAST_RUN_PROPERTY: str(pending.run.run_id), _OPEN_RUN_PROPERTY: ""}
        )

    def _write(self, pending: PendingSync) -> None:
        changes = pending.changes
        partition_columns = self.current.layout.partition_by
        merged_df = changes.merged().unionByName(pending.out_of_scope)
        is_bucketed = bool(changes.buckets)
        if not partition_columns:
            self.current.replace(merged_df, is_bucketed)
            return
        if set(partition_columns) <= set(self.key):
            changed_df = changes.keys.filter(col(CHANGE).isin(INSERT, UPDATE, DELETE))
        else:
            changed_df = changes.written().unionByName(changes.replaced().drop(CHANGE))
        affected_partitions = partitions_of(self.current, changed_df)
        self.current.replace_partitions(
            merged_df.filter(self.current.within(affected_partitions)),
            affected_partitions,
            is_bucketed,
        )

    def backfill(self, snapshots: DataFrame, runs: Sequence[Run]) -> None:
        """Build new current and history tables from a backlog of snapshots identified by ``run_id``.

        The result matches syncing each run in order, but each table is written only once.
        Nothing is staged, and ``tracking`` and ``guard`` are not supported.
        """
        if (
            self.tracking
            or self.guard
            or (self.current.exists() and not self.current.read().isEmpty())
        ):
            raise ValueError(
                f"{self.current.name}: a backfill needs a new table that compares whole rows"
            )
        series = SnapshotSeries(snapshots, self.key)
        spark = self.current.spark

        def write_versions() -> None:
            current_df, history_df = split_current_and_history(
                materialize(spans(series), "versions"), series.columns, runs
            )
            self.history.replace_partitions(
                evolve_schema_and_align(self.history, history_df, ["run_id"])
            )
            self.current.declare(
                nullable(current_df.schema), self.partition_by, self.buckets
            )
            self.current.replace(evolve_schema_and_align(self.current, current_df))

        def write_quarantine() -> None:
            rejected_df = (
                create_runs_df(spark, runs)
                .select("run_id", *LINEAGE_COLUMNS)
                .join(series.rejected(), "run_id")
            )
            self.quarantine.replace_partitions(
                evolve_schema_and_align(self.quarantine, rejected_df, ["run_id"])
            )

        run_concurrently(spark, [write_versions, write_quarantine])
        if series.run_ids:
            self.current.set_property(_LAST_RUN_PROPERTY, str(series.run_ids[-1]))

    def read_history(self) -> DataFrame:
        """Return the history table, or an empty DataFrame with the history schema if nothing has been archived."""
        return (
            self.history.read()
            if self.history.exists()
            else empty_history(self.current.read())
        )

    def read_versions(self) -> DataFrame:
        """Return the union of the current and archived rows. See ``union_versions``."""
        return union_versions(self.current.read(), self.read_history())

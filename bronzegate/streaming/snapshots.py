"""Streaming jobs that maintain keyed tables from ordered full snapshots or out-of-order record versions."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from bronzegate.functions.columns import has_null
from bronzegate.operators.changes import latest_per_key
from bronzegate.plans.snapshot_sync import SnapshotSync
from bronzegate.plans.table_writes import evolve_schema_and_align
from bronzegate.runs import Run
from bronzegate.session import run_concurrently
from bronzegate.storage.tables import Lakehouse, Table
from bronzegate.streaming.jobs import StreamJob, with_batch_id

log = logging.getLogger(__name__)

_BATCH_START_PROPERTY = "batch_and_last_synced_run"
_COMPACTED_BATCH_ID = -1


class SnapshotStream(StreamJob):
    """Sync snapshots that arrive in run order and may each span several micro-batches.

    Rows are staged in an inbox table until a later run shows that their snapshot is complete, so a partial
    snapshot never causes deletes. ``runs`` is called when a snapshot is ready to sync and returns the runs
    known at that point.

    Late rows, which arrive after their run or a later one was synced, can no longer be merged. They are
    written to ``<name>_late`` and a warning is logged.
    """

    def __init__(
        self, lake: Lakehouse, sync: SnapshotSync, runs: Callable[[], Sequence[Run]]
    ):
        super().__init__(lake, sync.current.name)
        self.sync = sync
        self.runs = runs
        self.inbox = lake.table(f"{self.name}_inbox")
        self.late = lake.table(f"{self.name}_late")

    def start(self, snapshots_df: DataFrame) -> list[StreamingQuery]:
        return [self._each_batch(snapshots_df, self._apply)]

    def finish(self) -> None:
        """Sync all staged snapshots, including the last one. Call only after the input has ended."""
        self._sync(self._waiting())

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        df = evolve_schema_and_align(
            self.inbox, with_batch_id(batch_df, batch_id), ["run_id", "batch_id"]
        )
        if (synced_run_id := self._synced_before(batch_id)) is not None:
            late_df = df.filter(col("run_id") <= synced_run_id)
            df = df.filter(col("run_id") > synced_run_id)
            if not late_df.isEmpty():
                self.late.replace_partitions(
                    evolve_schema_and_align(self.late, late_df, ["batch_id"])
                )
                log.warning(
                    "%s: rows came after run %s was synced, and are in %s",
                    self.name,
                    synced_run_id,
                    self.late.name,
                )
        self.inbox.replace_partitions(df)
        self._sync(self._waiting()[:-1])

    def _synced_before(self, batch_id: int) -> int | None:
        """Return the last run ID synced before this batch's first attempt, ignoring runs that attempt synced."""
        stored_batch_id, run_id = json.loads(
            self.inbox.get_property(_BATCH_START_PROPERTY) or "[null, null]"
        )
        if stored_batch_id != batch_id:
            run_id = self.sync.last_run_id
            self.inbox.set_property(
                _BATCH_START_PROPERTY, json.dumps([batch_id, run_id])
            )
        return run_id

    def _waiting(self) -> list[int]:
        return sorted({int(run_id) for run_id, _ in self.inbox.partitions()})

    def _sync(self, run_ids: Sequence[int]) -> None:
        runs_by_id = {run.run_id: run for run in self.runs()} if run_ids else {}
        for run_id in run_ids:
            # A replayed batch can restage part of a snapshot that has already been synced.
            if self.sync.last_run_id is None or run_id > self.sync.last_run_id:
                snapshot_df = (
                    self.inbox.read()
                    .filter(col("run_id") == run_id)
                    .drop("run_id", "batch_id")
                )
                self.sync.run(runs_by_id[run_id], snapshot_df)
            self.inbox.drop_partitions(
                part for part in self.inbox.partitions() if int(part[0]) == run_id
            )


class LatestVersions(StreamJob):
    """Keep the latest row per key according to ``order``, and quarantine rows with a null key.

    Each micro-batch is deduplicated and written to its own partition, and reads deduplicate across partitions.
    Every ``compact_every`` batches the partitions are compacted into one. Selecting the latest row is
    idempotent, so replaying a batch or a compaction is safe.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        key: Sequence[str],
        order: Sequence[str],
        compact_every: int = 32,
    ):
        super().__init__(lake, name)
        self.key = key
        self.order = order
        self.compact_every = compact_every
        self.table = lake.table(name)
        self.quarantine = lake.table(f"{name}_quarantine")

    def start(self, versions_df: DataFrame) -> list[StreamingQuery]:
        return [self._each_batch(versions_df, self._apply)]

    def _latest(self, df: DataFrame) -> DataFrame:
        # Break ties on the remaining columns so the result doesn't depend on batch boundaries.
        return latest_per_key(
            df, self.key, list(dict.fromkeys([*self.order, *df.columns]))
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(table: Table, df: DataFrame) -> None:
            table.replace_partitions(
                evolve_schema_and_align(
                    table, with_batch_id(df, batch_id), ["batch_id"]
                )
            )

        null_key_df = batch_df.filter(has_null(self.key))
        latest_df = self._latest(batch_df.filter(~has_null(self.key)))
        run_concurrently(
            self.lake.spark,
            [
                partial(write_batch, self.quarantine, null_key_df),
                partial(write_batch, self.table, latest_df),
            ],
        )
        uncompacted_partitions = [
            part
            for part in self.table.partitions()
            if int(part[0]) != _COMPACTED_BATCH_ID
        ]
        if len(uncompacted_partitions) >= self.compact_every:
            self.table.replace_partitions(
                with_batch_id(self.read(), _COMPACTED_BATCH_ID)
            )
            self.table.drop_partitions(uncompacted_partitions)

    def read(self) -> DataFrame:
        return self._latest(self.table.read().drop("batch_id"))

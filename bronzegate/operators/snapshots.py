"""Model a series of full snapshots and diff consecutive snapshots across all runs in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, get, lit, struct, unhex, when

from bronzegate.functions.columns import has_null
from bronzegate.functions.fingerprints import safe_hash
from bronzegate.operators.changes import (
    CONFLICT,
    DELETE,
    INSERT,
    NULL_KEY,
    REASON,
    UPDATE,
)
from bronzegate.operators.joins import join_materialized_lookup
from bronzegate.runs import MAX_RUNS
from bronzegate.storage.scratch import collect_bounded, create_small_df


@dataclass(frozen=True)
class SnapshotSeries:
    """Business rows tagged with a ``run_id``. Each run's rows form one snapshot; an empty run has no snapshot."""

    rows: DataFrame
    key: Sequence[str]

    @cached_property
    def columns(self) -> list[str]:
        return [name for name in self.rows.columns if name != "run_id"]

    @cached_property
    def run_ids(self) -> list[int]:
        return sorted(
            row.run_id
            for row in collect_bounded(
                self.rows.select("run_id").distinct(), MAX_RUNS, "runs"
            )
        )

    def snapshot(self, run_id: int) -> DataFrame:
        return self.rows.filter(col("run_id") == run_id).drop("run_id")

    def last(self) -> DataFrame:
        return (
            self.snapshot(self.run_ids[-1])
            if self.run_ids
            else self.rows.drop("run_id")
        )

    def last_clean(self) -> DataFrame:
        """Return the latest snapshot deduplicated by key, excluding null keys and keys with conflicting rows."""
        row = struct(*self.columns)
        grouped_by_key = self.last().filter(~has_null(self.key)).groupBy(*self.key)
        bounds_df = grouped_by_key.agg(
            F.min(row).alias("least"), F.max(row).alias("greatest")
        )
        return bounds_df.filter(col("least") == col("greatest")).select("least.*")

    def rejected(self) -> DataFrame:
        """Return the rows a sync cannot merge, with the ``REASON``: a null key or a key with conflicting rows."""
        run_key = ["run_id", *self.key]
        has_conflict = F.min(self.fingerprint()) != F.max(self.fingerprint())
        reasons_df = self.rows.groupBy(*run_key).agg(
            when(has_null(self.key), NULL_KEY)
            .when(has_conflict, CONFLICT)
            .alias(REASON)
        )
        return join_materialized_lookup(
            self.rows, reasons_df.dropna(subset=REASON), run_key, "inner"
        )

    def fingerprint(self) -> Column:
        """Return a 32-byte row hash, so that comparisons only need to shuffle keys and hashes."""
        return unhex(safe_hash(self.rows.schema[name] for name in self.columns))

    def _broadcast(self, rows: Sequence[Sequence[object]], schema: str) -> DataFrame:
        return broadcast(create_small_df(self.rows.sparkSession, rows, schema))

    def numbered(self) -> DataFrame:
        """Return the rows with a ``turn`` column holding their snapshot's zero-based index in the series."""
        return self.rows.join(
            self._broadcast(list(enumerate(self.run_ids)), "turn int, run_id bigint"),
            "run_id",
        )

    def run_at(self, snapshot_index: Column) -> Column:
        """Return the run ID of the snapshot at the given index."""
        return get(lit(self.run_ids).cast("array<bigint>"), snapshot_index)

    def pairs(self, row_image: Column) -> DataFrame:
        """Pair each non-null key's ``row_image`` value in each snapshot with its value in the previous snapshot.

        ``old`` and ``new`` are the before and after images, ``in_old`` and ``in_new`` flag where the key is present,
        and ``old_conflict`` and ``new_conflict`` flag where it has multiple distinct non-null images.
        """
        run_pairs = [
            (run_id, current_id, previous_id)
            for previous_id, current_id in pairwise(self.run_ids)
            for run_id in (previous_id, current_id)
        ]
        images_df = self.rows.filter(~has_null(self.key)).select(
            col("run_id").alias("taken_in"), *self.key, row_image.alias("image")
        )
        paired_df = images_df.join(
            self._broadcast(
                run_pairs, "taken_in bigint, run_id bigint, previous_run_id bigint"
            ),
            "taken_in",
        )
        aggregates = []
        for side, run_id_column in (("old", "previous_run_id"), ("new", "run_id")):
            in_snapshot = col("taken_in") == col(run_id_column)
            side_image = when(in_snapshot, col("image"))
            aggregates += [
                bool_or(in_snapshot).alias(f"in_{side}"),
                F.max(side_image).alias(side),
                (~F.min(side_image).eqNullSafe(F.max(side_image))).alias(
                    f"{side}_conflict"
                ),
            ]
        return paired_df.groupBy("run_id", "previous_run_id", *self.key).agg(
            *aggregates
        )

    def changed_keys(self) -> DataFrame:
        """Return the keys that were inserted, updated, deleted or in conflict between consecutive snapshots."""
        change_type = (
            when(col("old_conflict") | col("new_conflict"), CONFLICT)
            .when(~col("in_old"), INSERT)
            .when(~col("in_new"), DELETE)
            .when(col("old") != col("new"), UPDATE)
        )
        changes_df = self.pairs(self.fingerprint()).select(
            "run_id", "previous_run_id", *self.key, change_type.alias("change_type")
        )
        return changes_df.filter(col("change_type").isNotNull())

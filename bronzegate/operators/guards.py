"""Reject truncated snapshots before a merge treats their missing keys as deletes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, max_by

from bronzegate.functions.columns import has_null
from bronzegate.operators.snapshots import SnapshotSeries
from bronzegate.runs import MAX_RUNS
from bronzegate.storage.scratch import collect_bounded, materialize


class GuardResult(NamedTuple):
    run_id: int
    baseline_run_id: int | None
    key_count: int
    absent_keys: int
    new_keys: int
    accepted: bool


@dataclass(frozen=True)
class DeleteGuard:
    """Accepts a snapshot if it has at least one key and is missing at most ``max_share`` of the baseline keys."""

    max_share: Fraction = Fraction(1, 10)

    def accepts(self, key_count: int, missing_count: int, baseline_count: int) -> bool:
        return key_count > 0 and missing_count <= self.max_share * baseline_count

    def assess(
        self, series: SnapshotSeries, run_ids: Sequence[int]
    ) -> Iterator[GuardResult]:
        """Validate the runs in order, comparing each run's keys with those of the last accepted run.

        A single job compares every run with the previous one. Only a run after a rejected run needs an extra job.
        """
        keys = (
            series.rows.filter(~has_null(series.key))
            .select("run_id", *series.key)
            .distinct()
        )
        # Sort by run so that data skipping limits a comparison of two runs to their own keys.
        keys = materialize(keys.sortWithinPartitions("run_id"), "snapshot-keys")
        overlaps = {
            row["run_id"]: row
            for row in collect_bounded(
                _compute_key_overlaps(keys, series.key), MAX_RUNS, "runs"
            )
        }
        baseline_run_id, baseline_count = None, 0
        for run_id in run_ids:
            _, key_count, previous_run_id, overlap_count = overlaps.get(
                run_id, (run_id, 0, None, 0)
            )
            if baseline_run_id is None:
                overlap_count = 0
            elif key_count and previous_run_id != baseline_run_id:
                compared_keys = keys.filter(col("run_id").isin(run_id, baseline_run_id))
                overlap_count = (
                    compared_keys.groupBy(*series.key)
                    .agg(count("*").alias("_runs"))
                    .filter("_runs = 2")
                    .count()
                )
            missing_count = baseline_count - overlap_count
            accepted = self.accepts(key_count, missing_count, baseline_count)
            yield GuardResult(
                run_id,
                baseline_run_id,
                key_count,
                missing_count,
                key_count - overlap_count,
                accepted,
            )
            if accepted:
                baseline_run_id = run_id
                baseline_count = key_count


def _compute_key_overlaps(keys: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each run's key count, the latest earlier run that shares keys with it, and the number they share."""
    previous_run_id = lag("run_id").over(
        Window.partitionBy(*key_columns).orderBy("run_id")
    )
    run_pair_counts = (
        keys.select("run_id", previous_run_id.alias("previous"))
        .groupBy("run_id", "previous")
        .count()
    )
    overlap_count = coalesce(max_by("count", "previous"), lit(0))
    return run_pair_counts.groupBy("run_id").agg(
        F.sum("count"), F.max("previous"), overlap_count
    )

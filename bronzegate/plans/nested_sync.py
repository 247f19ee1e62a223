"""Sync flat snapshots into one nested record per parent, such as a product with all its owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    isnull,
    map_from_entries,
    struct,
    when,
)

from bronzegate.functions.columns import quoted
from bronzegate.functions.fingerprints import digest_columns
from bronzegate.operators.changes import CONFLICT, NULL_KEY, REASON
from bronzegate.operators.joins import skew_safe_join
from bronzegate.plans.snapshot_sync import SnapshotSync, SyncCounts
from bronzegate.plans.table_writes import replace_run_rows
from bronzegate.runs import Run
from bronzegate.storage.scratch import materialize_counting
from bronzegate.storage.tables import Lakehouse


class NestedSync:
    """Syncs records keyed by ``parent``, where ``column`` maps each ``member`` ID to a struct of its other columns.

    A record is archived when any nested value changes; entry order is ignored. Exact duplicates are dropped. Rows with
    conflicting values for one ID, or with a null ID or parent, are treated as absent and written to ``<name>_rejects``.
    Each record is a single value, so all members of a parent must fit in one task's memory.
    """

    def __init__(
        self, lake: Lakehouse, name: str, parent: str, member: str, column: str
    ):
        self.parent = parent
        self.member = member
        self.column = column
        self.tables = SnapshotSync(lake, name, [parent], allow_empty=True)
        self.rejects = lake.table(f"{name}_rejects")

    def nest(self, df: DataFrame) -> DataFrame:
        """Aggregate rows into one nested record per parent. ``df`` must be unique by member."""
        values = struct(
            *[
                quoted(name)
                for name in df.columns
                if name not in (self.parent, self.member)
            ]
        )
        entries = collect_list(struct(quoted(self.member), values))
        return df.groupBy(quoted(self.parent)).agg(
            map_from_entries(entries).alias(self.column)
        )

    def run(self, run: Run, snapshot_df: DataFrame) -> SyncCounts | None:
        """Sync one snapshot. If it has no valid records and the table exists, skip it to avoid emptying the table."""
        first_hash, second_hash = digest_columns(snapshot_df.schema)
        reject_reason = (
            when(isnull(quoted(self.member)), NULL_KEY)
            .when(
                (F.min(first_hash) != F.max(first_hash))
                | (F.min(second_hash) != F.max(second_hash)),
                CONFLICT,
            )
            .when(count(quoted(self.parent)) == 0, NULL_KEY)
        )
        members_df = snapshot_df.groupBy(quoted(self.member)).agg(
            reject_reason.alias(REASON)
        )
        members_df, valid_count = materialize_counting(
            members_df, "members", isnull(REASON)
        )
        invalid_members_df = members_df.dropna(subset=REASON)
        replace_run_rows(
            self.rejects,
            skew_safe_join(snapshot_df, invalid_members_df, [self.member], "inner"),
            run,
        )
        if not valid_count and self.tables.current.exists():
            return None
        valid_df = skew_safe_join(
            snapshot_df, invalid_members_df, [self.member], "anti"
        ).dropDuplicates([self.member])
        return self.tables.run(run, self.nest(valid_df))

    def entries(self, nested_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Explode nested records into one row per entry, with the parent, member, ``extra_columns`` and values."""
        entry = explode(quoted(self.column)).alias(self.member, "_values")
        column_names = [
            quoted(self.parent),
            quoted(self.member),
            *map(quoted, extra_columns),
        ]
        return nested_df.select("*", entry).select(*column_names, "_values.*")

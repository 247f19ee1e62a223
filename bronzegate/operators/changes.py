"""Change data capture: diff a full snapshot against the current table to derive the merged and history tables.

Both sides are projected to keys and digests, unioned and aggregated by key. This takes one shuffle, and
partial aggregation collapses a hot key, such as the null key of a broken extract, before it.
Full rows are then fetched only for the changed keys. A bucketed table is not shuffled at all:
the snapshot's keys are repartitioned to match its buckets, and its digests are read rather than computed.

Internal columns start with an underscore, so business columns may have any other name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from bronzegate.functions.columns import has_null, quoted, total
from bronzegate.functions.fingerprints import (
    DIGEST_COLUMNS,
    digest_columns,
    concat_values,
)
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.lineage import (
    LINEAGE_COLUMNS,
    ORIGINAL_LINEAGE_COLUMNS,
    WRITTEN_RUN_ID_COLUMN,
    lineage_literals,
    drop_lineage,
)
from bronzegate.runs import Run

INSERT = "Insert"
UPDATE = "Update"
DELETE = "Delete"
UNCHANGED = "Unchanged"

# Column names for a key's change type and a row's rejection reason.
CHANGE, REASON = "_change", "_reason"

# Change types for keys that can't be merged: their snapshot rows are rejected and their stored rows are kept.
NULL_KEY, CONFLICT = "NullKey", "Conflict"

# Maps each key count reported by a sync to the change type it counts.
CHANGE_TYPE_BY_METRIC = {
    "conflict_keys": CONFLICT,
    "inserted": INSERT,
    "updated": UPDATE,
    "unchanged": UNCHANGED,
    "deleted": DELETE,
}

MAX_BROADCAST_BYTES = 32 * 2**20

# Upper bound on Spark's per-field overhead in a broadcast row, excluding the field's text.
_BYTES_PER_FIELD = 32


def compare_snapshot(
    current: DataFrame,
    snapshot: DataFrame,
    key_columns: Sequence[str],
    tracking_column: str | None = None,
    force_update: Column | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Return one row per key on either side, with its ``CHANGE``, ``_stored_rows`` and ``_snapshot_rows``.

    Both DataFrames must have lineage and the same business columns. Identical snapshot rows are not a
    conflict. A stored key is updated if any business column differs under null-safe equality or, given a
    ``tracking_column``, only if that column differs. It is also updated if it has duplicate stored rows,
    or if its stored row matches ``force_update``. If the number of ``buckets`` is given, ``current``
    must include its digest columns.
    """
    quoted_keys = [quoted(name) for name in key_columns]
    row_digest = digest_columns(
        field
        for field in drop_lineage(snapshot).schema
        if field.name not in key_columns
    )
    new_digest = (
        digest_columns([snapshot.schema[tracking_column]])
        if tracking_column
        else row_digest
    )
    old_digest = (
        list(map(col, DIGEST_COLUMNS))
        if buckets and not tracking_column
        else new_digest
    )
    is_forced = lit(False) if force_update is None else force_update

    def alias_digest(prefix: str, digest_parts: Sequence[Column]) -> list[Column]:
        return [
            part.alias(f"{prefix}{index}") for index, part in enumerate(digest_parts)
        ]

    stored = current.select(
        *quoted_keys, *alias_digest("_old", old_digest), is_forced.alias("_forced")
    )
    incoming = snapshot.select(
        *quoted_keys,
        *alias_digest("_new", new_digest),
        *(alias_digest("_row", row_digest) if tracking_column else []),
    )
    row_prefix = "_row" if tracking_column else "_new"
    stored_aggs = [
        "count(_old0) _stored_rows",
        "struct(max(_old0) a, max(_old1) b) _old",
        "any(_forced) _rewritten",
    ]
    incoming_aggs = [
        "count(_new0) _snapshot_rows",
        "struct(max(_new0) a, max(_new1) b) _new",
    ]
    incoming_aggs.append(
        f"min({row_prefix}0) != max({row_prefix}0) OR min({row_prefix}1) != max({row_prefix}1) _conflict"
    )

    def aggregate_by_key(df: DataFrame, aggregates: Sequence[str]) -> DataFrame:
        return df.groupBy(*quoted_keys).agg(*map(expr, aggregates))

    if buckets:
        # Both sides are aggregated to one row per key, so the join has no hot keys.
        repartitioned = aggregate_by_key(incoming, incoming_aggs).repartition(
            buckets, *quoted_keys
        )
        per_key = (
            aggregate_by_key(stored, stored_aggs)
            .join(repartitioned, list(key_columns), "full")
            .fillna(0, ["_stored_rows", "_snapshot_rows"])
        )
    else:
        per_key = aggregate_by_key(
            stored.unionByName(incoming, allowMissingColumns=True),
            stored_aggs + incoming_aggs,
        )
    change_type = (
        when(has_null(key_columns), NULL_KEY)
        .when(col("_conflict"), CONFLICT)
        .when(col("_stored_rows") == 0, INSERT)
        .when(col("_snapshot_rows") == 0, DELETE)
        .when(expr("_rewritten OR _stored_rows > 1 OR _old != _new"), UPDATE)
        .otherwise(UNCHANGED)
    )
    return per_key.select(
        *quoted_keys, change_type.alias(CHANGE), "_stored_rows", "_snapshot_rows"
    )


def changed_bytes(key_columns: Sequence[str]) -> Column:
    """Return an aggregate over ``compare_snapshot`` output that estimates the size of the keys ``ChangeSet`` joins."""
    row_bytes = octet_length(
        concat_values([col(quoted(name)) for name in key_columns])
    ) + _BYTES_PER_FIELD * (len(key_columns) + 1)
    return total(when(col(CHANGE) != UNCHANGED, row_bytes))


@dataclass(frozen=True)
class ChangeSet:
    """Derives the rows to keep, archive, write and reject from the inputs and output of ``compare_snapshot``.

    ``keys`` is that output and may omit unchanged keys. Given ``changed_bytes``, as measured by the aggregate of
    the same name, a small change set is broadcast and neither side is shuffled. Written rows only need a shuffle
    if the snapshot has duplicates of them (``repeats``). For a table with ``buckets``, stored rows are never
    shuffled regardless of the size of the change, and the merged rows are partitioned by bucket.
    """

    keys: DataFrame
    key: Sequence[str]
    current: DataFrame
    snapshot: DataFrame
    changed_bytes: int | None = None
    repeats: bool = True
    buckets: int | None = None

    @property
    def _is_small(self) -> bool:
        return (
            self.changed_bytes is not None and self.changed_bytes <= MAX_BROADCAST_BYTES
        )

    def _keys_with(self, change_types: Sequence[str]) -> DataFrame:
        return self.keys.filter(col(CHANGE).isin(*change_types)).select(
            *map(quoted, self.key), CHANGE
        )

    def _rows_of(
        self, df: DataFrame, change_types: Sequence[str], how: str
    ) -> DataFrame:
        lookup = self._keys_with(change_types)
        return skew_safe_join(
            df, broadcast(lookup) if self._is_small else lookup, self.key, how
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, *map(quoted, self.key))

    def _by_bucket(self, how: str) -> DataFrame:
        # These keys are never null, and only a plain equi-join can use the table's bucketing.
        return self.current.join(
            self._dealt(self._keys_with([UPDATE, DELETE])).hint("merge"),
            list(self.key),
            how,
        )

    def replaced(self) -> DataFrame:
        """Return the stored rows that are updated or deleted, with their ``CHANGE``."""
        if self.buckets and not self._is_small:
            return self._by_bucket("inner")
        return self._rows_of(self.current, [UPDATE, DELETE], "inner")

    def written(self) -> DataFrame:
        """Return the snapshot rows that are inserted or replace stored rows."""
        upserts = self._rows_of(self.snapshot, [INSERT, UPDATE], "semi")
        return upserts.dropDuplicates(list(self.key)) if self.repeats else upserts

    def merged(self) -> DataFrame:
        """Return the table after the merge. Untouched rows keep their existing lineage."""
        if self.buckets:
            return self._by_bucket("anti").unionByName(self._dealt(self.written()))
        return self._rows_of(self.current, [UPDATE, DELETE], "anti").unionByName(
            self.written()
        )

    def rejected(self) -> DataFrame:
        """Return the snapshot rows that can't be merged, with the ``REASON``."""
        return self._rows_of(
            self.snapshot, [NULL_KEY, CONFLICT], "inner"
        ).withColumnRenamed(CHANGE, REASON)


def _to_history_schema(
    df: DataFrame,
    run_id: Column,
    lineage: Sequence[Column],
    operation: Column,
    columns: Sequence[str],
) -> DataFrame:
    return df.select(
        run_id.cast("bigint").alias("run_id"),
        *lineage,
        operation.cast("string").alias("techoperationtype"),
        *[
            col(name).alias(original)
            for name, original in zip(LINEAGE_COLUMNS, ORIGINAL_LINEAGE_COLUMNS)
        ],
        *map(quoted, columns),
        WRITTEN_RUN_ID_COLUMN,
    )


def history_rows(replaced: DataFrame, run: Run, columns: Sequence[str]) -> DataFrame:
    """Convert replaced rows to history rows: the archiving run's lineage, the operation, then the original row."""
    return _to_history_schema(
        replaced, lit(run.run_id), lineage_literals(run), col(CHANGE), columns
    )


def empty_history(current: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the history schema of the current table."""
    columns = drop_lineage(current).columns
    return _to_history_schema(
        current.limit(0),
        lit(None),
        [col(name) for name in LINEAGE_COLUMNS],
        lit(None),
        columns,
    )


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    latest_row = max_by(
        struct(*map(quoted, df.columns)), struct(*map(quoted, order_by))
    )
    return (
        df.groupBy(*map(quoted, key_columns))
        .agg(latest_row.alias("_winner"))
        .select("_winner.*")
    )


def upsert(
    current: DataFrame, updates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Insert ``updates``, which must be unique by key, replacing all stored rows with the same keys."""
    return skew_safe_join(
        current, updates.select(*map(quoted, key_columns)), key_columns, "anti"
    ).unionByName(updates)

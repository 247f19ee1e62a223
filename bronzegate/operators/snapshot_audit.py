"""Audit a source from its snapshots: updates, missed changes, and keys that reappear or are replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from bronzegate.functions.columns import has_null
from bronzegate.functions.fingerprints import concat_values
from bronzegate.operators.graphs import resolve_chains
from bronzegate.operators.joins import join_materialized_lookup
from bronzegate.operators.snapshots import SnapshotSeries
from bronzegate.storage.scratch import materialize


def find_updates(series: SnapshotSeries) -> DataFrame:
    """Return the ``old`` and ``new`` row of each non-conflicting key that changed between consecutive snapshots."""
    pairs_df = series.pairs(struct(*series.columns))
    is_updated = (
        ~col("old_conflict") & ~col("new_conflict") & (col("old") != col("new"))
    )
    return pairs_df.filter(is_updated).select("run_id", *series.key, "old", "new")


def _changed_cells(series: SnapshotSeries) -> Column:
    cells = [
        when(
            ~col(f"old.{name}").eqNullSafe(col(f"new.{name}")),
            struct(
                lit(name).alias("column_name"),
                col(f"old.{name}").cast("string").alias("old_value"),
                col(f"new.{name}").cast("string").alias("new_value"),
            ),
        )
        for name in series.columns
    ]
    return array_compact(array(*cells))


def column_changes(series: SnapshotSeries) -> DataFrame:
    """Return one row per changed cell, with the old and new values as strings."""
    return find_updates(series).select(
        "run_id", *series.key, inline(_changed_cells(series))
    )


def find_concat_hash_collisions(series: SnapshotSeries) -> DataFrame:
    """Find updates that leave a row's concatenated values, and therefore its ``concat_hash``, unchanged."""
    old_concat, new_concat = (
        concat_values([col(f"{side}.{name}") for name in series.columns])
        for side in ("old", "new")
    )
    changed_columns = array_join(_changed_cells(series)["column_name"], ",")
    return (
        find_updates(series)
        .filter(old_concat == new_concat)
        .select("run_id", *series.key, changed_columns.alias("changed_columns"))
    )


def find_tracking_violations(series: SnapshotSeries, tracking_column: str) -> DataFrame:
    """Find updates where the change-tracking column did not advance in step with the row's content."""
    old_value = col(f"old.{tracking_column}")
    new_value = col(f"new.{tracking_column}")
    finding = (
        when(old_value.eqNullSafe(new_value), "missed")
        .when(old_value.isNull() | new_value.isNull(), "null_stamp")
        .when(new_value < old_value, "went_back")
        .when(
            col("old").dropFields(tracking_column)
            == col("new").dropFields(tracking_column),
            "stamp_only",
        )
    )
    findings_df = find_updates(series).select(
        "run_id",
        *series.key,
        finding.alias("finding"),
        old_value.alias("old_stamp"),
        new_value.alias("new_stamp"),
    )
    return findings_df.filter(col("finding").isNotNull())


def find_reappearing_keys(series: SnapshotSeries) -> DataFrame:
    """Return one row each time a key reappears after a gap in the snapshots, flagging whether it is unchanged."""
    snapshots_df = series.numbered().filter(~has_null(series.key))
    previous_index = lag("turn").over(Window.partitionBy(*series.key).orderBy("turn"))
    presence_df = (
        snapshots_df.select(*series.key, "turn")
        .distinct()
        .withColumn("left_at", previous_index)
    )
    gaps_df = presence_df.filter(col("turn") - col("left_at") > 1).withColumnRenamed(
        "turn", "back_at"
    )
    boundaries_df = gaps_df.withColumn("turn", explode(array("left_at", "back_at")))
    gap_key = [*series.key, "left_at", "back_at"]
    boundary_rows_df = join_materialized_lookup(
        snapshots_df, boundaries_df, [*series.key, "turn"], "inner"
    )
    grouped_by_fingerprint = boundary_rows_df.groupBy(
        *gap_key, series.fingerprint().alias("image")
    )
    fingerprint_matches_df = grouped_by_fingerprint.agg(
        (F.min("turn") != F.max("turn")).alias("on_both_ends")
    )
    return (
        fingerprint_matches_df.groupBy(*gap_key)
        .agg(bool_and("on_both_ends").alias("unchanged"))
        .select(
            *series.key,
            series.run_at(col("left_at")).alias("last_seen_run_id"),
            series.run_at(col("back_at")).alias("back_run_id"),
            (col("back_at") - col("left_at") - 1).alias("missed_snapshots"),
            "unchanged",
        )
    )


def find_rekey_chains(series: SnapshotSeries, identity: Column) -> DataFrame:
    """Find keys that were deleted in the same run that inserted exactly one other key with the same ``identity``.

    Each key change is resolved through later ones to ``final_ref``, with the chain length in ``hops``.
    Requires a single-column key. Keys with multiple identities are ignored.
    """
    (key_column,) = series.key
    has_no_conflict = ~col("old_conflict") & ~col("new_conflict")
    changes_df = series.pairs(identity).filter(
        (col("in_old") != col("in_new")) & has_no_conflict
    )
    changes_df = changes_df.withColumn("identity", coalesce("old", "new")).filter(
        col("identity").isNotNull()
    )
    per_identity_df = changes_df.groupBy("run_id", "identity").agg(
        count_if("in_old").alias("vanished"),
        count_if("in_new").alias("appeared"),
        F.max(when(col("in_old"), col(key_column))).alias("old_ref"),
        F.max(when(col("in_new"), col(key_column))).alias("new_ref"),
    )
    one_to_one_df = per_identity_df.filter(
        (col("vanished") == 1) & (col("appeared") == 1)
    )
    rekeys_df = materialize(
        one_to_one_df.select("run_id", "old_ref", "new_ref"), "successions"
    )
    rekey = struct("run_id", "old_ref", "new_ref")
    nodes_df = rekeys_df.select(rekey.alias("node"))
    successors_df = rekeys_df.select(rekey.alias("next"))
    is_successor = (col("node.new_ref") == col("next.old_ref")) & (
        col("next.run_id") > col("node.run_id")
    )
    edges_df = (
        nodes_df.join(successors_df, is_successor)
        .groupBy("node")
        .agg(F.min("next").alias("next"))
    )
    return nodes_df.join(resolve_chains(edges_df), "node", "left").select(
        "node.*",
        coalesce("end.new_ref", "node.new_ref").alias("final_ref"),
        (coalesce("hops", lit(0)) + 1).cast("int").alias("hops"),
    )

"""Tests for snapshot sync writes, snapshot validation and failure recovery."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from bronzegate.errors import SnapshotRejectedError
from bronzegate.operators.changes import ChangeSet, compare_snapshot
from bronzegate.operators.guards import DeleteGuard
from bronzegate.operators.lineage import add_lineage
from bronzegate.operators.versions import restore_as_of
from bronzegate.plans.snapshot_sync import SnapshotSync, SyncCounts
from tests.helpers import assert_same_rows, bag, files_of, frame, night, records


def make_shops_df(spark, *rows):
    return frame(spark, rows, "id int, name string")


def collect_history(sync):
    return bag(
        sync.read_history(),
        "run_id",
        "techoperationtype",
        "techexecutorrunidoriginal",
        "id",
        "name",
    )


def test_routes_each_change_type_to_current_history_or_quarantine(spark, lake):
    sync = SnapshotSync(lake, "shops", ["id"])
    sync.run(
        night(1),
        make_shops_df(spark, (1, "same"), (2, None), (3, "gone"), (4, "disputed")),
    )
    assert not sync.history.exists() and not collect_history(sync)

    snapshot_df = make_shops_df(
        spark,
        (1, "same"),
        (1, "same"),
        (2, ""),
        (4, "x"),
        (4, "y"),
        (5, "new"),
        (None, "keyless"),
    )
    assert sync.run(night(2), snapshot_df.select("name", "id")) == SyncCounts(
        7, 1, 1, inserted=1, updated=1, unchanged=1, deleted=1
    )
    assert bag(sync.current.read(), "techexecutorrunid", "id", "name") == Counter(
        [
            ("exec-1", 1, "same"),
            ("exec-2", 2, ""),
            ("exec-1", 4, "disputed"),
            ("exec-2", 5, "new"),
        ]
    )
    assert collect_history(sync) == Counter(
        [(2, "Update", "exec-1", 2, None), (2, "Delete", "exec-1", 3, "gone")]
    )
    assert bag(sync.quarantine.read(), "_reason", "name") == Counter(
        [("Conflict", "x"), ("Conflict", "y"), ("NullKey", "keyless")]
    )

    files_before = files_of(sync.current), files_of(sync.history)
    sync.run(
        night(3),
        make_shops_df(spark, (1, "same"), (2, ""), (4, "disputed"), (5, "new")),
    )
    assert (files_of(sync.current), files_of(sync.history)) == files_before
    assert sync.quarantine.partitions() == [("2",)]


def test_retry_skips_already_archived_rows(spark, lake):
    sync = SnapshotSync(lake, "shops", ["id"])
    sync.run(night(1), make_shops_df(spark, (1, "a"), (2, "b")))
    sync.archive(sync.prepare(night(2), make_shops_df(spark, (1, "changed"), (2, "b"))))
    assert bag(sync.current.read(), "name") == Counter([("a",), ("b",)])
    sync = SnapshotSync(lake.reopened(), "shops", ["id"])
    sync.run(night(2), make_shops_df(spark, (1, "changed")))
    assert collect_history(sync) == Counter(
        [(2, "Update", "exec-1", 1, "a"), (2, "Delete", "exec-1", 2, "b")]
    )


def test_run_abandoned_after_archiving_does_not_duplicate_versions(spark, lake):
    sync = SnapshotSync(lake, "shops", ["id"], partition_by=["id"])
    sync.run(night(1), make_shops_df(spark, (1, "a"), (2, "b"), (3, "c")))
    pending = sync.prepare(night(2), make_shops_df(spark, (1, "x"), (2, "x"), (3, "x")))
    sync.archive(pending)
    # Simulate a merge that fails after writing its first partition.
    sync.current.replace_partitions(pending.changes.merged().filter("id = 1"))

    sync = SnapshotSync(lake.reopened(), "shops", ["id"])
    sync.run(night(3), make_shops_df(spark, (1, "x"), (2, "y"), (3, "c")))
    assert collect_history(sync) == Counter(
        [(2, "Update", "exec-1", 1, "a"), (3, "Update", "exec-1", 2, "b")]
    )
    restored_df = restore_as_of(sync.current.read(), sync.read_history(), 1)
    assert bag(restored_df, "id", "name") == Counter([(1, "a"), (2, "b"), (3, "c")])


def test_common_business_column_names_do_not_collide_with_internal_columns(spark, lake):
    schema = "run_id bigint, id int, reason string, change string, side string, forced string"
    rows = [
        (1, 1, "a", "b", "c", "d"),
        (2, 1, "a", "new", "c", "d"),
        (2, None, "why", "b", "c", "d"),
    ]
    backlog_df = frame(spark, rows, schema)
    columns = ["reason", "change", "side", "techoperationtype"]
    nightly_sync = SnapshotSync(lake, "nightly", ["id"])
    backfill_sync = SnapshotSync(lake, "backfilled", ["id"])
    for run_id in (1, 2):
        nightly_sync.run(
            night(run_id), backlog_df.filter(col("run_id") == run_id).drop("run_id")
        )
    backfill_sync.backfill(backlog_df, [night(1), night(2)])
    for sync in (nightly_sync, backfill_sync):
        assert bag(sync.read_versions(), *columns) == Counter(
            [("a", "b", "c", "Update"), ("a", "new", "c", None)]
        )
        assert bag(sync.quarantine.read(), "_reason", "reason") == {
            ("NullKey", "why"): 1
        }
    with pytest.raises(SnapshotRejectedError, match="run_id"):
        nightly_sync.run(night(3), backlog_df)


def test_new_column_rewrites_every_row_once_even_after_failure(
    spark, lake, monkeypatch
):
    sync = SnapshotSync(lake, "shops", ["id"])
    sync.run(night(1), make_shops_df(spark, (1, "a"), (2, "b")))
    evolved_df = frame(spark, [(1, "a", None)], "id int, name string, chain string")
    monkeypatch.setattr(sync.current, "replace", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        sync.run(night(2), evolved_df)
    for _ in range(2):
        sync = SnapshotSync(lake.reopened(), "shops", ["id"])
        sync.run(night(2), evolved_df)
    assert bag(sync.current.read(), "techexecutorrunid", "id", "chain") == {
        ("exec-2", 1, None): 1
    }
    assert collect_history(sync) == Counter(
        [(2, "Update", "exec-1", 1, "a"), (2, "Delete", "exec-1", 2, "b")]
    )


def test_invalid_snapshots_are_rejected_before_merge(spark, lake):
    sync = SnapshotSync(lake, "shops", ["id"], guard=DeleteGuard())
    rows = [(shop_id, "a") for shop_id in range(10)]
    sync.run(night(1), make_shops_df(spark, *rows))
    for snapshot_rows, scope, reason in [
        (rows[:8], None, "lacks 2 of 10"),
        ([], None, "empty"),
        (rows, col("id") > 0, "outside"),
    ]:
        with pytest.raises(SnapshotRejectedError, match=reason):
            sync.run(night(2), make_shops_df(spark, *snapshot_rows), scope)
    assert sync.current.read().count() == 10 and not collect_history(sync)
    assert sync.run(night(2), make_shops_df(spark, *rows[:9])).deleted == 1
    with pytest.raises(SnapshotRejectedError, match="older"):
        sync.run(night(1), make_shops_df(spark, *rows))
    assert (
        SnapshotSync(lake, "shops", ["id"], allow_empty=True)
        .run(night(3), make_shops_df(spark))
        .deleted
        == 9
    )


def test_rejected_snapshot_does_not_evolve_schema_and_changes_table_omits_unchanged_keys(
    spark, lake
):
    sync = SnapshotSync(lake, "shops", ["id"], guard=DeleteGuard())
    rows = [(shop_id, "a") for shop_id in range(10)]
    sync.run(night(1), make_shops_df(spark, *rows))
    with pytest.raises(SnapshotRejectedError):
        sync.run(night(2), make_shops_df(spark, *rows[:2]).withColumn("stray", lit(1)))
    assert sync.run(night(3), make_shops_df(spark, *rows, (10, "new"))).updated == 0
    assert "stray" not in sync.current.read().columns and not collect_history(sync)
    assert records(sync.changes.read()) == [
        {"id": 10, "_change": "Insert", "_stored_rows": 0, "_snapshot_rows": 1}
    ]


def test_scoped_merge_rewrites_only_changed_partitions_in_scope(spark, lake):
    stored_df = add_lineage(
        make_shops_df(
            spark,
            (1, "closed"),
            (2, None),
            (1, "open 1"),
            (3, "open 2"),
            (3, "open 2"),
            (4, "open 3"),
        ),
        night(1),
    )
    table = lake.table("shops").declare(stored_df.schema, ["name"])
    table.append(stored_df)
    untouched_files = {
        path
        for path in files_of(table)
        if not path.split("name=")[1].startswith(
            ("open%202", "open 2", "open%203", "open 3")
        )
    }
    sync = SnapshotSync(lake, "shops", ["id"])
    sync.run(
        night(2),
        make_shops_df(spark, (1, "open 1"), (3, "open 2")),
        scope=col("name").startswith("open"),
    )
    assert bag(table.read(), "techexecutorrunid", "id", "name") == Counter(
        [
            ("exec-1", 1, "closed"),
            ("exec-1", 2, None),
            ("exec-1", 1, "open 1"),
            ("exec-2", 3, "open 2"),
        ]
    )
    assert len(untouched_files) == 3 and untouched_files < files_of(table)
    assert collect_history(sync) == {
        (2, "Update", "exec-1", 3, "open 2"): 2,
        (2, "Delete", "exec-1", 4, "open 3"): 1,
    }


def test_backfill_matches_nightly_syncs_and_supports_subsequent_runs(spark, lake):
    rows_by_run = {
        1: [(1, "a"), (2, "b")],
        2: [(1, "x"), (1, "y"), (None, "z")],
        3: [(1, "c"), (2, "b")],
        4: [(2, "d")],
    }
    nightly_sync = SnapshotSync(lake, "nightly", ["id"])
    backfill_sync = SnapshotSync(lake, "backfilled", ["id"])
    for run_id, rows in rows_by_run.items():
        nightly_sync.run(night(run_id), make_shops_df(spark, *rows))
    backlog = [(run_id, *row) for run_id in (1, 2, 3) for row in rows_by_run[run_id]]
    backlog = frame(spark, backlog, "run_id bigint, id int, name string")
    backfill_sync.backfill(backlog, [night(run_id) for run_id in rows_by_run])
    backfill_sync.run(night(4), make_shops_df(spark, *rows_by_run[4]))
    assert_same_rows(backfill_sync.current.read(), records(nightly_sync.current.read()))
    assert_same_rows(backfill_sync.read_history(), records(nightly_sync.read_history()))
    assert_same_rows(
        backfill_sync.quarantine.read(), records(nightly_sync.quarantine.read())
    )
    with pytest.raises(ValueError, match="needs a new table"):
        backfill_sync.backfill(backlog, [])


snapshots = st.dictionaries(
    st.integers(0, 9), st.none() | st.sampled_from(["", "a", "a ", "A"])
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(snapshots, snapshots)
def test_merge_result_matches_snapshot_without_data_loss(spark, old, new):
    current_df, snapshot_df = (
        add_lineage(make_shops_df(spark, *rows.items()), night(run_id))
        for run_id, rows in ((1, old), (2, new))
    )
    changes = ChangeSet(
        compare_snapshot(current_df, snapshot_df, ["id"]),
        ["id"],
        current_df,
        snapshot_df,
    )
    assert bag(changes.merged(), "id", "name") == Counter(new.items())
    assert bag(changes.replaced(), "id", "name") == Counter(old.items() - new.items())
    assert bag(changes.written(), "id", "name") == Counter(new.items() - old.items())

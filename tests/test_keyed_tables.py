"""Tests for keyed table layouts: bucketing to avoid shuffles during a sync, and Bloom filters to prune scans."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from bronzegate.errors import IncompatibleSchemaChangeError
from bronzegate.operators.changes import compare_snapshot
from bronzegate.operators.sieves import bloom_filter_rows
from bronzegate.plans.snapshot_sync import SnapshotSync
from bronzegate.plans.table_writes import upsert_into
from bronzegate.storage import key_search
from bronzegate.storage.key_search import find_rows_by_key
from tests.helpers import (
    assert_same_rows,
    bag,
    files_of,
    frame,
    night,
    records,
    shuffles_of,
)


def find_table_scans(df, table):
    """Return each scan of the table in the physical plan, with the names of its ancestor operators."""

    def walk(node, ancestors):
        if node.nodeName().endswith(f".{table.name}"):
            yield node, ancestors
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index), [*ancestors, node.nodeName()])

    return list(walk(df._jdf.queryExecution().executedPlan(), []))


@pytest.mark.parametrize(
    "options",
    [{}, {"tracking": "name", "partition_by": ["region"]}],
    ids=["whole", "tracked"],
)
def test_bucketed_sync_matches_unbucketed_sync(spark, lake, options):
    rng, key = random.Random(1), ["id", "code"]
    unbucketed_sync = SnapshotSync(lake, "plain", key, **options)
    bucketed_sync = SnapshotSync(lake, "dealt", key, buckets=3, **options)
    for run_id in (1, 2, 3):
        rows = [
            tuple(
                map(rng.choice, ([None, *range(20)], "xy", ["a", "", None], "nnnnnnns"))
            )
            for _ in range(40)
        ]
        snapshot_df = frame(
            spark, rows, "id int, code string, name string, region string"
        )
        snapshot_df = (
            snapshot_df.withColumn("chain", lit(None).cast("string"))
            if run_id > 1
            else snapshot_df
        )
        scope = col("id") > 4 if run_id == 2 else None
        snapshot_df = snapshot_df if scope is None else snapshot_df.filter(scope)
        assert bucketed_sync.run(
            night(run_id), snapshot_df, scope
        ) == unbucketed_sync.run(night(run_id), snapshot_df, scope)
    assert (
        bucketed_sync.current.read().columns == unbucketed_sync.current.read().columns
    )
    assert_same_rows(
        bucketed_sync.read_versions(), records(unbucketed_sync.read_versions())
    )
    with pytest.raises(IncompatibleSchemaChangeError, match="no buckets"):
        SnapshotSync(lake, "plain", key, buckets=3, **options).run(
            night(4), snapshot_df
        )


def test_sync_never_shuffles_bucketed_table(fixed_plans):
    def build_snapshot(run_id):
        return fixed_plans.spark.range(run_id, 300 + run_id).selectExpr(
            "id", f"string(id % 7 = {run_id}) AS name"
        )

    sync = SnapshotSync(fixed_plans, "shops", ["id"], buckets=3)
    for run_id in (1, 2, 3):
        sync.run(night(run_id), build_snapshot(run_id))
    files_per_bucket = Counter(
        re.search(r"_(\d{5})\.", path)[1] for path in files_of(sync.current)
    )
    assert len(files_per_bucket) == 3 and max(files_per_bucket.values()) <= 2

    pending = sync.prepare(night(4), build_snapshot(4))
    large_changes = replace(pending.changes, changed_bytes=None)
    diff_df = compare_snapshot(
        sync.current.read(digest=True), pending.snapshot, ["id"], buckets=3
    )
    for df in (
        diff_df,
        pending.changes.replaced(),
        large_changes.replaced(),
        pending.changes.merged(),
        large_changes.merged(),
    ):
        [(_, ancestors)] = find_table_scans(df, sync.current)
        assert not any("Exchange" in name for name in ancestors)
    assert list(
        find_table_scans(diff_df, sync.current)[0][0].requiredSchema().names()
    ) == ["id", "_digest0", "_digest1"]


def test_small_batch_prunes_scan_and_finds_keys_that_changed_partition(fixed_plans):
    # Keys in every day partition span the full range, so min/max statistics cannot skip any data.
    stored_df = fixed_plans.spark.range(100_000).selectExpr(
        "string(id % 50) AS day", "md5(string(id)) AS ref"
    )
    batch_df = fixed_plans.spark.range(3_000).selectExpr(
        "'new' day", "md5(string(IF(id < 3, id, -id))) ref"
    )
    rows_scanned = {}
    for name, searched_by in (("bare", []), ("filtered", ["ref"])):
        table = fixed_plans.table(name).declare(
            stored_df.schema, ["day"], searched_by=searched_by
        )
        table.append(stored_df.repartition("day"))
        matched_df = find_rows_by_key(table, batch_df, ["ref"])
        assert sorted(row.day for row in matched_df.collect()) == ["0", "1", "2"]
        rows_scanned[name] = (
            find_table_scans(matched_df, table)[0][0]
            .metrics()
            .apply("numOutputRows")
            .value()
        )
    assert rows_scanned == {"bare": 100_000, "filtered": 6_000}

    files_before = files_of(table)
    upsert_into(table, batch_df, ["ref"])
    assert table.read().count() == 102_997 and len(files_before - files_of(table)) == 3


def test_large_batch_shuffles_few_unmatched_table_rows(fixed_plans):
    stored_df = fixed_plans.spark.range(200_000).selectExpr(
        "id", "md5(string(id)) AS ref"
    )
    batch_df = fixed_plans.spark.range(-30_000, 500).selectExpr(
        "md5(string(id)) AS ref"
    )
    table = fixed_plans.table("sifted").declare(stored_df.schema)
    table.append(stored_df)
    matched_df = find_rows_by_key(table, batch_df, ["ref"])
    assert sorted(row.id for row in matched_df.collect()) == list(range(500))
    [shuffled_count] = [
        count for columns, count in shuffles_of(matched_df) if "id" in columns
    ]
    assert 500 <= shuffled_count < 520


@pytest.mark.parametrize(
    "words, most_strangers", [(1, 90_000), (2_048, 1_000), (1 << 21, 0)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_strangers):
    df = spark.range(100_000).selectExpr(
        "id", "nullif(id % 7, 0) AS `a.b`", "nullif(string(id), '0') AS code"
    )
    keys_df = df.filter("id < 10000").drop("id")
    passed_counts = bag(
        bloom_filter_rows(df, keys_df.union(keys_df), words).selectExpr(
            "id < 10000 AS wanted"
        ),
        "wanted",
    )
    assert (
        passed_counts[(True,)] == 10_000 and passed_counts[(False,)] <= most_strangers
    )


def test_bloom_filter_matches_equal_values_across_types_and_representations(spark):
    df = frame(
        spark, [(1, 0.0), (2, float("nan")), (3, None), (4, 7.0)], "n int, x double"
    )
    keys_df = frame(
        spark, [(1, -0.0), (2, float("nan")), (3, None)], "n bigint, x double"
    )
    assert set(bag(bloom_filter_rows(df, keys_df), "n")) == {(1,), (2,), (3,)}
    assert (
        bloom_filter_rows(df, keys_df.select("n")).count() == 4
        and bloom_filter_rows(df, keys_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize("probed", [0, 100])
def test_edge_case_keys_are_found_by_point_lookup_and_range_scan(
    spark, lake, monkeypatch, probed
):
    monkeypatch.setattr(key_search, "MAX_PROBED_KEYS", probed)
    schema = "`a.b` string, n int, x double"
    lookup_keys = [("it's \\ ${x}", 1, 0.5), (None, 2, None), ("ж", None, 1.0)]
    stored_df = frame(
        spark, [*lookup_keys, *lookup_keys[:1], ("ж", 1, 1.0), ("z", 9, 0.5)], schema
    )
    table = lake.table("keyed").declare(stored_df.schema, searched_by=["n"])
    table.replace(stored_df)
    for keys, expected in (
        (lookup_keys, [*lookup_keys, lookup_keys[0]]),
        (lookup_keys[1:2], lookup_keys[1:2]),
        ([], []),
    ):
        assert bag(
            find_rows_by_key(table, frame(spark, keys, schema), stored_df.columns),
            *stored_df.columns,
        ) == Counter(expected)

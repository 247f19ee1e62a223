"""Tests for the query plan properties needed to scale to large and skewed data."""

import math
import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    isnull,
    lit,
    make_date,
    when,
)

from bronzegate.operators import graphs, quality
from bronzegate.operators.changes import (
    MAX_BROADCAST_BYTES,
    ChangeSet,
    changed_bytes,
    compare_snapshot,
)
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.lineage import add_lineage
from bronzegate.operators.ranking import add_row_numbers
from bronzegate.operators.windows import read_windows
from bronzegate.plans.table_writes import evolve_schema_and_align
from bronzegate.queries.catalogue import all_queries
from bronzegate.runs import DateWindow
from tests.helpers import bag, frame, night, records, shuffles_of


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def strained(spark):
    """Return a session with auto-broadcast disabled and tiny partitions, so a few thousand rows count as large."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "20k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def make_skewed_df(spark):
    return spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(strained, capsys):
    skewed_df = make_skewed_df(strained)
    joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_rejected_keys_are_broadcast_only_below_size_limit(strained, capsys):
    snapshot_df = add_lineage(make_skewed_df(strained), night(1))
    keys_df = compare_snapshot(snapshot_df.limit(0), snapshot_df, ["key"])
    measured_bytes = keys_df.agg(changed_bytes(["key"])).first()[0]
    for size_bytes, is_broadcast in (
        (measured_bytes, True),
        (MAX_BROADCAST_BYTES + 1, False),
    ):
        rejected_df = ChangeSet(
            keys_df, ["key"], snapshot_df.limit(0), snapshot_df, size_bytes
        ).rejected()
        assert len(rejected_df.collect()) == 20_000
        assert (
            "BroadcastHashJoin" in get_query_plan(rejected_df, capsys)
        ) == is_broadcast


def test_skewed_partition_is_written_by_multiple_tasks(strained, lake):
    table = type(lake)(strained, lake.database, lake.location).table("facts")
    table.append(
        evolve_schema_and_align(
            table,
            make_skewed_df(strained).withColumn("day", isnull("key").cast("string")),
            ["day"],
        )
    )
    assert sum("day=true" in path for path in table.read().inputFiles()) > 1


def test_skewed_group_is_numbered_across_range_partitions(strained):
    skewed_df = make_skewed_df(strained).withColumns(
        {"hot": isnull("key"), "order": -col("id")}
    )
    numbered_df = add_row_numbers(skewed_df, ["hot"], ["order"]).filter("hot")
    assert bag(numbered_df, "id", "position", "group_size") == {
        (row_id, 20_000 - row_id // 3, 20_000): 1 for row_id in range(0, 60_000, 3)
    }


@pytest.mark.parametrize(
    "name",
    [
        "recon_verdict",
        "recon_orphan_keys",
        "recon_cells",
        "recon_row_multiset",
        "diff_outlet_snapshots",
    ],
)
def test_comparisons_shuffle_once_without_python_udfs_or_cross_joins(
    spark, odd, capsys, name
):
    plan = get_query_plan(all_queries()[name](spark, odd.folder), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_key_comparisons_prune_non_key_columns(spark, odd, capsys):
    assert "qty" not in get_query_plan(
        all_queries()["recon_orphan_keys"](spark, odd.folder), capsys
    )


def test_date_windows_and_partition_filters_prune_partitions(spark, lake):
    table = lake.table("facts")
    table.append(
        evolve_schema_and_align(
            table,
            spark.range(9).withColumn(
                "date", make_date(lit(2025), lit(4), col("id") + 1)
            ),
            ["date"],
        )
    )
    for path in table.read().inputFiles():
        if "2025-04-09" in path:
            # Corrupt this file so the read fails unless its partition is pruned.
            with open(path.removeprefix("file://"), "wb") as file:
                file.write(b"not parquet")
    assert (
        len(
            records(
                read_windows(
                    table.read(), "date", [night(1, 1, 3).window, night(2, 3, 4).window]
                )
            )
        )
        == 4
    )
    assert len(records(table.read().filter(table.within([("2025-04-02",)])))) == 1


def test_resolve_chains_takes_logarithmic_iterations_and_terminates_on_cycles(
    spark, monkeypatch
):
    calls = []
    original_materialize = graphs.materialize_counting
    monkeypatch.setattr(
        graphs,
        "materialize_counting",
        lambda *args: calls.append(1) or original_materialize(*args),
    )
    edges = [(node, node + 1) for node in range(200)] + [
        (-1, -2),
        (-2, -1),
        (-3, -1),
        (-4, -4),
    ]
    chain_ends = bag(
        graphs.resolve_chains(frame(spark, edges, "node int, next int")),
        "node",
        "end",
        "hops",
    )
    assert chain_ends == {
        (node, 200, 200 - node) if node >= 0 else (node, None, None): 1
        for node, _ in edges
    }
    assert len(calls) <= math.log2(200) + 2


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(100, 140)],
        (500, 500),
    ]
    roots = bag(
        graphs.connected_components(frame(spark, edges, "left int, right int")),
        "node",
        "root",
    )
    assert roots == dict.fromkeys(
        [
            *[(node, 0) for node in range(1, 60)],
            *[(node, 100) for node in (*range(101, 140), 999)],
        ],
        1,
    )


def test_thousands_of_date_windows_keep_plan_shallow(spark):
    start_date = date(2000, 1, 1)
    windows = [
        DateWindow(start_date + timedelta(3 * i), start_date + timedelta(3 * i + i % 3))
        for i in range(2_000)
    ]
    days_df = spark.range(6_100).select(
        date_add(lit(start_date), col("id").cast("int")).alias("day")
    )
    assert read_windows(days_df, "day", windows).count() == sum(
        1 + i % 3 for i in range(2_000)
    )


def test_control_totals_repartition_documents_without_shuffling_cube_expansion(
    fixed_plans, monkeypatch, capsys
):
    facts_df = fixed_plans.spark.range(5_000).selectExpr(
        "id % 2 a", "id % 3 b", "id % 5 c", "id div 2 doc", "id"
    )
    expected_df = facts_df.cube("a", "b", "c").agg(
        count_distinct("doc").alias("documents"), F.sum("id").alias("amount")
    )
    monkeypatch.setattr(quality, "PAIRS_PER_TASK", 500, raising=False)
    totals_df = quality.control_totals(
        facts_df, ["a", "b", "c"], "doc", {"amount": "id"}
    )
    actual = {
        tuple(row[name] for name in expected_df.columns) for row in totals_df.collect()
    }
    assert actual == set(map(tuple, expected_df.collect()))
    assert (
        max(
            count
            for columns, count in shuffles_of(totals_df)
            if {"doc", "_document"} & set(columns)
        )
        <= 5_000
    )
    assert ", 80), REPARTITION_BY_NUM" in get_query_plan(totals_df, capsys)

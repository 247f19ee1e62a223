"""Tests for nested data: schema inference, alignment and migration by field name, fingerprinting and syncing."""

import json
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StructType

from bronzegate.declarations import read_declarations
from bronzegate.errors import IncompatibleSchemaChangeError, SchemaMismatchError
from bronzegate.functions.fingerprints import digest_columns, safe_hash
from bronzegate.operators.nested_inference import (
    infer_path_types,
    merge_path_stats,
    collect_path_stats,
    parse_json_column,
)
from bronzegate.operators.schemas import align_schema
from bronzegate.plans.provisioning import provision
from bronzegate.plans.snapshot_sync import SnapshotSync
from bronzegate.queries.crm import read_inferred_contacts
from tests.helpers import assert_same_rows, bag, files_of, frame, night, records
from tests.plain.crm import inferred_paths
from tests.plain.tables import parse


def test_types_inferred_from_merged_path_stats_match_recursive_reference(spark):
    rng = random.Random(0)
    scalars = ["null", "null", "1", "-0", "1.0", "1e2", "9" * 19, "true", '"1"']

    def generate_json(depth, kind):
        if not depth or rng.random() < 0.03:
            return rng.choice(scalars[:2] if depth > 1 else scalars[: 3 + 3 * kind])
        if kind == 1:
            return (
                "["
                + ",".join(generate_json(depth - 1, 0) for _ in range(rng.randrange(3)))
                + "]"
            )
        names = rng.choices(["a", "A", "b.[\\"], k=rng.randrange(4))
        members = [
            f"{json.dumps(name)}:{generate_json(depth - 1, 'aAb'.index(name[0]))}"
            for name in names
        ]
        return "{" + ",".join(members) + "}"

    bodies = [generate_json(4, 0) for _ in range(150)] + [
        '{"mixed":{"x":1}}',
        '{"mixed":[1]}',
        "[1]",
        '{"a":1} x',
        "",
        None,
    ]
    df = frame(spark, list(enumerate(bodies)), "number int, body string")
    partial_stats = [
        collect_path_stats(df.filter(col("number") % 2 == parity), "body")
        for parity in (0, 1)
    ]
    objects = [
        body for body in map(parse, filter(None, bodies)) if isinstance(body, dict)
    ]
    assert_same_rows(
        infer_path_types(merge_path_stats(partial_stats)).drop("steps"),
        list(inferred_paths("$", objects)),
    )


def test_integer_type_is_not_widened_by_doubles_in_another_group(spark):
    df = frame(
        spark,
        [("counts", '{"n":7}'), ("prices", '{"n":7.25}')],
        "entity string, body string",
    ).coalesce(1)
    paths_df = infer_path_types(
        collect_path_stats(df, "body", ["entity"]), ["entity"]
    ).filter("path = '$.n'")
    assert bag(paths_df, "entity", "inferred_type") == Counter(
        [("counts", "bigint"), ("prices", "double")]
    )


def test_json_column_is_parsed_with_inferred_schema(spark):
    bodies = [
        '{"id":1,"ID":"x","tags":[{"n":1},null],"any":{"k":1}}',
        '{"id":2.5,"any":"v","none":null}',
        "<html>",
    ]
    parsed_df = parse_json_column(
        frame(spark, [(body,) for body in bodies], "body string"), "body"
    )
    assert (
        parsed_df.dtypes[0][1]
        == "struct<ID:string,any:string,id_2:double,none:string,tags:array<struct<n:bigint>>>"
    )
    assert [
        row["body"] and list(row["body"].values()) for row in records(parsed_df)
    ] == [
        ["x", '{"k":1}', 1.0, None, [{"n": 1}, None]],
        [None, "v", 2.5, None, None],
        None,
    ]


def test_all_sample_contacts_are_read_without_declared_schema(spark, sample):
    bodies = {
        row["response_id"]: parse(row["body"])
        for row in sample["crm_responses"]
        if row["entity"] == "Contact"
    }

    def extract_names(body):
        contacts = isinstance(body, dict) and (body.get("d") or {}).get("results")
        return [record.get("FullName") for record in contacts or []]

    actual = records(read_inferred_contacts(spark, sample.folder))
    assert {row["response_id"]: extract_names(row["body"]) for row in actual} == {
        response_id: extract_names(body) for response_id, body in bodies.items()
    }


def test_fields_are_aligned_by_name_at_every_depth(spark):
    source_ddl = "party struct<b string, a string>, "
    source_ddl += (
        "lines array<struct<tags map<string, struct<y string, x string>>, n string>>"
    )
    target_ddl = "lines array<struct<n int, tags map<int, struct<x int, y string>>>>, party struct<a int, b string>"
    line = {"tags": [("5", {"y": "1", "x": "2"}), ("6", None)], "n": "-"}
    df = frame(spark, [({"b": "3", "a": "4"}, [line, None]), (None, None)], source_ddl)
    target_schema = StructType.fromDDL(target_ddl)
    assert records(align_schema(df, target_schema, on_error="null")) == [
        {
            "lines": [{"n": None, "tags": [(5, {"x": 2, "y": "1"}), (6, None)]}, None],
            "party": {"a": 4, "b": "3"},
        },
        {"lines": None, "party": None},
    ]
    with pytest.raises(Exception, match="lines.n is int, not -"):
        align_schema(df, target_schema).collect()
    with pytest.raises(SchemaMismatchError) as exc_info:
        align_schema(df, StructType.fromDDL(target_ddl.replace("y string", "z string")))
    assert (exc_info.value.extra, exc_info.value.missing) == (
        ["lines.tags.y"],
        ["lines.tags.z"],
    )


def test_migration_adds_nested_fields_without_rewriting_files_and_is_all_or_nothing(
    spark, lake, tmp_path
):
    def migrate(line_fields, other_columns="[{name: id, type: int}]"):
        (tmp_path / "tables.yaml").write_text(
            f"tables:\n- name: other\n  columns: {other_columns}\n"
            f"- name: orders\n  schema_name: shop\n  columns:\n  - name: lines\n    type: 'array<struct<{line_fields}>>'\n"
        )
        return provision(lake.reopened(), read_declarations(tmp_path / "tables.yaml"))

    def append_order(table, line_expr):
        table.append(
            table.read()
            .limit(0)
            .drop("lines")
            .unionByName(spark.sql(f"SELECT array({line_expr}) lines"), True)
        )

    _, table = migrate("a: int, c: int")
    append_order(table, "struct(3 c, 1 a)")
    files_before = files_of(table)
    _, table = migrate("a: int, b: int, c: int")
    append_order(table, "struct(6 c, 5 b, 4 a)")
    with pytest.raises(
        IncompatibleSchemaChangeError, match="orders.lines.c is int, not string"
    ):
        migrate("c: string, d: int", other_columns="[{name: added, type: int}]")
    other_table, table = migrate("c: int")
    assert (
        files_before < files_of(table)
        and "added" not in other_table.read().columns
        and not lake.table("orders").exists()
    )
    lines_df = spark.table(table.identifier).select(inline("lines"))
    assert bag(lines_df, *lines_df.columns) == Counter([(1, None, 3), (4, 5, 6)])


def test_nested_fingerprints_match_only_for_equal_values(spark):
    timestamp, later_timestamp = (
        datetime(2025, 3, 1, microsecond=micros, tzinfo=UTC) for micros in (1, 2)
    )
    entries = [("a", {"at": timestamp}), ("b", {"tags": ["x", None]})]
    structs = [
        None,
        {},
        {"at": timestamp},
        {"at": later_timestamp},
        {"raw": b"\xff"},
        {"raw": b"\xfe"},
        {"tags": []},
    ]
    structs += [
        {"tags": tags}
        for tags in (
            [None],
            [""],
            ["N"],
            ["a", "b"],
            ["b", "a"],
            ["ab"],
            ["a1:b"],
            ["a", None],
        )
    ]
    values = [
        entries,
        entries[::-1],
        None,
        [],
        *[[("a", struct)] for struct in structs],
    ]
    schema = "owners map<string, struct<at timestamp, tags array<string>, raw binary>>"
    df = frame(spark, [(value,) for value in values], schema)
    hashed_rows = records(
        df.select(
            safe_hash(df.schema).alias("safe"),
            digest_columns(df.schema)[0].alias("half"),
        )
    )
    for name in ("safe", "half"):
        assert (
            hashed_rows[0][name] == hashed_rows[1][name]
            and len({row[name] for row in hashed_rows}) == len(values) - 1
        )


def test_sync_ignores_nested_ordering_and_evolves_schema_for_new_nested_field(
    spark, lake
):
    def build_snapshot(owner_entries):
        return spark.sql(f"SELECT 1 id, map({owner_entries}) owners FROM range(2)")

    sync = SnapshotSync(lake, "products", ["id"], buckets=2)
    sync.run(night(1), build_snapshot("'p', struct(1 a, 2 b), 'q', struct(3 a, 4 b)"))
    assert (
        sync.run(
            night(2), build_snapshot("'q', struct(4 b, 3 a), 'p', struct(2 b, 1 a)")
        ).unchanged
        == 1
    )
    assert sync.run(night(3), build_snapshot("'p', struct(1 b, 2 a)")).updated == 1
    assert (
        sync.run(night(4), build_snapshot("'p', struct(int(NULL) c, 1 b, 2 a)")).updated
        == 1
    )
    versions_df = sync.read_versions().selectExpr(
        "written_run_id AS run", "inline(array(owners['p']))"
    )
    assert bag(versions_df, "run", "a", "b", "c") == Counter(
        [(1, 1, 2, None), (3, 2, 1, None), (4, 2, 1, None)]
    )

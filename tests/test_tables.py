"""Tests for catalog tables: declarations, the write operations used by loads, and state after a failed write."""

from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import IntegerType, StructType

from bronzegate.declarations import optional_field, required_field
from bronzegate.errors import IncompatibleSchemaChangeError, SchemaMismatchError
from bronzegate.operators.schemas import align_schema
from bronzegate.plans.table_writes import overwrite_staging_table, upsert_into
from bronzegate.queries import tables as table_queries
from bronzegate.queries.inputs import STORED_TABLES
from bronzegate.storage.files import read_csv, write_csv
from bronzegate.storage.scratch import collect_bounded, make_scratch_path
from bronzegate.storage.tables import Lakehouse
from bronzegate.trade import TABLES
from tests.helpers import bag, files_of, frame, night, records

FACTS_SCHEMA = StructType([required_field("day"), optional_field("id", IntegerType())])


def make_facts_df(spark, *rows):
    return frame(spark, rows, "day string, id int")


def fail_on_negative_id(df):
    return df.withColumn(
        "id", when(col("id") < 0, raise_error(lit("lost"))).otherwise(col("id"))
    )


def test_partitioning_preserves_column_order_and_string_partition_values(spark, lake):
    days = ["2025-03-01", "007", "", " a/b=%41'\\${x} "]
    lake.table("facts").declare(FACTS_SCHEMA, ["day"]).append(
        make_facts_df(spark, *[(day, 1) for day in days])
    )
    table = lake.reopened().table("facts")
    assert table.layout.schema == FACTS_SCHEMA and table.read().columns == ["day", "id"]
    assert bag(table.read(), "day") == {(day,): 1 for day in days}
    for day in days:
        assert bag(table.read().filter(table.within([(day,)])), "day") == {(day,): 1}
    table.drop_partitions([(day,) for day in days[1:]])
    assert bag(table.read(), "day") == {(days[0],): 1}


def test_replace_partitions_keeps_other_files_and_clears_requested_partitions(
    spark, lake
):
    table = lake.table("facts").declare(FACTS_SCHEMA, ["day"])
    table.append(make_facts_df(spark, ("a", 1), ("b", 2), ("c", 3)))
    untouched_files = {path for path in files_of(table) if "day=a" in path}
    table.replace_partitions(make_facts_df(spark, ("b", 4)), vacate=[("b",), ("c",)])
    assert bag(table.read(), "day", "id") == {("a", 1): 1, ("b", 4): 1}
    assert untouched_files < files_of(table)
    table.replace(make_facts_df(spark))
    assert table.partitions() == []


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_failed_write_preserves_existing_rows(spark, lake, partition_by):
    table = lake.table("facts").declare(FACTS_SCHEMA, partition_by)
    table.replace(make_facts_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            fail_on_negative_id(
                make_facts_df(spark, ("a", 2), ("a", -1)).repartition(2)
            )
        )
    with pytest.raises(Exception, match="facts.day is required"):
        table.replace(make_facts_df(spark, (None, 2)))
    for _ in range(3):
        table.replace(table.read().withColumn("id", col("id") + 1))
    assert bag(lake.reopened().table("facts").read(), "id") == {(4,): 1}


def test_table_location_supports_special_characters(spark, tmp_path):
    table = (
        Lakehouse(spark, "oddly_placed", f"{tmp_path}/a b%20'c")
        .table("facts")
        .declare(FACTS_SCHEMA)
    )
    for i in range(3):
        table.replace(make_facts_df(spark, ("a", i)))
    assert bag(table.read(), "id") == {(2,): 1}
    assert [path.name for path in tmp_path.iterdir()] == ["a b%20'c"]


def test_schema_evolution_adds_columns_but_rejects_type_and_partitioning_changes(
    spark, lake
):
    table = lake.table("facts").declare(FACTS_SCHEMA, ["day"])
    table.append(make_facts_df(spark, ("a", 1)))
    evolved_schema = StructType(
        [FACTS_SCHEMA[0], optional_field("note"), FACTS_SCHEMA[1]]
    )
    with pytest.raises(IncompatibleSchemaChangeError, match="id is int, not string"):
        table.declare(StructType([optional_field("note"), optional_field("id")]))
    with pytest.raises(IncompatibleSchemaChangeError, match="partitioned by"):
        table.declare(evolved_schema, [])
    assert table.read().columns == ["day", "id"]
    assert records(table.declare(evolved_schema, ["day"]).read()) == [
        {"day": "a", "note": None, "id": 1}
    ]
    with pytest.raises(SchemaMismatchError) as exc_info:
        table.append(make_facts_df(spark, ("a", 1)).withColumn("other", lit(1)))
    assert (exc_info.value.extra, exc_info.value.missing) == (["other"], ["note"])


def test_staging_table_keeps_dropped_columns_and_adds_new_ones(spark, lake):
    staging_table = lake.table("stage")
    assert (
        overwrite_staging_table(
            staging_table,
            frame(spark, [(1, "x"), (1, "x")], "id int, old string"),
            night(1),
        )
        == 2
    )
    assert (
        overwrite_staging_table(
            staging_table, frame(spark, [("y", None)], "new string, id int"), night(2)
        )
        == 1
    )
    assert bag(staging_table.read(), "techexecutorrunid", "id", "old", "new") == {
        ("exec-2", None, None, "y"): 1
    }


def test_upsert_moves_keys_across_partitions_and_drops_emptied_partition(spark, lake):
    table = lake.table("facts").declare(FACTS_SCHEMA, ["day"])
    table.append(make_facts_df(spark, ("a", 1), ("a", 1), ("b", 2), ("c", 3)))
    untouched_files = {path for path in files_of(table) if "day=c" in path}
    upsert_into(table, make_facts_df(spark, ("b", 1)), ["id"])
    assert bag(table.read(), "day", "id") == {("b", 1): 1, ("b", 2): 1, ("c", 3): 1}
    assert untouched_files < files_of(table)


def test_volume_counts_only_active_files(spark, lake):
    table = lake.table("facts").declare(FACTS_SCHEMA)
    for row_count in (50, 3):
        table.replace(
            make_facts_df(spark, *[("a", i) for i in range(row_count)]).coalesce(1)
        )
    volume = table.volume()
    assert volume.rows == 3
    assert volume.size_bytes == sum(
        Path(unquote(urlparse(path).path)).stat().st_size for path in files_of(table)
    )


def test_align_schema_casts_reorders_and_raises_or_nulls_on_invalid_values(spark):
    df = frame(spark, [("7", "a"), ("-", "b"), (None, "c")], "id string, day string")
    assert bag(align_schema(df, FACTS_SCHEMA, on_error="null"), "day", "id") == {
        ("a", 7): 1,
        ("b", None): 1,
        ("c", None): 1,
    }
    with pytest.raises(Exception, match="id is int, not -"):
        align_schema(df, FACTS_SCHEMA).collect()
    with pytest.raises(SchemaMismatchError):
        align_schema(df.withColumnRenamed("id", "ID"), FACTS_SCHEMA)


def test_csv_round_trips_with_explicit_or_inferred_schema(spark):
    timestamp = datetime(2025, 3, 1, 10, 0, 0, 123456, tzinfo=UTC)
    df = frame(
        spark,
        [(1, ' "a",\tb\\\r\n', timestamp), (2, "#", None)],
        "id int, text string, at timestamp",
    )
    path = make_scratch_path(spark, "csv")
    write_csv(df, path, "\t")
    assert bag(read_csv(spark, path, "\t", df.schema), *df.columns) == bag(
        df, *df.columns
    )
    assert read_csv(spark, path, "\t").dtypes == df.dtypes


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 2 runs"):
        collect_bounded(spark.range(3), 2, "runs")


def test_provision_tables_reports_column_metadata_and_non_null_counts(spark, odd):
    expected = []
    for table in TABLES:
        stored_rows = odd[f"stored_{table.name}"] if table in STORED_TABLES else []
        for position, field in enumerate(table.schema, start=1):
            non_null_count = sum(row[field.name] is not None for row in stored_rows)
            column_metadata = (
                field.dataType.simpleString(),
                not field.nullable,
                field.name == table.day_column,
                non_null_count,
            )
            expected.append((table.name, field.name, position, *column_metadata))
    actual_df = table_queries.provision_tables(spark, odd.folder)
    assert bag(actual_df, *actual_df.columns) == dict.fromkeys(expected, 1)


def test_measure_table_volume_counts_rows_and_days(spark, odd):
    volumes_by_table = {
        row["table_name"]: row
        for row in records(table_queries.measure_table_volume(spark, odd.folder))
    }
    for table in STORED_TABLES:
        stored_rows, row = odd[f"stored_{table.name}"], volumes_by_table.pop(table.name)
        assert row["row_count"] == len(stored_rows)
        assert row["day_count"] == (
            len({row["day"] for row in stored_rows}) if table.day_column else None
        )
        assert (
            row["size_bytes"] > 0
            and abs(float(row["volume_mb"]) - row["size_bytes"] / 2**20) <= 0.005
        )
    assert not volumes_by_table

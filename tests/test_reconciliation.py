"""Tests for DataFrame and CSV reconciliation cases not covered by the sales queries."""

import csv
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from bronzegate.errors import SchemaMismatchError
from bronzegate.operators.reconcile import Reconciliation
from bronzegate.plans.csv_export import export_and_verify
from bronzegate.plans.export_validation import (
    ExportSpec,
    read_findings,
    validate_exports,
    validate_files,
)
from bronzegate.sources.exports import read_export_lines
from bronzegate.storage.files import read_csv
from bronzegate.storage.scratch import make_scratch_path
from bronzegate.storage.tables import Lakehouse
from tests.helpers import bag, frame, records


def test_reconciliation_ignores_row_and_column_order(spark, sample):
    products_df = (
        spark.read.parquet(f"{sample.folder}/stored_products.parquet")
        .dropDuplicates(["productid"])
        .cache()
    )
    shuffled_df = products_df.repartition(5).select(*reversed(products_df.columns))
    (summary,) = records(
        Reconciliation(products_df, shuffled_df, ["productid"]).verdict()
    )
    assert summary["matches"] and summary["common_keys"] == products_df.count()
    products_df.unpersist()


def test_mixed_types_compare_by_value_and_unmatched_columns_fail_reconciliation(spark):
    source_df = frame(
        spark,
        [(1, 27415.5, "7", "x")],
        "id int, amount double, code string, `only.here` string",
    )
    target_df = frame(
        spark,
        [("1", Decimal("27415.50"), 7, None)],
        "id string, amount decimal(9,2), code int, extra int",
    )
    reconciliation = Reconciliation(source_df, target_df, ["id"])
    assert reconciliation.cells().isEmpty() and reconciliation.orphan_keys().isEmpty()
    assert bag(reconciliation.column_differences(), "column_name", "side") == Counter(
        [("only.here", "source_only"), ("extra", "target_only")]
    )
    assert not records(reconciliation.verdict())[0]["matches"]
    with pytest.raises(SchemaMismatchError):
        reconciliation.require_same_columns()
    with pytest.raises(SchemaMismatchError):
        Reconciliation(source_df, target_df, ["extra"])


def test_empty_key_only_tables_match(spark):
    keys_df = frame(spark, [], "id int")
    (summary,) = records(Reconciliation(keys_df, keys_df, ["id"]).verdict())
    assert summary.pop("matches") and set(summary.values()) == {0}


def test_export_validation_writes_every_finding_type(spark, lake, tmp_path):
    # The fourth source line is deliberately malformed.
    (tmp_path / "source.csv").write_text(
        '﻿id,price,note\r\n1,12.50,a\r\n2,3,b\r\n"3,4,c\r\n4,5,d\r\n', "utf-8"
    )
    (tmp_path / "target.csv").write_text(
        "TechExecutorRunID\tprice\tid\n9\t12.5\t1\n9\t30\t2\n", "utf-8"
    )
    line_dfs = [
        read_export_lines(spark, str(tmp_path / f"{side}.csv"), "prices", side, ",")
        for side in ("source", "target")
    ]
    (summary,) = records(
        validate_exports(
            lake,
            line_dfs[0].unionByName(line_dfs[1]),
            ExportSpec("prices", ["id"], separator="\t"),
        )
    )
    assert not summary["matches"] and (
        summary["source_rows"],
        summary["target_rows"],
    ) == (3, 2)
    assert bag(lake.table("validation_columns").read(), "column_name", "presence") == {
        ("note", "source_only"): 1
    }
    assert bag(lake.table("validation_broken_lines").read(), "line_no", "line") == {
        (4, '"3,4,c'): 1
    }
    assert bag(lake.table("validation_orphan_rows").read(), "side", "line") == {
        ("source", "4,5,d"): 1
    }
    assert bag(
        lake.table("validation_cells").read(),
        "key_text",
        "source_value",
        "target_value",
    ) == {("2", "3", "30"): 1}


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_export_lines(
        small_split_session, str(tmp_path), "numbers", "source", ","
    )
    assert bag(lines_df, "line_no", "line") == {
        (line_no, str(line_no)): 1 for line_no in range(1, 3001)
    }


def test_reads_multiline_csv_across_splits_and_validates_entities_sequentially(
    spark, lake, tmp_path
):
    rows = [(i, f'street\n\n"{i}",\r\nfloor' if i % 3 else "plain") for i in range(300)]
    for name, encoding, line_ending, step in (
        ("source", "utf-8-sig", "\r\n", 1),
        ("target", "utf-8", "\n", -1),
    ):
        with open(tmp_path / f"{name}.csv", "w", encoding=encoding, newline="") as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [[], *[row[::step] for row in [("id", "address"), *rows]], []]
            )
    (tmp_path / "other.csv").write_text(
        "id,address\n0,elsewhere\n0,plain\n1,plain\n", "utf-8"
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lake = Lakehouse(small_split_session, lake.database, lake.location)

    def validate(entity, source, target, key="id"):
        (summary,) = records(
            validate_files(
                lake,
                f"{tmp_path}/{source}.csv",
                f"{tmp_path}/{target}.csv",
                entity,
                [key],
                ",,",
            )
        )
        return summary["matches"], summary["source_rows"], summary["target_rows"]

    assert validate("shops", "source", "other") == (False, 300, 3)
    assert (
        validate("copies", "source", "target")
        == validate("same", "source", "source")
        == (True, 300, 300)
    )
    assert bag(read_findings(lake).filter("entity = 'shops'"), "finding") == {
        ("source_only",): 298,
        ("duplicate",): 1,
        ("differs",): 1,
        ("mismatch",): 1,
    }
    with pytest.raises(SchemaMismatchError, match="ID"):
        validate("shops", "source", "target", key="ID")


def test_read_csv_applies_schema_to_crlf_files(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b"name,id\r\na,1\r\n")
    assert records(
        read_csv(spark, str(tmp_path), schema=StructType.fromDDL("name string, id int"))
    ) == [{"name": "a", "id": 1}]


def test_export_raises_when_rows_are_lost(spark):
    with pytest.raises(ValueError, match="did not survive"):
        export_and_verify(
            frame(spark, [("a",), (None,)], "only_column string"),
            make_scratch_path(spark, "csv"),
        )

"""Compare CSV parsing with Python's reader across split sizes, using synthetic files with deliberately irregular quoting."""

import csv
import io
from collections import Counter, defaultdict

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StringType

from bronzegate.functions.csv_text import split_fields
from bronzegate.plans.file_check import FINDING_COLUMN, FileCheck
from bronzegate.sources.csv_records import read_records
from bronzegate.sources.csv_tables import CsvTable
from tests.helpers import bag, frame, records


def make_session_with_split_size(spark, split_size):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_size))
    session.conf.set("spark.sql.files.maxPartitionNum", "5")
    return session


def parse_with_python_csv(text, separator=","):
    """Return (starting line number, fields) for each non-empty record. The first record is always numbered 1."""
    reader = csv.reader(io.StringIO(text, ""), delimiter=separator)
    parsed_records = []
    line_no = 1
    for fields in reader:
        parsed_records += [(line_no if parsed_records else 1, fields)] if fields else []
        line_no = reader.line_num + 1
    return parsed_records


@pytest.mark.parametrize("size, separator", [(3, ","), (40, "|"), (10**6, "\t")])
@settings(
    max_examples=2,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.randoms(use_true_random=True))
def test_matches_python_csv_reader_when_quotes_are_closed(
    spark, tmp_path_factory, size, separator, rng
):
    folder = tmp_path_factory.mktemp("csv")
    expected = []
    for file_no in range(12):
        text = "".join(
            rng.choices(
                ['"', '"', '""', separator, "\n", "\r\n", "a", " ж\\"],
                k=rng.randrange(5, 160),
            )
        )
        quotes_closed = parse_with_python_csv(text + "\nend", separator)[-1][1] == [
            "end"
        ]
        text += "" if quotes_closed else '"'
        (folder / f"{file_no}.csv").write_bytes((rng.choice(["", "﻿"]) + text).encode())
        expected += filter(None, [parse_with_python_csv(text, separator)])
    actual_by_file = defaultdict(list)
    lines_df = read_records(
        make_session_with_split_size(spark, size), str(folder), separator
    )
    for row in records(
        lines_df.withColumn("fields", split_fields(col("line"), lit(separator)))
    ):
        actual_by_file[row["file"]].append((row["line_no"], row["fields"]))
    assert sorted(map(sorted, actual_by_file.values())) == sorted(expected)


def test_mid_field_quotes_are_literal_and_unclosed_quote_corrupts_only_one_line(
    spark, tmp_path
):
    names = {part_id: "plain" for part_id in range(1_000)} | {
        10: '12" pipe',
        900: '3" nail',
    }
    lines = ["id,name", *(f"{part_id},{name}" for part_id, name in names.items())]
    lines.insert(950, '-1,"never closed')
    (tmp_path / "parts.csv").write_text("\n".join(lines))
    table = CsvTable(make_session_with_split_size(spark, 200), str(tmp_path))
    assert table.inferred_types() == {"id": LongType(), "name": StringType()}
    assert bag(table.rows(table.inferred_types()), "id", "name") == Counter(
        names.items()
    )
    assert bag(table.broken(), "line_no", "line") == {(951, '-1,"never closed'): 1}


def test_file_check_returns_full_rows_when_column_names_collide_with_internal_names(
    spark, lake, tmp_path
):
    (tmp_path / "one.csv").write_text(
        'source,side,change,a.b\n007,left,1,x\n8,"right, 5"" up",2,\n8,,,\nshort\n'
    )
    (tmp_path / "two.csv").write_text("change,a.b,source,side\n3, y ,,up\n")
    target_df = frame(
        spark,
        [("007", 1, "kept"), ("7", 4, "closed")],
        "source string, change int, reason string",
    )
    check = FileCheck(lake, "notes", str(tmp_path), target_df, ["source"]).run()
    assert bag(
        check.rows(), FINDING_COLUMN, "source", "side", "change", "a.b", "reason"
    ) == Counter(
        [
            ("both", "007", "left", 1, "x", None),
            ("source_only", "8", 'right, 5" up', 2, None, None),
            ("source_only", "8", None, None, None, None),
            ("source_only", None, "up", 3, " y ", None),
            ("target_only", "7", None, 4, None, "closed"),
        ]
    )
    assert bag(check.lone_columns.read(), "column_name", "side") == Counter(
        [("side", "source_only"), ("a.b", "source_only"), ("reason", "target_only")]
    )
    assert bag(check.broken_records.read(), "line") == {("short",): 1}
    assert check.comparison.orphan_rows().columns[0] == "_side"
    assert check.comparison.orphan_keys().columns == ["side", "source"]
    assert records(check.comparison.verdict())[0]["common_keys"] == 1


def test_rejects_duplicate_column_names_in_header(spark, tmp_path):
    (tmp_path / "twice.csv").write_text("id,ID\n1,2\n")
    with pytest.raises(ValueError, match="twice"):
        CsvTable(spark, str(tmp_path)).rows()

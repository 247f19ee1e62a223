"""Tests comparing column expressions with Python's parsers on generated and hand-picked inputs."""

import csv
import io
import json
from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, from_json, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampType,
)

from bronzegate.functions.csv_text import split_fields
from bronzegate.functions.fingerprints import key_hash
from bronzegate.functions.fitting import (
    normalize_decimal_text,
    try_cast_json,
    try_cast_text,
)
from bronzegate.functions.raw_json import (
    is_json,
    parse_json_strict,
    raw_text,
    tag_scalars,
)
from bronzegate.functions.text import parse_day, strip, format_utc
from bronzegate.queries.changes import hash_outlet_rows
from bronzegate.trade import OUTLETS
from tests.helpers import frame, records
from tests.plain import tables as plain

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
tricky_text = st.text('"\\|:,{}[] \t\n-1.etfnuж𝒳 ', max_size=8)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | tricky_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('"\\:|a1', max_size=3), children, max_size=3),
    max_leaves=6,
)


def evaluate_expression(spark, expression, texts):
    """Evaluate the expression with each input as the ``text`` column and return the results in order."""
    return [
        row["result"]
        for row in records(
            frame(spark, [(text,) for text in texts], "text string").select(
                expression.alias("result")
            )
        )
    ]


def build_tagged_value_expr():
    return from_json(tag_scalars(concat(lit('{"v":'), "text", lit("}"))), "v string")[
        "v"
    ]


@few_examples
@given(st.lists(json_values, min_size=30, max_size=40), st.booleans())
def test_tagged_values_round_trip(spark, values, escape):
    texts = [
        json.dumps(value, ensure_ascii=escape, indent=1 if escape else None)
        for value in values
    ]
    for text, result in zip(
        texts, evaluate_expression(spark, raw_text(build_tagged_value_expr()), texts)
    ):
        value = plain.parse(text)
        assert (
            json.loads(result) == json.loads(text)
            if isinstance(value, (list, dict))
            else result == plain.to_raw_text(value)
        )


@few_examples
@given(
    st.lists(
        st.tuples(json_values, st.integers(0, 12), tricky_text),
        min_size=30,
        max_size=40,
    )
)
def test_json_validation_matches_python_parser(spark, cases):
    texts = [
        text
        for value, prefix_length, suffix in cases
        for text in (
            json.dumps(value),
            json.dumps(value)[:prefix_length],
            json.dumps(value) + suffix,
        )
    ]
    texts += [
        "NaN",
        "{'a':1}",
        "01",
        '{"a":1,"a":2}',
        "[1,]",
        "{} {}",
        '1,"x":2',
        '{},"parsed":true}',
        "/**/1",
        "﻿1",
    ]
    texts += [
        "{1:2}",
        "[tru]",
        "[1.]",
        "[-]",
        "[1e]",
        "[+1]",
        "[1 2]",
        "{}]",
        "{},1]",
        "1,2",
        "",
        " null ",
        "-0.5E+3",
    ]
    for is_valid in (
        is_json("text"),
        parse_json_strict("text").isNotNull(),
        parse_json_strict(tag_scalars("text")).isNotNull(),
    ):
        assert evaluate_expression(spark, is_valid, texts) == [
            plain.parse(text) is not plain.INVALID_JSON for text in texts
        ]


def test_long_value_does_not_overflow_regex_stack(spark):
    long_text = 'a\\"b' * 200_000
    assert evaluate_expression(
        spark, raw_text(build_tagged_value_expr()), [json.dumps(long_text)]
    ) == [long_text]
    assert evaluate_expression(
        spark, split_fields(col("text"), lit(",")), ['"' + 'a""' * 200_000 + '",x']
    ) == [['a"' * 200_000, "x"]]


@pytest.mark.parametrize(
    "data_type, fitting, misfits",
    [
        (
            IntegerType(),
            {"7": 7, '"-07"': -7, "7.00": 7},
            ["7.5", "2147483648", "1e1", '" 7"', '"7\\n"', '"-"', '""', "true", "[7]"],
        ),
        (
            DecimalType(5, 2),
            {"999.990": Decimal("999.99"), '"100"': Decimal(100)},
            ["1000", "0.001", '"1,5"', '"1."', '"+1"'],
        ),
        (DoubleType(), {"1e3": 1000.0, '"0.5"': 0.5}, ['"NaN"', '"1d"']),
        (BooleanType(), {"true": True, "false": False}, ['"true"', "1", '"yes"']),
        (
            DateType(),
            {'"2024-02-29"': date(2024, 2, 29)},
            ['"2025-02-29"', '"2025"', '"2025-03-01T00:00:00Z"'],
        ),
        (
            TimestampType(),
            {
                f'"2025-03-01T{time}"': datetime(2025, 3, 1, 10, tzinfo=UTC)
                for time in ("10:00:00.000+0000", "12:00:00+02:00", "10:00Z")
            },
            [
                '"2025-03-01T10:00:00"',
                '"2025-03-01 10:00:00Z"',
                '"2025-03-01T10:61:00Z"',
            ],
        ),
        (
            StringType(),
            {"12.50": "12.50", "true": "true", '""': "", '"|x|"': "|x|"},
            ["{}", '["a"]'],
        ),
    ],
    ids=lambda value: value.simpleString() if isinstance(value, DataType) else "",
)
def test_strict_cast_returns_null_for_lossy_or_invalid_values(
    spark, data_type, fitting, misfits
):
    results = evaluate_expression(
        spark, try_cast_json(build_tagged_value_expr(), data_type), [*fitting, *misfits]
    )
    assert results == [*fitting.values(), *[None] * len(misfits)]


def test_strict_cast_rejects_nested_types(spark):
    with pytest.raises(TypeError):
        try_cast_text(col("text"), ArrayType(IntegerType()))


@few_examples
@given(
    st.lists(
        st.lists(st.text('",\t a\\ж', max_size=4), min_size=2, max_size=4),
        min_size=20,
        max_size=30,
    ),
    st.sampled_from(",\t|^"),
)
def test_split_fields_round_trips_csv_writer_output(spark, rows, separator):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="\n").writerows(rows)
    lines = [*buffer.getvalue().splitlines(), '"open', f'a{separator}"open""']
    assert evaluate_expression(
        spark, split_fields(col("text"), lit(separator)), lines
    ) == [*rows, None, None]


def test_decimal_text_is_normalized_to_canonical_form(spark):
    expected_by_input = {
        "012.50": "12.5",
        "-0.00": "0",
        "100": "100",
        "100.0": "100",
        "-00.10": "-0.1",
        "1e1": "1e1",
        "-": "-",
        "1.": "1.",
    }
    assert evaluate_expression(
        spark, normalize_decimal_text(col("text")), expected_by_input
    ) == list(expected_by_input.values())


def test_strip_removes_exactly_unicode_whitespace(spark):
    texts = [f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(0x3100)]
    assert evaluate_expression(spark, strip("text"), texts) == list(
        map(plain.strip, texts)
    )


def test_parse_day_requires_valid_date_prefix(spark):
    texts = [
        "2025-03-01T00:00:00.000Z",
        "2025-03-01x",
        "2025-02-30",
        "2025-3-01 ",
        " 2025-03-01",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate_expression(spark, parse_day("text"), texts) == list(
        map(plain.date_of, texts)
    )


def test_format_utc_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    assert evaluate_expression(
        session, format_utc(col("text").cast("timestamp")), ["2025-04-05T13:30:00.9Z"]
    ) == ["2025-04-05 13:30:00"]


def test_key_hash_distinguishes_null_positions(spark):
    keys_df = frame(spark, [(None, 1), (1, None)], "a int, b int")
    assert keys_df.select(key_hash(["a", "b"])).distinct().count() == 2


def test_outlet_row_hash_matches_sha256_and_safe_hash_has_no_collisions(spark, odd):
    rows = odd["outlet_snapshots"]
    hashed_rows = records(hash_outlet_rows(spark, odd.folder))
    assert [(row["run_id"], row["outletref"]) for row in hashed_rows] == [
        (row["run_id"], row["outletref"]) for row in rows
    ]
    values = [tuple(row[name] for name in OUTLETS.columns) for row in rows]
    concatenated = [
        "".join(str(value) for value in row if value is not None) for row in values
    ]
    assert [row["row_hash"] for row in hashed_rows] == [
        sha256(text.encode()).hexdigest() for text in concatenated
    ]
    safe_hashes = [row["safe_hash"] for row in hashed_rows]
    assert (
        len(set(safe_hashes)) == len(set(values)) == len(set(zip(safe_hashes, values)))
    )

"""Tests that sketch and sampling estimates match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from bronzegate.operators import sketches
from bronzegate.operators.sides import union_sides
from bronzegate.queries import estimates, reconciliation
from bronzegate.trade import SALES
from tests.helpers import frame, records
from tests.plain.tables import date_of, group_by


@pytest.fixture(params=["odd", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def close(estimate, expected, tolerance):
    return abs(estimate - expected) <= max(tolerance, 2)


def test_distinct_counts_are_within_five_percent(spark, tables):
    rows_by_period = {}
    for row in tables["stored_sales"]:
        if day := date_of(row["day"]):
            for period in (("day", f"{day}"), ("month", f"{day}"[:7]), ("all", "all")):
                rows_by_period.setdefault(period, []).append(row)
    actual = {
        (row["grain"], row["period"]): row
        for row in records(estimates.approx_key_counts(spark, tables.folder))
    }
    assert actual.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        assert actual[period]["row_count"] == len(rows)
        for name, columns in {
            "documents": ["docref"],
            "outlets": ["outletref"],
            "sales_keys": SALES.key,
        }.items():
            exact_count = len(group_by(rows, *columns).keys() - {None})
            assert close(actual[period][name], exact_count, 0.05 * exact_count), (
                period,
                name,
            )


def test_quantiles_are_input_values_within_rank_error(spark, tables):
    actual = {
        (row["side"], row["buyerid"]): row
        for row in records(estimates.approx_amount_quantiles(spark, tables.folder))
    }
    groups = {
        (side, buyer): sorted(row["sum"] for row in rows)
        for side, table in (("source", "source_sales"), ("target", "stored_sales"))
        for buyer, rows in group_by(
            [row for row in tables[table] if row["sum"] is not None], "buyerid"
        ).items()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        row, rank_tolerance = actual[key], 0.01 * len(values) + 1
        assert (row["value_count"], row["min_sum"], row["max_sum"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            ), (key, name)


def test_decimal_quantiles_preserve_precision(spark):
    values = [Decimal(f"{digit}2345678901234567.891") for digit in (1, 2, 3)]
    df = frame(
        spark, [(None, value) for value in values], "buyer int, amount decimal(38,3)"
    )
    (row,) = records(
        sketches.decimal_quantiles(df, ["buyer"], "amount", {"median": 0.5})
    )
    assert row["median"] == values[1]


def test_hot_keys_include_frequent_values_and_exclude_rare_ones(spark, tables):
    rows = records(estimates.approx_hot_keys(spark, tables.folder))
    total_rows = len(tables["stored_sales"])
    estimated_counts = {
        (row["column_name"], row["key_value"]): row["estimated_rows"] for row in rows
    }
    exact_counts = Counter(
        (name, None if row[name] is None else str(row[name]))
        for row in tables["stored_sales"]
        for name in ("buyerid", "outletref", "docref", "productid", "empref")
    )
    assert len(estimated_counts) == len(rows) and {
        row["total_rows"] for row in rows
    } == {total_rows}
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= estimated_counts.keys()
    assert all(
        exact_counts[value] >= 0.005 * total_rows
        and abs(count - exact_counts[value]) <= 0.005 * total_rows
        for value, count in estimated_counts.items()
    )


def test_hot_key_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    value = when(col("id") % 100 == 0, -1).when(col("id") % 3 != 0, col("id"))
    rows = records(
        sketches.frequent_values(
            spark.range(300_000).select(value.alias("value")),
            ["value"],
            estimates.HOT_KEY_MIN_SHARE,
        )
    )
    estimated_counts = {row["key_value"]: row["estimated_rows"] for row in rows}
    assert (
        estimated_counts.keys() == {"-1", None}
        and abs(estimated_counts["-1"] - 3_000) <= 300
    )


def test_key_overlap_is_within_three_percent(spark, tables):
    source = group_by(tables["source_sales"], "buyerid")
    target = group_by(tables["stored_sales"], "buyerid")
    actual = records(estimates.approx_key_overlap(spark, tables.folder))
    assert Counter(row["buyerid"] for row in actual) == Counter(
        source.keys() | target.keys()
    )
    for row in actual:
        sides = [side.get(row["buyerid"], []) for side in (source, target)]
        source_keys, target_keys = (group_by(rows, *SALES.key).keys() for rows in sides)
        assert [row["source_rows"], row["target_rows"]] == list(map(len, sides))
        for name, expected_keys in {
            "common_keys": source_keys & target_keys,
            "source_only_keys": source_keys - target_keys,
            "target_only_keys": target_keys - source_keys,
        }.items():
            assert close(
                row[name], len(expected_keys), 0.03 * len(source_keys | target_keys)
            )


def test_key_overlap_stays_accurate_beyond_sketch_capacity(spark):
    source_df, target_df = (
        spark.range(start, start + 400_000).withColumn("buyer", lit(1))
        for start in (0, 100_000)
    )
    (row,) = records(
        sketches.key_overlap(union_sides(source_df, target_df), ["buyer"], ["id"])
    )
    assert close(row["common_keys"], 300_000, 15_000) and close(
        row["source_only_keys"], 100_000, 15_000
    )


def test_ten_percent_sample_estimates_true_mismatch_rate(spark, tables):
    source = group_by(tables["source_sales"], *SALES.key)
    target = group_by(tables["stored_sales"], *SALES.key)
    keys = source.keys() | target.keys()

    def count_values(side, key):
        return Counter(
            (row["day"], row["qty"], row["sum"]) for row in side.get(key, [])
        )

    true_rate = sum(
        count_values(source, key) != count_values(target, key) for key in keys
    ) / len(keys)
    (row,) = records(reconciliation.recon_sampled_mismatch_rate(spark, tables.folder))
    sample_size = row["sampled_keys"]
    assert (row["source_rows"], row["target_rows"]) == (
        len(tables["source_sales"]),
        len(tables["stored_sales"]),
    )
    assert abs(sample_size - 0.1 * len(keys)) <= 4 * math.sqrt(0.09 * len(keys)) + 1
    assert row["mismatch_rate"] == row["mismatched_keys"] / sample_size
    assert (
        abs(row["mismatch_rate"] - true_rate)
        <= 4 * math.sqrt(true_rate * (1 - true_rate) / sample_size) + 1 / sample_size
    )

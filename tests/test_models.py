"""Tests for the ML-based checks, evaluated on held-out rows or against brute-force results."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql.functions import concat, lit

from bronzegate.models import categories, shops
from bronzegate.models.anomalies import find_anomalous_lines
from bronzegate.models.categories import predict_category
from bronzegate.models.shops import find_near_duplicate_outlets, propose_shops
from bronzegate.operators import joins
from bronzegate.queries import learning
from tests.helpers import bag, frame, records, shuffles_of
from tests.plain.snapshots import clean_last_outlets
from tests.plain.tables import date_of, group_by, is_blank


@pytest.fixture(params=["odd", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def compute_expected_pairs(outlets):
    def extract_trigrams(outlet):
        concatenated = (
            (outlet["outletname"] or "") + (outlet["outletaddress"] or "")
        ).lower()
        text = "".join(
            char for char in concatenated if char.isalpha() or char.isdecimal()
        )
        return {text[start : start + 3] for start in range(len(text) - 2)}

    pairs = {}
    for city, city_outlets in group_by(outlets, "city").items():
        trigram_sets = sorted(
            (outlet["outletref"], extract_trigrams(outlet))
            for outlet in city_outlets
            if not is_blank(city)
        )
        for (left_ref, left_trigrams), (right_ref, right_trigrams) in combinations(
            trigram_sets, 2
        ):
            if (
                left_trigrams
                and right_trigrams
                and 10 * len(left_trigrams & right_trigrams)
                >= 7 * len(left_trigrams | right_trigrams)
            ):
                pairs[left_ref, right_ref] = len(left_trigrams & right_trigrams) / len(
                    left_trigrams | right_trigrams
                )
    return pairs


def assert_finds_expected_pairs(actual_df, expected_pairs):
    rows = records(actual_df)
    pairs = {(row["left_ref"], row["right_ref"]): row["similarity"] for row in rows}
    assert len(pairs) == len(rows) and pairs.items() <= expected_pairs.items()
    assert len(pairs) >= int(0.95 * len(expected_pairs))
    assert {
        pair for pair, similarity in expected_pairs.items() if similarity == 1
    } <= pairs.keys()


def test_near_duplicates_have_no_false_positives_and_high_recall(spark, tables):
    assert_finds_expected_pairs(
        learning.near_duplicate_outlets(spark, tables.folder),
        compute_expected_pairs(clean_last_outlets(tables)),
    )


def test_duplicate_listings_are_paired_across_join_tiles(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 3)
    names = (
        ["Corner Shop 𝒳𝒴"] * 9
        + ['CORNER "shop" 𝒳𝒴'] * 4
        + [f"Corner Shop 𝒳𝒴{suffix}" for suffix in "abcdefg"]
        + ["", None]
    )
    columns = ["outletref", "outletname", "outletaddress", "city"]
    rows = [
        (
            f"{index}",
            name,
            "Long Lane 12" if name else "x",
            "-" if index == 3 else "Town",
        )
        for index, name in enumerate(names)
    ]
    outlets_df = frame(spark, rows, ", ".join(f"{name} string" for name in columns))
    assert_finds_expected_pairs(
        find_near_duplicate_outlets(outlets_df),
        compute_expected_pairs([dict(zip(columns, row)) for row in rows]),
    )


def build_labeled_subsets(tables, label_column):
    training_labels, expected_subsets = [], {}
    for outlet in clean_last_outlets(tables):
        if is_blank(outlet[label_column]):
            expected_subsets[outlet["outletref"]] = ("missing", None)
        elif outlet["outletref"].endswith(("0", "5")):
            expected_subsets[outlet["outletref"]] = ("test", outlet[label_column])
        else:
            training_labels.append(outlet[label_column])
    return Counter(training_labels), expected_subsets


def get_test_rows(rows, expected_subsets):
    assert (
        len(rows) == len(expected_subsets)
        and {row["outletref"]: (row["subset"], row["actual"]) for row in rows}
        == expected_subsets
    )
    return [row for row in rows if row["subset"] == "test"]


def test_category_predictions_outperform_majority_class_baseline(spark, tables):
    label_counts, expected_subsets = build_labeled_subsets(tables, "categorytt")
    rows = records(learning.predict_outlet_category(spark, tables.folder))
    test_rows = get_test_rows(rows, expected_subsets)
    assert {row["predicted"] for row in rows} <= label_counts.keys()
    if len(test_rows) >= 100:
        ((majority_label, _),) = label_counts.most_common(1)
        gain = sum(
            (row["predicted"] == row["actual"]) - (majority_label == row["actual"])
            for row in test_rows
        )
        assert gain / len(test_rows) >= 0.25


def test_row_without_tokens_falls_back_to_majority_class(spark):
    labeled_df = frame(
        spark,
        [("kiosk one", "small"), ("depot two", "large"), ("depot six", "large")],
        "name string, kind string",
    )
    unlabeled_df = frame(spark, [(None,), ("Kiosk ten",)], "name string")
    assert bag(
        predict_category(labeled_df, unlabeled_df, "kind", ["name"]),
        "name",
        "predicted",
    ) == {
        (None, "large"): 1,
        ("Kiosk ten", "small"): 1,
    }
    assert bag(
        predict_category(labeled_df.limit(0), unlabeled_df, "kind", ["name"]),
        "predicted",
    ) == {(None,): 2}


def test_shop_proposals_meet_precision_and_recall_thresholds(spark, tables):
    known_shops, expected_subsets = build_labeled_subsets(tables, "outletuniqueref")
    rows = records(learning.link_outlets_to_shops(spark, tables.folder))
    test_rows = get_test_rows(rows, expected_subsets)
    assert {row["proposed"] for row in rows} <= {None, *known_shops}
    linkable_count = sum(row["actual"] in known_shops for row in test_rows)
    if linkable_count >= 30:
        correct_count = sum(row["proposed"] == row["actual"] for row in test_rows)
        assert correct_count >= 0.65 * linkable_count and correct_count >= 0.8 * sum(
            row["proposed"] is not None for row in test_rows
        )


def test_forecast_outperforms_daily_mean_baseline(spark, tables):
    source_counts, stored_counts = (
        Counter(date_of(row["day"]) for row in tables[name])
        for name in ("source_sales", "stored_sales")
    )
    training_days, evaluation_days = (
        [
            window.start + timedelta(days)
            for days in range((window.end - window.start).days + 1)
        ]
        for window in (learning.TRAINING_WINDOW, learning.EVALUATION_WINDOW)
    )
    rows = records(learning.forecast_day_volume(spark, tables.folder))
    assert sorted(row["sale_date"] for row in rows) == evaluation_days
    for row in rows:
        assert (row["source_rows"], row["stored_rows"]) == (
            source_counts[row["sale_date"]],
            stored_counts[row["sale_date"]],
        )
        assert row["expected_rows"] >= 0 and row["suspicious"] == (
            row["stored_rows"] < row["expected_rows"] / 2
        )
    if source_counts.total() >= 10_000:
        daily_mean = sum(source_counts[day] for day in training_days) / len(
            training_days
        )
        forecast_error = sum(
            abs(row["expected_rows"] - row["source_rows"]) for row in rows
        )
        assert forecast_error <= 0.7 * sum(
            abs(daily_mean - source_counts[day]) for day in evaluation_days
        )


def test_only_injected_anomalies_are_flagged(spark):
    normal_rows = [
        ("", 1, qty, Decimal(qty * price))
        for qty in (1, 2, 3, 6, -1)
        for price in (9, 10, 11)
    ]
    anomalous_rows = [
        ("decimal_shift", 1, 2, Decimal(20_000)),
        ("price_high", 1, 1, Decimal(400)),
        ("price_low", 1, 1, Decimal("0.3")),
        ("quantity_high", 1, 5_000, Decimal(50_000)),
        ("sign_mismatch", 1, -2, Decimal(20)),
        ("decimal_shift", 2, 1, Decimal(10_000)),
    ]
    unscorable_rows = [
        ("", 1, 0, Decimal(5)),
        ("", 1, None, None),
        ("", None, 1, Decimal(10)),
        ("", 1, 1, Decimal(0)),
    ]
    sales_df = frame(
        spark,
        normal_rows + anomalous_rows + unscorable_rows,
        "planted string, productid bigint, qty int, sum decimal(38,3)",
    )
    products_df = frame(
        spark,
        [(1, "drinks"), (2, "drinks"), (2, None)],
        "productid bigint, category string",
    )
    assert bag(
        find_anomalous_lines(sales_df, products_df), "planted", "reason"
    ) == Counter((row[0], row[0]) for row in anomalous_rows)


def test_anomaly_is_flagged_for_rare_product_in_rare_category(spark):
    normal_rows = [
        (product, 1, Decimal(10 + line % 3))
        for product in (1, 2, 3)
        for line in range(9)
    ]
    sales_df = frame(
        spark,
        [*normal_rows, (4, 1, Decimal(11_000))],
        "productid bigint, qty int, sum decimal(38,3)",
    )
    products_df = frame(
        spark,
        [(1, "drinks"), (2, "drinks"), (3, "drinks"), (4, "rare")],
        "productid bigint, category string",
    )
    assert bag(find_anomalous_lines(sales_df, products_df), "productid", "reason") == {
        (4, "decimal_shift"): 1
    }


def test_thousandfold_outliers_in_sample_are_flagged_with_low_overall_flag_rate(
    spark, sample
):
    flagged = bag(
        learning.flag_unusual_sales(spark, sample.folder), "docref", "productid", "sum"
    )
    priced_rows = [
        row
        for row in sample["stored_sales"]
        if row["qty"] and row["sum"] and row["productid"]
    ]
    outliers = set()
    for lines in group_by(priced_rows, "productid").values():
        median_price = median(abs(row["sum"] / row["qty"]) for row in lines)
        outliers |= {
            (row["docref"], row["productid"], row["sum"])
            for row in lines
            if abs(row["sum"] / row["qty"]) > 300 * median_price
        }
    assert outliers and len(outliers & flagged.keys()) >= 0.95 * len(outliers)
    assert len(flagged) < 0.01 * len(sample["stored_sales"])


def test_same_name_shops_are_disambiguated_and_blank_city_listings_are_linked(spark):
    listings = [
        ("1", "A", "Corner shop", "Kyiv", "Anna", "111"),
        ("2", "B", "Corner shop", "Kyiv", "Boris", "222"),
        ("3", None, "Corner shop", "Kyiv", "Anna", "111"),
        ("4", None, "Corner shop", "Kyiv", None, "222"),
        ("5", "C", "Village store", "-", "Clara", "333"),
        ("6", None, "Village store", None, "Clara", "333"),
    ]
    schema = "outletref string, shop string, outletname string, city string, clientname string, edrpou string"
    outlets_df = frame(spark, listings, schema).withColumn(
        "outletaddress", lit("Main street 1")
    )
    with_labeled_duplicates_df = outlets_df.union(
        outlets_df.filter("shop IS NOT NULL").withColumn(
            "outletref", concat("outletref", lit("b"))
        )
    )
    for df in (outlets_df, with_labeled_duplicates_df):
        assert bag(propose_shops(df), "outletref", "proposed") == Counter(
            [("3", "A"), ("4", "B"), ("6", "C")]
        )


def test_exact_match_outranks_larger_shop_with_same_trigrams(spark):
    listings = [
        ("1", "A", "Main 1111"),
        ("2", "B", "Main 111"),
        ("3", "B", "Main 111"),
        ("4", None, "Main 1111"),
    ]
    outlets_df = frame(
        spark, listings, "outletref string, shop string, outletaddress string"
    ).withColumns(
        {
            "outletname": lit("Corner shop"),
            "city": lit("Kyiv"),
            "clientname": lit("Anna"),
            "edrpou": lit("1"),
        }
    )
    assert bag(propose_shops(outlets_df), "outletref", "proposed") == {("4", "A"): 1}


def test_label_pruning_does_not_change_predictions(spark, monkeypatch):
    df = spark.range(1_500).selectExpr(
        "id",
        "string(int(sqrt(id * 7 % 1500))) AS kind",
        "concat('shop w', int(sqrt(id * 7 % 1500)) + id % 2, ' x', hash(id) % 9) AS name",
    )
    labeled_df = df.filter("id % 5 > 0")
    unlabeled_df = df.filter("id % 5 = 0").drop("kind")
    unlabeled_df = unlabeled_df.union(
        frame(spark, [(-1, "shop x1"), (-2, "unheard")], "id bigint, name string")
    )
    expected = bag(
        categories.predict_category(labeled_df, unlabeled_df, "kind", ["name"]),
        "id",
        "predicted",
    )
    original_fn = categories._settled_by_leaders
    captured_dfs = []
    monkeypatch.setattr(categories, "LEADING_LABELS", 3)
    monkeypatch.setattr(
        categories,
        "_settled_by_leaders",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    assert (
        bag(
            categories.predict_category(labeled_df, unlabeled_df, "kind", ["name"]),
            "id",
            "predicted",
        )
        == expected
    )
    assert captured_dfs[0].count() > 100


def test_listings_with_unique_text_are_not_replicated_in_shuffle(
    fixed_plans, monkeypatch
):
    shuffles = []
    original_materialize = shops.materialize

    def materialize_spy(df, purpose):
        df.collect()
        shuffles.extend(shuffles_of(df))
        return original_materialize(df, purpose)

    monkeypatch.setattr(shops, "materialize", materialize_spy)
    labeled_rows = [
        (f"k{n}", f"shop {n}", "Corner", "Main Street", "Ann", "123", f"town {n}")
        for n in range(200)
    ]
    column_names = [
        "outletref",
        "shop",
        "outletname",
        "outletaddress",
        "clientname",
        "edrpou",
        "city",
    ]
    rows = [*labeled_rows, ("new", None, *labeled_rows[7][2:])]
    outlets_df = frame(
        fixed_plans.spark, rows, ", ".join(f"{name} string" for name in column_names)
    )
    assert bag(propose_shops(outlets_df), "outletref", "proposed") == {
        ("new", "shop 7"): 1
    }
    assert max(count for columns, count in shuffles if "tie" in columns) == len(rows)

from collections import Counter

import pytest

from bronzegate.llm.mixing import MixPlan, MixConfig, assign_round_robin_weights
from bronzegate.llm.queries import mix_sources
from tests.helpers import bag, frame, records
from tests.llm.corpus import documents, generate_text, split_words


def compute_expected_targets(sizes):
    weights = {
        source: (5, 2, 1)[n % 3]
        for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= over_cap


def get_report_totals(report, column):
    totals = Counter()
    for row in report:
        totals[row["source"]] += row[column]
    return totals


@pytest.fixture(scope="module")
def mix(spark):
    sources = ["Z"] * 2 + ["a"] * 90 + ["b"] * 20 + ["é"] * 12 + [None] * 30
    rows = [
        (n, generate_text(n, 5 + n % 37, 7), source) for n, source in enumerate(sources)
    ] + [(200, None, "empty")]
    docs = documents(spark, rows)
    return MixPlan(
        docs,
        assign_round_robin_weights(docs, (5, 2, 1)),
        MixConfig(block_words=8, shard_blocks=50),
    )


def test_targets_are_capped_and_met(mix):
    report = records(mix.report())
    targets = compute_expected_targets(get_report_totals(report, "size"))
    assert {row["source"]: row["target"] for row in report} == pytest.approx(targets)
    assert all(
        abs(taken - targets[source]) <= 8
        for source, taken in get_report_totals(report, "taken").items()
    )
    assert max(row["taken"] / (row["size"] or 1) for row in report) == 3


def test_shard_quotas_match_sainte_lague_apportionment(mix):
    targets = {
        row["source"]: row["target"] for row in records(mix.report()) if row["target"]
    }
    sizes = get_report_totals(records(mix.report()), "size")
    allocated = Counter()
    expected = Counter()
    sorted_sources = sorted(targets, key=lambda source: (source is not None, source))
    for block_index in range(round(sum(targets.values()) / 8)):
        eligible = [
            source
            for source in sorted_sources
            if 8 * allocated[source] < 3 * sizes[source]
        ]
        selected = max(
            eligible, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[selected] += 1
        expected[block_index // 50, selected] += 1
    assert {
        (row["shard"], row["source"]): row["blocks"] for row in records(mix.quotas())
    } == expected


def test_sampled_word_counts_round_to_whole_documents(mix):
    originals = {row["doc_id"]: row["text"] for row in records(mix.docs)}
    word_counts = Counter()
    for row in records(mix.documents()):
        assert originals[row["doc_id"]] == row["text"] and row["n_chars"] == len(
            row["text"]
        )
        word_counts[row["doc_id"]] += len(split_words(row["text"]))
    sampled_rows = [row for row in records(mix.report()) if row["taken"]]
    expected = {
        row["doc_id"]: int(row["taken"] / row["size"] + 0.5) * row["size"]
        for row in sampled_rows
    }
    assert word_counts == Counter(expected)


@pytest.mark.parametrize("quota, copies", [(40, 0), (50, 1), (140, 1), (160, 2)])
def test_last_document_is_never_truncated(spark, quota, copies):
    text = generate_text("only", 100)
    docs = documents(spark, [(1, text)])
    mixed_df = MixPlan(
        docs,
        assign_round_robin_weights(docs, (1,)),
        MixConfig(share=quota / 100, block_words=10),
    ).documents()
    assert [row["text"] for row in records(mixed_df)] == [text] * copies


def test_sampling_depends_on_seed_not_partitioning(mix):
    def collect_selection(docs, seed):
        config = MixConfig(block_words=8, shard_blocks=50, seed=seed)
        return bag(
            MixPlan(docs, assign_round_robin_weights(docs, (5, 2, 1)), config).report(),
            "doc_id",
            "taken",
        )

    assert (
        bag(mix.report(), "doc_id", "taken")
        == collect_selection(mix.docs.repartition(5), 0)
        != collect_selection(mix.docs, 1)
    )


def test_sample_data_meets_targets(spark, sample_dir, sample_docs):
    report = records(mix_sources(spark, sample_dir))
    assert {row["doc_id"]: row["size"] for row in report} == {
        r["doc_id"]: len(split_words(r["text"])) for r in sample_docs
    }
    targets = compute_expected_targets(get_report_totals(report, "size"))
    assert all(
        abs(taken - targets[source]) <= 128
        for source, taken in get_report_totals(report, "taken").items()
    )


def test_handles_edge_case_rows_and_unweighted_source(spark, odd_docs):
    plan = MixPlan(
        odd_docs,
        frame(spark, [("web", 1.0), (None, 1.0)], "source string, weight double"),
    )
    assert bag(plan.report(), "doc_id") == bag(odd_docs, "doc_id")
    mixed_df = plan.documents()
    assert mixed_df.columns == odd_docs.columns
    assert bag(mixed_df, "doc_id") == {(None,): 3, (4,): 6, (5,): 6, (7,): 3}


def test_handles_empty_input(no_docs):
    plan = MixPlan(no_docs, assign_round_robin_weights(no_docs, (1,)))
    assert plan.documents().isEmpty() and plan.report().isEmpty()


def test_quota_ties_are_broken_by_source_name(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 8), source)
            for doc_id, source in enumerate(["b", None, "a"])
        ],
    )
    plan = MixPlan(
        docs,
        assign_round_robin_weights(docs, (1,)),
        MixConfig(block_words=8, shard_blocks=1),
    )
    assert bag(plan.quotas(), "shard", "source") == {
        (0, None): 1,
        (1, "a"): 1,
        (2, "b"): 1,
    }

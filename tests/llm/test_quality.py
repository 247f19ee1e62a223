import random
import re
from collections import Counter, defaultdict

from bronzegate.llm.quality import apply_quality_rules, evaluate_documents
from bronzegate.llm.queries import evaluate_quality
from tests.helpers import assert_same_rows, bag, records
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    values = [
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]
    return dict(zip(METRIC_COLUMNS, values))


def test_computes_metrics_for_edge_case_rows(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c\n\n \na b c x a b c",
        "#*$ %&|<>\nx\r\nx\nx",
        "ab c d a bc d",
        "w " * 40_000,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 10)]
    assert_same_rows(
        evaluate_documents(documents(spark, rows)).select(METRIC_COLUMNS),
        [compute_expected_metrics(*row[:2]) for row in rows],
    )


def test_sample_data_matches_expected_metrics_and_is_mostly_retained(
    spark, sample_dir, sample_docs
):
    evaluated_df = evaluate_quality(spark, sample_dir)
    assert_same_rows(
        evaluated_df.select(METRIC_COLUMNS),
        [compute_expected_metrics(row["doc_id"], row["text"]) for row in sample_docs],
    )
    outcome_counts = bag(evaluated_df, "base_failed", "kept")
    assert (
        not outcome_counts[True, True]
        and outcome_counts[False, False] <= 0.02 * outcome_counts[False, True]
    )


def test_boilerplate_detection_counts_distinct_texts_per_host(spark):
    banner = generate_text("banner", 40)
    duplicate_text = generate_text("copied", 60)
    rows = [
        (
            n,
            f"{generate_text(n, 60)}\n{banner.upper() if n % 2 else banner}  page {n}",
            None,
        )
        for n in range(5)
    ]
    rows += [
        (5, f"{banner} page 77\n{generate_text(5, 20)}", None),
        (6, f"{generate_text(6, 60)}\n{banner} page 6", "other"),
    ]
    rows += [(n, duplicate_text, "other") for n in range(10, 20)]
    retained_by_id = {
        row["doc_id"]: row
        for row in records(apply_quality_rules(documents(spark, rows)))
    }
    assert {n: row["text"] for n, row in retained_by_id.items()} == {
        n: generate_text(n, 60) for n in range(5)
    } | {n: text for n, text, host in rows if host}
    assert retained_by_id[0]["n_chars"] == len(generate_text(0, 60))


def test_boilerplate_filtering_matches_reference(spark):
    rng = random.Random(0)
    templates = [
        generate_text(f"shared {i}", rng.randint(5, 45)) + " no. {}" for i in range(25)
    ]

    def make_page(seed):
        lines = [
            line.format(rng.randrange(99))
            for line in rng.sample(templates, rng.randint(0, 4))
        ]
        return "\n".join(
            [
                generate_text(seed, 60),
                *[rng.choice([line, line.upper(), f" {line}\t"]) for line in lines],
            ]
        )

    def normalize_lines(text):
        return [
            tuple(split_words(re.sub("[0-9]+", "0", line.lower())))
            for line in text.split("\n")
        ]

    pages = [(make_page(seed), rng.choice(["a", "b", None])) for seed in range(200)]
    rows = [(i, *page) for i, page in enumerate(pages + pages[:30])]
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in normalize_lines(text):
            texts_by_host_line[host, line].add(text)
    expected = {}
    for doc_id, text, host in rows:
        removed = {
            i: len(line)
            for i, line in enumerate(normalize_lines(text))
            if len(texts_by_host_line[host, line]) > 5
        }
        expected[doc_id] = list(removed), 2 * sum(removed.values()) <= len(
            split_words(text)
        )
    actual = records(evaluate_documents(documents(spark, rows)))
    assert {
        row["doc_id"]: (row["removed_lines"], row["kept"]) for row in actual
    } == expected
    assert 10 < sum(not is_retained for _, is_retained in expected.values()) < 100


def test_drops_short_edge_case_rows_and_preserves_others(odd_docs):
    filtered_df = apply_quality_rules(odd_docs)
    assert bag(filtered_df, *odd_docs.columns) == bag(
        odd_docs.filter("length(text) > 200"), *odd_docs.columns
    )


def test_handles_empty_input(no_docs):
    assert apply_quality_rules(no_docs).isEmpty()


def test_unrelated_documents_on_same_host_do_not_affect_results(spark):
    template = generate_text("template", 80, 20)
    pages = [(n, f"{template}\n{generate_text(n, 20)}") for n in range(6)]
    unrelated = [(n, generate_text(n, 8)) for n in range(10, 6_510)]
    baseline, with_unrelated = (
        bag(
            evaluate_documents(documents(spark, rows)).filter("doc_id < 6"),
            "doc_id",
            "kept",
            "n_removed_words",
        )
        for rows in (pages, pages + unrelated)
    )
    assert baseline == with_unrelated == {(n, False, 80): 1 for n in range(6)}

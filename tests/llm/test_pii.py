"""Tests for PII detection. All addresses, numbers and keys are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from bronzegate.llm.pii import NON_PII, BootstrapConfig, PiiDetector
from bronzegate.llm.queries import find_pii
from tests.helpers import bag, frame, records
from tests.llm.corpus import documents, generate_text


def passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn_check(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(detector, learned):
    return {
        row["doc_id"]: [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["learned"] == learned
        ]
        for row in records(detector.spans())
    }


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "256.",
        "007.",
        "4111 1111 1111 1111",
        "+1 (456) 555-2186",
        *"+-. @0😀\n9x",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(600)
    ] + ["1.2.3.00000000000004"]
    actual = collect_spans(
        PiiDetector(documents(spark, list(enumerate(texts)))), learned=False
    )
    assert actual == {
        doc_id: reference_spans(text) for doc_id, text in enumerate(texts)
    }


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000,
        "12 " * 100_000,
        "x@" + "a." * 100_000 + "b",
        "a@b.c " * 20_000,
    ]
    actual = collect_spans(
        PiiDetector(documents(spark, list(enumerate(texts)))), learned=False
    )
    assert [len(actual[doc_id]) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]


def test_bootstrap_discovers_new_identifiers_from_seed_contexts_across_iterations(
    spark,
):
    def make_sentence(seed, prefix, value):
        return (
            f"{generate_text(seed, 5)} {prefix} {value} {generate_text(-seed - 1, 5)}"
        )

    national_numbers = [f"030 5550 {n:04d}" for n in range(12)]
    texts = [
        make_sentence(n, "please ring", f"+49 30 5550 9{n:03d}") for n in range(20)
    ]
    texts += [
        make_sentence(20 + n, "please ring", number)
        for n, number in enumerate(national_numbers)
    ]
    texts += [
        make_sentence(40 + n, "or fax", number)
        for n, number in enumerate(national_numbers)
    ]
    texts += [
        make_sentence(60, "or fax", "5550-7777"),
        make_sentence(61, "order number", "5550-8888"),
    ]
    texts += [make_sentence(62, "please ring", "us")]
    detector = PiiDetector(documents(spark, list(enumerate(texts))))
    learned = {
        (kind, texts[n][start:end])
        for n, spans in collect_spans(detector, learned=True).items()
        for kind, start, end in spans
    }
    assert learned == {("phone", number) for number in [*national_numbers, "5550-7777"]}
    assert {("please ring _", "phone"), ("or fax _", "phone")} <= bag(
        detector.patterns(), "pattern", "kind"
    ).keys()


def test_bootstrap_propagates_through_long_pattern_chain(spark):
    prefixes = ["badge", "staff", "member", "holder", "worker"]
    values_by_hop = [
        [f"EMP-{hop}{n:04d}" for n in range(1_000 >> hop)]
        for hop in range(len(prefixes) + 1)
    ]
    texts = [
        f"{prefix} {value}"
        for hop, prefix in enumerate(prefixes)
        for value in values_by_hop[hop] + values_by_hop[hop + 1]
    ]
    seeds_df = frame(
        spark,
        [("staff", value) for value in values_by_hop[0]],
        "kind string, value string",
    )
    detector = PiiDetector(
        documents(spark, list(enumerate(texts))),
        seeds_df,
        BootstrapConfig(shapes=False),
    )
    learned = collect_spans(detector, learned=True)
    assert {
        texts[n][start:end] for n, spans in learned.items() for _, start, end in spans
    } == set().union(*values_by_hop)


def test_learns_new_kind_from_custom_seeds_but_ignores_duplicates_and_ambiguous_contexts(
    spark,
):
    texts = (
        [f"badge EMP-{n:05d}" for n in range(9)]
        + ["mail a@b.example"] * 30
        + ["mail ABC-12345"]
    )
    texts += [f"see u{n}@b.example, see 10.0.0.{n}" for n in range(20)] + [
        "see XYZ-12345"
    ]
    seeds_df = frame(
        spark,
        [("staff", f"EMP-{n:05d}") for n in range(8)],
        "kind string, value string",
    )
    learned = collect_spans(
        PiiDetector(documents(spark, list(enumerate(texts))), seeds_df), learned=True
    )
    assert {n: spans for n, spans in learned.items() if spans} == {
        n: [("staff", 6, 15)] for n in range(9)
    }


def test_secrets_require_discriminative_context_regardless_of_unlabeled_value_count(
    spark,
):
    def make_key(seed):
        return sha256(str(seed).encode()).hexdigest()

    texts = [f'password = "{make_key(n)}"' for n in range(8)] + [
        f'password = "pw-{n}-Xyz"' for n in range(2_000)
    ]
    num_secret_docs = len(texts)
    # Uninformative contexts: "the" also precedes half of all ordinary words, and "on" precedes dates as often as keys.
    texts += [f"{generate_text(n, 2)} the {make_key(-n)}" for n in range(1, 30)]
    texts += [" the ".join(generate_text(n, 12).split()) for n in range(200)]
    texts += [
        f"on {value}"
        for n in range(10, 20)
        for value in (make_key(f"on {n}"), f"2025-03-{n}")
    ] + ["on ref-12345"]
    learned = collect_spans(
        PiiDetector(documents(spark, list(enumerate(texts)))), learned=True
    )
    assert {n: spans for n, spans in learned.items() if spans} == {
        n: [("secret", 12, len(texts[n]) - 1)] for n in range(num_secret_docs)
    }


def test_background_rate_counts_ordinary_words_at_all_positions(spark):
    texts = [f"see u{n}@b.example" for n in range(20)] + ["see ABC-12345"]
    # Each text has 60 words with two neighbours on both sides; only the first of them follows "see".
    background = [f"oh see {generate_text(n, 62)}" for n in range(5)]
    detector = PiiDetector(
        documents(
            spark,
            list(
                enumerate(
                    texts + background + background[:1] + [generate_text("other", 104)]
                )
            ),
        )
    )
    pattern_confidences = {
        row["pattern"]: row["confidence"] for row in records(detector.patterns())
    }
    identifier_confidences = [
        row["confidence"] for row in records(detector.identifiers())
    ]
    assert pattern_confidences["see _"] == pytest.approx(
        sum(identifier_confidences)
        * (1 - 5 / (5 * 60 + 100))
        / (len(identifier_confidences) + 1)
    )


def reference_bootstrap(edges, seeds, min_confidence):
    labels = {value: (1.0, kind) for kind, value in seeds}
    while True:
        previous = dict(labels)
        for values in edges.values():
            matched_labels, support = [
                previous[value] for value in values if value in previous
            ], Counter()
            for confidence, kind in matched_labels:
                support[kind] += confidence
            label = max(
                [
                    (total / (len(matched_labels) + 1), kind)
                    for kind, total in support.items()
                ],
                default=(0, None),
            )
            if label[0] >= min_confidence and label[1] != NON_PII:
                labels |= {
                    value: max(labels.get(value, label), label) for value in values
                }
        if all(
            value in previous and labels[value][0] - previous[value][0] <= 0.01
            for value in labels
        ):
            return {
                value: label for value, label in labels.items() if label[1] != NON_PII
            }


def test_bootstrap_matches_reference_and_breaks_ties_by_kind_descending(spark):
    rng, edges = random.Random(3), defaultdict(set)
    pools = {
        kind: [f"ID-{n}{number:04d}" for number in range(60)]
        for n, kind in enumerate(["a", "b", NON_PII])
    }
    for prefix in generate_text("leads", 24).split():
        primary_pool = rng.choice(list(pools.values()))
        edges[prefix] |= {
            *rng.sample(primary_pool, 14),
            *rng.sample(pools["b"], rng.randrange(3)),
        }
    seeds = [(kind, value) for kind, values in pools.items() for value in values[:15]]
    edges |= {
        "first": {*pools["a"][:9], "ID-TIED1"},
        "second": {*pools["b"][:9], "ID-TIED1"},
    }
    docs = documents(
        spark,
        list(
            enumerate(
                f"{prefix} {value}"
                for prefix, values in edges.items()
                for value in values
            )
        ),
    )
    detector = PiiDetector(
        docs,
        frame(spark, seeds, "kind string, value string"),
        BootstrapConfig(0.71, False, 0.01),
    )
    actual = records(detector.identifiers())
    expected = reference_bootstrap(edges, seeds, 0.71)
    assert {row["value"]: row["kind"] for row in actual} == {
        value: kind for value, (_, kind) in expected.items()
    }
    assert all(
        row["confidence"] == pytest.approx(expected[row["value"]][0]) for row in actual
    )
    assert expected["ID-TIED1"] == (0.9, "b") and len(expected) > 70


def test_detects_pii_in_sample_data(spark, sample_dir, sample_docs):
    results_by_id = {row["doc_id"]: row for row in records(find_pii(spark, sample_dir))}
    for row in sample_docs:
        spans, result = reference_spans(row["text"]), results_by_id[row["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            result["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(result["spans"].split(","))
        assert all(
            result[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert not result["n_spans"] or re.search("[0-9]", row["text"])
    assert (
        sum(
            row["n_learned"] - row["spans"].count("secret")
            for row in results_by_id.values()
        )
        <= len(results_by_id) / 100
    )
    secret_hits = [
        f"secret:{match.start(1)}:{match.end(1)}"
        in results_by_id[row["doc_id"]]["spans"].split(",")
        for row in sample_docs
        for match in re.finditer('(?i)token = "([0-9a-f]+)"', row["text"] or "")
    ]
    assert sum(secret_hits) >= 0.9 * len(secret_hits) > 0


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert bag(PiiDetector(odd_docs).spans(), "doc_id") == bag(odd_docs, "doc_id")
    assert PiiDetector(no_docs).spans().isEmpty()

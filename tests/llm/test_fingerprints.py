from collections import Counter
from math import log2, sqrt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bronzegate.llm.fingerprints import (
    BITS_PER_FEATURE,
    FILTER_BITS,
    FEATURES_PER_FILTER,
    MIN_ENTROPY,
    MIN_POPULARITY,
    TYPICAL_ENTROPY,
    WINDOW_SIZE,
    compare_fingerprints,
    compute_digests,
    fingerprint_documents,
    likeness,
    window_ranks,
)
from bronzegate.llm.workers import splitmix64
from tests.helpers import bag, records
from tests.llm.corpus import generate_text


def test_windows_are_ranked_by_deviation_from_typical_entropy():
    text = (
        generate_text(1, 40)
        + "ab" * 30
        + "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        + "aaabbcd" * 9
    ).encode()
    byte_counts = [
        Counter(text[i : i + WINDOW_SIZE]).values()
        for i in range(len(text) - WINDOW_SIZE + 1)
    ]
    entropy = np.array(
        [
            -sum(count / WINDOW_SIZE * log2(count / WINDOW_SIZE) for count in counts)
            for counts in byte_counts
        ]
    )
    ranks = window_ranks(np.frombuffer(text, np.uint8))
    is_eligible = entropy >= MIN_ENTROPY
    deviations = np.abs(entropy - TYPICAL_ENTROPY)[is_eligible][
        np.argsort(ranks[is_eligible])
    ]
    assert (
        np.diff(deviations).max() < 0.01
        and ranks[~is_eligible].min() > ranks[is_eligible].max()
    )


def plain_chain(text):
    """Return the set bits of each Bloom filter, using a non-vectorized reference implementation."""
    ranks = window_ranks(np.frombuffer(text, np.uint8))
    padding_rank = window_ranks(np.zeros(WINDOW_SIZE, np.uint8))[0]
    neighbourhoods = (
        range(max(i, 0), min(i + WINDOW_SIZE, len(ranks)))
        for i in range(1 - WINDOW_SIZE, len(ranks))
    )
    popularity = Counter(
        min(offsets, key=ranks.__getitem__) for offsets in neighbourhoods
    )
    feature_offsets = [
        i
        for i in sorted(popularity)
        if popularity[i] >= MIN_POPULARITY and ranks[i] != padding_rank
    ]
    filters = []
    for feature_index, feature in enumerate(
        dict.fromkeys(text[i : i + WINDOW_SIZE] for i in feature_offsets)
    ):
        feature_hash = np.zeros(1, np.uint64)
        for word in np.frombuffer(feature, "<u8"):
            feature_hash = splitmix64(feature_hash ^ word)
        filters += [set()] * (feature_index % FEATURES_PER_FILTER == 0)
        filters[-1] |= {
            int(feature_hash[0]) // FILTER_BITS**k % FILTER_BITS
            for k in range(BITS_PER_FEATURE)
        }
    return filters


def reference_similarity(left, right):
    def score_overlap(bits, other_bits):
        expected_overlap = len(bits) * len(other_bits) / FILTER_BITS
        max_overlap = min(len(bits), len(other_bits))
        cutoff = min(expected_overlap + 2 * sqrt(expected_overlap), max_overlap - 1)
        return max(
            max_overlap * (len(bits & other_bits) - cutoff) / (max_overlap - cutoff), 0
        )

    best_scores = [
        max(score_overlap(bits, other_bits) for other_bits in b)
        for a, b in ((left, right), (right, left))
        for bits in a
    ]
    return sum(best_scores) / sum(map(len, left + right))


def test_digests_and_similarity_match_reference_implementation():
    text = generate_text("first", 1_500)
    texts = [
        doc.encode()
        for doc in (
            text + "-" * 99 + text[:500],
            text[4_000:] + generate_text("second", 900),
            generate_text(3, 20),
        )
    ]
    expected_chains = list(map(plain_chain, texts))
    digests = compute_digests(texts)
    for chain, digest in zip(expected_chains, digests):
        filters = np.unpackbits(np.frombuffer(digest, np.uint8)).reshape(
            -1, FILTER_BITS
        )
        assert [set(np.flatnonzero(bits)) for bits in filters] == chain
    assert len(expected_chains[0]) > 1
    for i in (1, 2):
        assert likeness(digests[0], digests[i]) == pytest.approx(
            reference_similarity(expected_chains[0], expected_chains[i])
        )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.binary(max_size=150) | st.text("ab c", max_size=150).map(str.encode),
        min_size=1,
        max_size=6,
    )
)
def test_digest_is_independent_of_other_texts_in_batch(texts):
    batch_digests = compute_digests(texts)
    assert batch_digests == [compute_digests([text])[0] for text in texts]
    assert [bool(digest) for digest in batch_digests] == [bool(text) for text in texts]


def test_long_text_digest_is_independent_of_batch_offset():
    long_text = generate_text("long", 40_000).encode()
    assert (
        compute_digests([b"x" * 12_345, long_text])[1]
        == compute_digests([long_text])[0]
    )


def test_similarity_increases_with_shared_content():
    for size in (60, 600, 6_000):
        text, other_text = (
            generate_text(size, size).encode(),
            generate_text(-size - 1, size).encode(),
        )
        mixed_texts = [
            text[: len(text) * quarters // 4]
            + other_text[len(other_text) * quarters // 4 :]
            for quarters in range(4)
        ]
        base_digest, *mixed_digests = compute_digests([text, *mixed_texts])
        scores = [likeness(base_digest, digest) for digest in mixed_digests]
        assert scores == sorted(scores) and scores[0] < 0.05 and 0.3 < scores[2] < 0.65
        assert (
            likeness(base_digest, base_digest) == 1
            and likeness(base_digest, b"") == 0
            and likeness(mixed_digests[2], base_digest) == scores[2]
        )


def test_compares_stored_fingerprints_of_edge_case_rows(odd_docs, no_docs):
    pairs_df = odd_docs.selectExpr("*", "IF(doc_id = 6, 'other', text) AS twin")
    result_df = compare_fingerprints(
        fingerprint_documents(pairs_df, against=["twin"]),
        "fingerprint",
        "twin_fingerprint",
    )
    assert bag(result_df, "doc_id") == bag(odd_docs, "doc_id")
    for row in records(result_df):
        assert (row["fingerprint"] == "") == (row["doc_id"] in (1, 2))
        assert row["likeness"] == row["near_twin"] and (row["near_twin"] == 1) == (
            row["doc_id"] != 6
        )
    assert fingerprint_documents(no_docs).isEmpty()

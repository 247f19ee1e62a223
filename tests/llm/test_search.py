import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bronzegate.llm import search
from bronzegate.llm.best_position import ImpactLists
from bronzegate.llm.queries import RANK_DOCUMENTS_SQL, rank_documents
from bronzegate.llm.search import TERM_PATTERN, Bm25, LexicalIndex
from tests.helpers import assert_same_rows, bag, frame
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def make_impact_lists(posting_lists):
    entries = np.array(
        [entry for postings in posting_lists for entry in sorted(postings.items())],
        np.int64,
    ).reshape(-1, 2)
    return ImpactLists(
        np.array([len(postings) for postings in posting_lists], np.int64), *entries.T
    )


def items(spark, rows):
    return add_conflicting_columns(frame(spark, rows, "item_id bigint, text string"))


def reference_search(docs, queries, top_k, k1_tenths=20, b_percent=50):
    def tokenize(text):
        return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())

    indexed_docs = [
        (row[0], Counter(tokenize(row[1]))) for row in docs if tokenize(row[1])
    ]
    doc_freqs = Counter(term for _, tf in indexed_docs for term in tf)
    total_length = sum(tf.total() for _, tf in indexed_docs)

    def bm25_score(tf, query_terms):
        length_norm = k1_tenths * (
            100 - b_percent + b_percent * tf.total() * len(indexed_docs) // total_length
        )
        idfs = {
            term: floor(
                1000 * log((2 * len(indexed_docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms & set(tf)
        }
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for term, idf in idfs.items()
        )

    hits = Counter()
    for item_id in {row[0] for row in queries}:
        query_terms = {
            term for row in queries if row[0] == item_id for term in tokenize(row[1])
        }
        ranked = sorted(
            (-bm25_score(tf, query_terms), doc_id is not None, doc_id)
            for doc_id, tf in indexed_docs
        )[:top_k]
        hits.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked, 1)
            if neg_score
        )
    return hits


def collect_hits(hits_df):
    return bag(hits_df, "item_id", "rank", "doc_id", "score")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.dictionaries(st.integers(0, 60), st.integers(0, 4)), max_size=5),
    st.integers(1, 9),
    st.integers(1, 6),
)
def test_best_position_algorithm_matches_exhaustive_scoring(
    posting_lists, top_k, min_score
):
    index = make_impact_lists(posting_lists)
    for term_ids in (range(len(posting_lists)), range(0, len(posting_lists), 2)):
        scores = sum(
            (Counter(posting_lists[term_id]) for term_id in term_ids), Counter()
        )
        expected = sorted(
            (-score, doc_id) for doc_id, score in scores.items() if score >= min_score
        )[:top_k]
        result = index.best(np.array(term_ids, np.int64), top_k, min_score)
        assert list(zip(-result.scores, result.documents)) == expected


def test_positions_seen_via_another_list_enable_early_termination():
    # The second list's impacts are too low for it to be scanned at first.
    # An upper bound based on the last scanned position would stay at 400.
    high_impact = {doc_id: 1_000 if doc_id < 8 else 999 for doc_id in range(5_000)}
    low_impact = {doc_id: 400 if doc_id < 8 else 1 for doc_id in range(5_000)}
    result = make_impact_lists([high_impact, low_impact]).best(np.arange(2), top=8)
    assert (list(result.documents), result.scored) == (list(range(8)), 8)


def test_search_continues_when_upper_bound_equals_kth_score():
    first_postings = {0: 5} | {doc_id: 10 for doc_id in range(1, 9)}
    second_postings = {0: 5} | {doc_id: 10 for doc_id in range(9, 17)}
    assert list(
        make_impact_lists([first_postings, second_postings])
        .best(np.arange(2), top=3)
        .documents
    ) == [0, 1, 2]


def test_sharded_search_with_batched_queries_matches_reference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "BLOCK_BYTES", 1_000)
    rng = random.Random(0)
    words = generate_text("words", 60).split()

    def generate_zipf_text(max_words):
        return " ".join(
            rng.choices(
                words, [1 / rank for rank in range(1, 61)], k=rng.randint(0, max_words)
            )
        )

    docs = [(rng.randrange(10**6), generate_zipf_text(8)) for _ in range(1_500)]
    queries = [(n, generate_zipf_text(7)) for n in range(30)]
    LexicalIndex.build(documents(spark, docs), f"{tmp_path}/index", shard_bytes=3_000)
    hits_df = LexicalIndex(spark, f"{tmp_path}/index").search(
        items(spark, queries), top=7, scoring=Bm25(12, 75)
    )
    assert collect_hits(hits_df) == reference_search(docs, queries, 7, 12, 75)


def test_separately_indexed_crawls_rank_as_single_corpus(spark, tmp_path):
    rng = random.Random(1)
    words = generate_text("words", 30).split()
    docs = [
        (doc_id, " ".join(rng.choices(words[: 5 + doc_id // 10], k=rng.randint(0, 9))))
        for doc_id in range(250)
    ]
    crawls = {
        f"{tmp_path}/first": docs[:200],
        f"{tmp_path}/empty": [],
        f"{tmp_path}/second": docs[200:],
    }
    for index_dir, crawl in crawls.items():
        LexicalIndex.build(documents(spark, crawl), index_dir, shard_bytes=3_000)
    queries = [(item_id, " ".join(rng.sample(words, 4))) for item_id in range(10)]
    assert collect_hits(
        LexicalIndex(spark, *crawls).search(items(spark, queries), top=5)
    ) == reference_search(docs, queries, 5)


def test_handles_edge_case_documents_and_queries(spark, odd_docs, tmp_path):
    queries = [
        (None, generate_text("repeated", 70)),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "unheard"),
        (7, "中文 😀"),
    ]
    queries += [
        (5, "TEXT'S Ünïcode ünïcode"),
        (6, generate_text("long", 30_000)),
        *[(7, generate_text("no id", 9))] * 2,
    ]
    hits_df = LexicalIndex.build(odd_docs, f"{tmp_path}/index").search(
        items(spark, queries), top=3
    )
    assert collect_hits(hits_df) == reference_search(make_edge_case_rows(), queries, 3)


def test_handles_empty_input_and_rejects_zero_top_k(spark, no_docs, tmp_path):
    assert (
        LexicalIndex.build(no_docs, f"{tmp_path}/empty")
        .search(items(spark, [(1, "word")]))
        .isEmpty()
    )
    index = LexicalIndex.build(documents(spark, [(1, "word")]), f"{tmp_path}/filled")
    assert index.search(items(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        index.search(items(spark, []), top=0)


def test_sample_data_matches_reference_sql(spark, sample):
    columns, expected = sample.sql(RANK_DOCUMENTS_SQL)
    actual_df = rank_documents(spark, sample.folder)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, expected)

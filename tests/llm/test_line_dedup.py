from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from bronzegate.llm import line_hashing
from bronzegate.llm.line_dedup import (
    LineMatchConfig,
    find_duplicate_lines,
    remove_duplicate_lines,
    report_line_dedup,
)
from bronzegate.llm.queries import read_documents
from bronzegate.storage.scratch import materialize
from tests.helpers import bag, frame, records
from tests.llm.corpus import (
    documents,
    edited,
    find_connected_components,
    generate_text,
    is_jaccard_similar,
    split_words,
)


def get_shingles(line, width=5):
    line = line.strip(" \t\v\f\r").lower()
    return {line[i : i + width] for i in range(max(len(line) - width + 1, 1))}


def test_duplicate_lines_match_brute_force(spark):
    long_line = generate_text("long line", 120)
    texts = [
        "\n".join(
            [
                generate_text(seed, 12),
                edited(long_line, seed % 9, seed),
                "",
                "Read more",
            ]
        )
        for seed in range(45)
    ]
    texts += ["  READ MORE\r\nread less\nread less", "ha " * 200, "ha " * 900, " \n \n"]
    entries = [
        (doc_id, line_no, get_shingles(line))
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
        if split_words(line)
    ]
    labels = find_connected_components(
        len(entries), lambda i, j: is_jaccard_similar(entries[i][2], entries[j][2], 80)
    )
    expected = [
        (*entry[:2], *entries[root][:2])
        for entry, root in zip(entries, labels)
        if entry is not entries[root]
    ]
    duplicates_df = find_duplicate_lines(documents(spark, list(enumerate(texts))))
    assert bag(
        duplicates_df, "doc_id", "line_no", "kept_doc_id", "kept_line_no"
    ) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize("width, edits", [(5, 5), (12, 2)])
def test_detects_pairs_just_above_threshold_without_false_positives(
    spark, width, edits
):
    pairs = [
        (
            line := generate_text(seed, 45 + seed % 100),
            edited(line, edits + seed % 4, seed),
        )
        for seed in range(900)
    ]
    shingle_pairs = [[get_shingles(line, width) for line in pair] for pair in pairs]
    similar_ids = {
        doc_id
        for doc_id, pair in enumerate(shingle_pairs)
        if is_jaccard_similar(*pair, 80)
    }
    borderline_ids = {
        doc_id
        for doc_id in similar_ids
        if not is_jaccard_similar(*shingle_pairs[doc_id], 85)
    }
    docs = documents(
        spark, [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
    )
    report = records(report_line_dedup(docs, LineMatchConfig(shingle_chars=width)))
    detected_ids = {row["doc_id"] for row in report if row["n_removed"]}
    assert len(borderline_ids) > 150 and len(similar_ids) < 700
    assert detected_ids <= similar_ids and len(
        detected_ids & borderline_ids
    ) >= 0.98 * len(borderline_ids)
    assert all(
        row["text"] == "\n".join(pairs[row["doc_id"]][: 2 - row["n_removed"]])
        for row in report
    )


def test_sample_data_duplicate_lines_match_brute_force(spark, sample_dir, sample_docs):
    line_shingles = {
        (row["doc_id"], line_no): get_shingles(line)
        for row in sample_docs
        for line_no, line in enumerate((row["text"] or "").split("\n"))
        if split_words(line)
    }
    sizes, inverted_index, labels = (
        np.array(list(map(len, line_shingles.values()))),
        defaultdict(list),
        np.arange(len(line_shingles)),
    )
    for i, shingles in enumerate(line_shingles.values()):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    inverted_index = {
        shingle: np.array(postings) for shingle, postings in inverted_index.items()
    }
    for shingles in line_shingles.values():
        overlaps = np.bincount(
            np.concatenate([inverted_index[shingle] for shingle in shingles]),
            minlength=len(line_shingles),
        )
        matched_labels = labels[
            100 * overlaps >= 80 * (sizes + len(shingles) - overlaps)
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    expected = {line_key for i, line_key in enumerate(line_shingles) if labels[i] != i}
    actual = bag(
        find_duplicate_lines(read_documents(spark, sample_dir)), "doc_id", "line_no"
    ).keys()
    assert actual <= expected and len(actual) >= 0.998 * len(expected) > 0


def test_splits_large_buckets_without_separating_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(line_hashing, "SCANNED_BUCKET", 10)
    # With one hash per band, lines that share only a prefix collide, simulating the large buckets of a big corpus.
    config = LineMatchConfig(bands=60, band_hashes=1)
    prefix = generate_text("opening", 12)
    original = generate_text("original", 80)
    prefixed_lines = [f"{prefix} {generate_text(seed, 50)}" for seed in range(150)]
    texts = (
        prefixed_lines
        + [edited(line, 2, 0) for line in prefixed_lines[:20]]
        + [edited(original, 1, seed) for seed in range(40)]
    )
    texts += ["ha " * 30, "ha " * 3_000]
    signatures_df = config.signatures(
        frame(spark, list(enumerate(texts)), "item bigint, line string")
    )
    signatures_df = materialize(signatures_df, "signatures")
    buckets_by_item = defaultdict(set)
    for row in records(line_hashing.bucket_members(signatures_df, config)):
        buckets_by_item[row["item"]].add(row["bucket"])
    bucket_sizes = bag(
        signatures_df.selectExpr("explode(buckets) AS bucket").filter(
            "item BETWEEN 20 AND 149"
        ),
        "bucket",
    )
    num_large_bucket_members = sum(size for size in bucket_sizes.values() if size > 10)
    assert (
        sum(len(buckets_by_item[item]) for item in range(20, 150))
        < num_large_bucket_members / 10
    )
    assert all(
        buckets_by_item[item] & buckets_by_item[150 + item] for item in range(20)
    )
    assert set.intersection(*[buckets_by_item[item] for item in range(170, 210)])
    assert (
        buckets_by_item[210] == buckets_by_item[211] and len(buckets_by_item[210]) == 60
    )


@pytest.mark.parametrize("bins", [60, 70])
def test_each_bin_scans_only_relevant_blocks_and_finds_its_min_hash(spark, bins):
    config = LineMatchConfig(bands=bins, band_hashes=1)
    lines_df = frame(
        spark,
        [
            (num_words, generate_text(num_words, num_words))
            for num_words in (1, 4, 20, 300)
        ],
        "item bigint, line string",
    )
    signatures_df = config.signatures(lines_df)
    assert (
        signatures_df._jdf.queryExecution().optimizedPlan().toJSON().count('"filter":[')
        >= bins
    )
    hashes_df = config.shingle_sets(lines_df).selectExpr(
        "item", "explode(content) AS hash"
    )
    binned_df = hashes_df.selectExpr(
        "item", f"int((hash >>> 32) * {bins} >> 8) AS value"
    )
    min_hashes_df = binned_df.groupBy("item", expr("value >> 24 AS bin")).agg(
        expr("min(value & 16777215) AS value")
    )
    expected = bag(
        min_hashes_df.selectExpr("item", "bin", "xxhash64(bin, value) AS bucket"),
        "item",
        "bin",
        "bucket",
    )
    actual = bag(
        signatures_df.selectExpr("item", "posexplode(buckets) AS (bin, bucket)"),
        "item",
        "bin",
        "bucket",
    )
    assert len(expected) > bins and expected <= actual


def test_drops_emptied_documents_and_keeps_edge_case_rows(spark, odd_docs):
    extra_docs = documents(
        spark,
        [
            (8, generate_text("one text", 60)),
            (9, f"{generate_text('one text', 60)}\n\nnew"),
        ],
    )
    deduped_df = remove_duplicate_lines(
        odd_docs.unionByName(extra_docs, allowMissingColumns=True)
    )
    assert deduped_df.columns == odd_docs.columns
    columns = ["doc_id", "text", "source", "row"]
    assert bag(deduped_df, *columns) == {
        **bag(odd_docs, *columns),
        (9, "\nnew", "web", None): 1,
    }
    assert all(row["n_chars"] == len(row["text"] or "") for row in records(deduped_df))


def test_handles_empty_input(no_docs):
    assert report_line_dedup(no_docs).isEmpty()


def test_removes_short_lines_differing_by_one_word(spark):
    def make_pair(length):
        line = generate_text(length, 60)[:length]
        # The differing word is a one-digit counter in the shortest lines and a longer word in the rest.
        word_length = 1 if length < 100 else 4
        return [
            f"{line[: length // 2]} {digit * word_length} {line[length // 2 + word_length + 2 :]}"
            for digit in "12"
        ]

    pairs = {length: make_pair(length) for length in range(60, 181, 4)}
    docs = documents(
        spark, [(length, "\n".join(lines)) for length, lines in pairs.items()]
    )
    assert bag(report_line_dedup(docs), "doc_id", "text") == {
        (length, lines[0]): 1 for length, lines in pairs.items()
    }


def test_detects_very_short_lines_at_threshold(spark):
    pairs = [
        (line := generate_text(seed, 20).replace(" ", "")[:24], line[:20])
        for seed in range(1_000)
    ]
    docs = documents(
        spark, [(doc_id, "\n".join(pair)) for doc_id, pair in enumerate(pairs)]
    )
    assert bag(report_line_dedup(docs), "n_removed")[(1,)] >= 970

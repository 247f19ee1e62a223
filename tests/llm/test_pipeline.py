from hashlib import sha256

import corpus_pipeline
from bronzegate.llm.queries import RANKS_FILE
from bronzegate.storage.scratch import materialize
from tests.helpers import records
from tests.llm.corpus import (
    documents,
    edited,
    generate_text,
    require_vocabulary_path,
    split_words,
)

require_vocabulary_path(RANKS_FILE)


def collect_pipeline_outputs(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, "unused"), name)
    return results


def test_each_stage_produces_expected_output(spark):
    shared_line = generate_text("shared", 20)
    original = generate_text("original", 400, 4)
    rows = [(n, generate_text(n, 200, 20), "ab"[n % 2]) for n in range(20)]
    rows += [
        (20, "too short", "a"),
        (21, f"{generate_text(21, 80)}\n{shared_line}", "a"),
    ]
    rows += [(22, f"{shared_line}\n{generate_text(22, 80)}", "b")]
    # Same words with different line breaks: a duplicate document with no duplicate lines.
    rows += [(23, original, "a"), (24, generate_text("original", 400, 7), "b")]
    # A near-duplicate that is too short to keep after line deduplication.
    rows += [
        (
            25,
            edited(generate_text(0, 200, 20), 1, 0)
            + " and a few more words of its own at the very end",
            "a",
        )
    ]
    outputs = {
        name: records(result)
        for name, result in collect_pipeline_outputs(
            spark, documents(spark, rows)
        ).items()
    }
    ids = {name: {row["doc_id"] for row in result} for name, result in outputs.items()}
    assert ids["quality_rules"] == set(range(26)) - {20} and ids["line_dedup"] == ids[
        "quality_rules"
    ] - {25}
    assert min(len(split_words(row["text"])) for row in outputs["near_dedup"]) >= 50
    assert [
        row["doc_id"] for row in outputs["line_dedup"] if shared_line in row["text"]
    ] == [21]
    assert ids["near_dedup"] == ids["line_dedup"] - {24}
    word_counts = {
        source: sum(
            len(r["text"].split()) for r in outputs["mixing"] if r["source"] == source
        )
        for source in "ab"
    }
    assert 2.3 < word_counts["a"] / word_counts["b"] < 2.7
    assert sorted(
        (row["doc_id"], row["decoded_sha256"]) for row in outputs["bpe"]
    ) == sorted(
        (row["doc_id"], sha256(row["text"].encode()).hexdigest())
        for row in outputs["mixing"]
    )


def test_all_stages_handle_edge_case_rows(spark, odd_docs):
    *filtered_dfs, encoded_df = collect_pipeline_outputs(spark, odd_docs).values()
    assert all(
        df.schema == filtered_dfs[0].schema and df.columns == odd_docs.columns
        for df in filtered_dfs
    )
    assert {row["doc_id"] for row in records(encoded_df)} == {None, 4, 5, 6}


def test_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

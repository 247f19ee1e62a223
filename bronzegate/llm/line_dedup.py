"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from bronzegate.llm.documents import (
    DOC_KEY,
    configured,
    has_word,
    has_min_words,
    key_columns,
    lines,
    lookup,
    pack_documents,
    unpack_documents,
    text_or_empty,
    remove_lines,
)
from bronzegate.llm.line_hashing import LineMatchConfig, bucket_members
from bronzegate.llm.linking import JaccardSimilarity, group_similar
from bronzegate.operators.joins import skew_safe_join
from bronzegate.storage.scratch import materialize

_SPARK_CONF = {
    # Each step materializes a well-compressed result, so its shuffle files can be cleaned up when it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # The JVM does not JIT-compile methods above this size, so fall back from whole-stage to per-operator codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def _group_similar_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the position of every line that matches another, along with the ``root`` of its group.

    The input is scanned twice: once to compute signatures, and once to fetch the positions and text of candidate lines.
    """
    lines_df = docs.select(
        *key_columns(),
        posexplode_outer(lines(text_or_empty())).alias("line_no", "line"),
    )
    lines_df = lines_df.filter(has_word(col("line"))).withColumn(
        "item", xxhash64("line")
    )
    signatures = materialize(config.signatures(lines_df), "signatures")
    members = bucket_members(signatures, config)
    exact_duplicates = signatures.filter(col("copies") > 1).select("item")

    candidates = members.unionByName(
        exact_duplicates, allowMissingColumns=True
    ).groupBy("item")
    candidates = lookup(
        candidates.agg((count("bucket") > 0).alias("compared")), "wanted-lines"
    )
    occurrences = lines_df.join(candidates, "item").withColumn(
        "line", when(col("compared"), col("line"))
    )
    occurrences = materialize(occurrences, "lines")

    def fetch_shingles(items: DataFrame) -> DataFrame:
        return config.shingle_sets(occurrences.join(items, "item"))

    roots = group_similar(members, fetch_shingles, JaccardSimilarity(config.percent))
    self_links = exact_duplicates.union(roots.select("root")).withColumn(
        "root", col("item")
    )
    groups = (
        roots.unionByName(self_links).groupBy("item").agg(F.min("root").alias("root"))
    )
    return occurrences.select(*DOC_KEY, "line_no", "item").join(
        lookup(groups, "line-groups"), "item"
    )


def find_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return the lines to remove: the document key, the 0-based ``line_no``, and the canonical line that is kept.

    Lines that match directly or transitively form a group. The line with the lowest ``doc_id``, then the lowest line
    number, is kept and identified by ``kept_doc_id`` and ``kept_line_no``. Blank lines are never removed.
    """
    with configured(docs.sparkSession, _SPARK_CONF):
        matched_lines = _group_similar_lines(docs, config)
    line_key = struct(*DOC_KEY, "line_no")
    canonical_lines = matched_lines.groupBy("root").agg(F.min(line_key).alias("keeper"))
    return (
        skew_safe_join(matched_lines, canonical_lines, ["root"], "inner")
        .filter(line_key != col("keeper"))
        .select(
            *DOC_KEY,
            "line_no",
            col("keeper.doc_id").alias("kept_doc_id"),
            col("keeper.line_no").alias("kept_line_no"),
        )
    )


def _with_lines_to_remove(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    removals = (
        find_duplicate_lines(docs, config)
        .groupBy(*DOC_KEY)
        .agg(collect_set("line_no").alias("removed"))
    )
    return skew_safe_join(
        pack_documents(docs),
        lookup(removals, "removed-lines", 32 + 4 * size("removed")),
        DOC_KEY,
    )


def report_line_dedup(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, non-blank line count ``n_lines``, ``n_removed`` and deduplicated ``text``."""
    text = col("row.text")
    return _with_lines_to_remove(docs.select("doc_id", "text"), config).select(
        "doc_id",
        size(F.filter(lines(coalesce(text, lit(""))), has_word))
        .cast("bigint")
        .alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("bigint").alias("n_removed"),
        remove_lines(text, col("removed")).alias("text"),
    )


def remove_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig(), min_words: int = 0
) -> DataFrame:
    """Remove duplicate lines and drop documents left with fewer than ``min_words`` words.

    A document that loses all its words is always dropped. By default, one that was already blank is kept.
    """
    text = col("text")
    deduped_df = _with_lines_to_remove(docs, config).withColumn(
        "text", remove_lines(col("row.text"), col("removed"))
    )
    should_keep = (
        has_min_words(text, min_words)
        if min_words
        else col("removed").isNull() | has_word(text)
    )
    return unpack_documents(deduped_df.filter(should_keep), text)

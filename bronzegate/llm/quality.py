"""Document quality filtering, and boilerplate removal based on per-host line frequency.

Only built-in Spark functions are used. Texts are scanned once to evaluate the rules, and only hashes are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bronzegate.functions.columns import let
from bronzegate.llm.documents import (
    DOC_KEY,
    has_word,
    key_columns,
    lines,
    lookup,
    pack_documents,
    unpack_documents,
    text_or_empty,
    remove_lines,
    words,
)
from bronzegate.operators.joins import skew_safe_join
from bronzegate.storage.scratch import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_DOC_HOST_KEY = [*DOC_KEY, "host"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    It needs at least ``min_words`` words, of which at most ``max_repeat_percent`` are in repeated word trigrams.

    A line is boilerplate if it occurs in more than ``max_line_documents`` documents of the same host, regardless of the
    host's size. Case, whitespace and numeric values are ignored. Identical texts count as one document, so duplicates
    don't turn the original into boilerplate. A document is rejected as ``depleted`` if removing boilerplate would drop
    more than ``max_lost_percent`` of its words. A null host is treated like any other host.
    """

    host: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_lost_percent: int = 50


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""

    def hash_trigram(start: Column) -> Column:
        return struct(
            xxhash64(*[all_words[start + offset] for offset in range(3)]).alias("hash"),
            start.alias("at"),
        )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            previous = get(sorted_trigrams, index - 1)
            following = get(sorted_trigrams, index + 1)
            return (trigram["hash"] == previous["hash"]) | (
                trigram["hash"] == following["hash"]
            )

        return F.filter(sorted_trigrams, is_duplicate)["at"]

    trigrams = sort_array(
        transform(sequence(lit(0), size(all_words) - 3), hash_trigram)
    )
    repeated_positions = flatten(
        transform(
            let(trigrams, find_duplicate_starts),
            lambda start: sequence(start, start + 2),
        )
    )
    return when(
        size(all_words) > 3, size(array_distinct(repeated_positions))
    ).otherwise(0)


def _line_stats(line: Column, number: Column) -> Column:
    return let(
        words(regexp_replace(lower(line), "[0-9]+", "0")),
        lambda tokens: struct(
            number.alias("line_no"),
            xxhash64(tokens).alias("line"),
            size(tokens).alias("weight"),
        ),
    )


def _profile_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_word_stats(all_words: Column) -> Column:
        return struct(
            size(all_words).cast("bigint").alias("n_words"),
            length(concat_ws("", all_words)).cast("bigint").alias("word_chars"),
            _count_repeated_words(all_words).cast("bigint").alias("n_repeat_words"),
        )

    text = text_or_empty()
    n_dup_lines = let(
        F.filter(lines(text), has_word),
        lambda nonblank: size(nonblank) - size(array_distinct(nonblank)),
    )
    profiles_df = docs.select(
        *key_columns(),
        col(rules.host).cast("string").alias("host"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        n_dup_lines.cast("bigint").alias("n_dup_lines"),
        F.filter(
            transform(lines(text), _line_stats), lambda line: line["weight"] > 0
        ).alias("lines"),
        let(words(text), compute_word_stats).alias("counts"),
    )
    return materialize(profiles_df, "profiles").select("*", "counts.*")


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    profiles_df = _profile_documents(docs, rules)
    lines_df = profiles_df.select(*_DOC_HOST_KEY, inline("lines"))
    line_counts_df = lines_df.groupBy("host", "line").agg(
        count_distinct("text_hash").alias("documents")
    )
    boilerplate_df = line_counts_df.filter(col("documents") > rules.max_line_documents)
    boilerplate_df = lookup(
        boilerplate_df.select("host", "line"), "boilerplate", octet_length("host")
    )
    removed_by_doc = skew_safe_join(
        lines_df, boilerplate_df, ["host", "line"], "inner"
    ).groupBy(*_DOC_HOST_KEY)
    removed_by_doc = removed_by_doc.agg(
        collect_set(struct("line_no", "weight")).alias("lost")
    )

    n_removed_words = aggregate(
        col("lost.weight"), lit(0).cast("bigint"), lambda acc, weight: acc + weight
    )
    n_words = col("n_words")
    return (
        skew_safe_join(
            profiles_df.drop("lines", "counts"), removed_by_doc, _DOC_HOST_KEY
        )
        .withColumns(
            {
                "removed_lines": sort_array(
                    coalesce("lost.line_no", array().cast("array<int>"))
                ),
                "n_removed_words": coalesce(n_removed_words, lit(0)),
                "base_failed": (n_words < rules.min_words)
                | (100 * col("n_repeat_words") > rules.max_repeat_percent * n_words),
            }
        )
        .withColumn(
            "depleted", 100 * col("n_removed_words") > rules.max_lost_percent * n_words
        )
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's quality metrics, its ``kept`` flag and the zero-based indices of its ``removed_lines``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line; ``word_chars`` counts the characters
    in words. ``base_failed`` is true if the document is too short or too repetitive, and always for empty or null text.
    """
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return _evaluate_rules(docs, rules).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "depleted",
        "n_removed_words",
        "removed_lines",
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality rules, with boilerplate lines removed."""
    changed_df = _evaluate_rules(docs, rules).filter(
        ~col("kept") | (size("removed_lines") > 0)
    )
    changed_df = changed_df.select(*_DOC_HOST_KEY, "kept", "removed_lines").distinct()
    row_bytes = 32 + 4 * size("removed_lines") + coalesce(octet_length("host"), lit(0))
    packed_df = pack_documents(docs, col(rules.host).cast("string").alias("host"))
    packed_df = skew_safe_join(
        packed_df, lookup(changed_df, "changed", row_bytes), _DOC_HOST_KEY
    ).filter(coalesce("kept", lit(True)))
    return unpack_documents(
        packed_df, remove_lines(col("row.text"), col("removed_lines"))
    )

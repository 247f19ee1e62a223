"""Fuzzy text matching with a Jaccard similarity join that avoids comparing all pairs.

Texts are first deduplicated by trigram set, identified by the ``spelling`` column. Two similar sets must
share one of their rarest trigrams, so only those are used as join keys (prefix filtering), and a name common
to many texts generates no candidates. Every candidate pair is verified, so the result is exact at any threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from bronzegate.operators.joins import (
    skew_safe_join,
    join_materialized_lookup,
    tiled_join,
)
from bronzegate.storage.scratch import materialize

# A token set's signature is a bitmap stored in these 64-bit words. Each token flips one bit.
_SIGNATURE_COLUMNS = ("word0", "word1", "word2", "word3")

# Tolerance so that floating-point rounding never prunes a pair that is exactly at the threshold.
_EPSILON = 1e-6


def trigrams(text: Column) -> Column:
    """Return the sorted, distinct character trigrams of an alphanumeric string."""
    return sort_array(
        array_distinct(regexp_extract_all(text, lit(r"(?=([\p{L}\p{Nd}]{3}))")))
    )


def group_by_token_set(items_df: DataFrame) -> DataFrame:
    """Add ``spelling``, a hash of the block and token set, to items with ``id``, ``block`` and ``tokens``.

    Items without tokens are dropped. The result is materialized because callers read it more than once.
    """
    token_set_id = unhex(sha2(to_json(struct("block", "tokens")), 256)).substr(1, 16)
    return materialize(
        items_df.withColumn("spelling", token_set_id), "spellings"
    ).filter(size("tokens") > 0)


def _may_reach_threshold(threshold: float) -> Column:
    """Return false only for pairs that cannot reach the threshold, assuming they joined on their first shared token.

    All earlier tokens are unshared, and each differing signature bit implies at least one unshared token.
    """
    total_length = col("left_length") + col("right_length")
    hamming_distance = sum(
        bit_count(col(f"left_{word}").bitwiseXOR(col(f"right_{word}")))
        for word in _SIGNATURE_COLUMNS
    )
    remaining_tokens = least(
        *[col(f"{side}_length") - col(f"{side}_place") for side in ("left", "right")]
    )
    return (
        least(remaining_tokens, (total_length - hamming_distance) / 2)
        >= threshold / (1 + threshold) * total_length - _EPSILON
    )


def _prefix_tokens(token_sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return each set's rarest tokens that also occur in other sets, with their rarity rank as ``place``."""
    # The block is part of every token hash, so sets in different blocks share no tokens.
    tokens_df = token_sets_df.select(
        "spelling", "block", explode("tokens").alias("token")
    )
    tokens_df = tokens_df.select("spelling", xxhash64("block", "token").alias("token"))
    token_counts_df = join_materialized_lookup(
        tokens_df,
        tokens_df.groupBy("token").agg(count("*").alias("holders")),
        ["token"],
        "inner",
    )
    sorted_tokens_df = token_counts_df.groupBy("spelling").agg(
        sort_array(collect_list(struct("holders", "token"))).alias("tokens")
    )

    def build_signature_word(word_index: int) -> Column:
        mask_sql = f"IF(shiftright(token, 6) & {len(_SIGNATURE_COLUMNS) - 1} = {word_index}, shiftleft(1L, CAST(token & 63 AS INT)), 0L)"
        return expr(
            f"aggregate(tokens.token, 0L, (bits, token) -> bits ^ {mask_sql})"
        ).alias(_SIGNATURE_COLUMNS[word_index])

    length = size("tokens")
    prefix = F.slice(
        "tokens", 1, (length - ceil(length * threshold - _EPSILON) + 1).cast("int")
    )
    prefixes_df = sorted_tokens_df.select(
        "spelling",
        length.alias("length"),
        *map(build_signature_word, range(len(_SIGNATURE_COLUMNS))),
        prefix.alias("rare"),
    )
    prefix_tokens_df = materialize(prefixes_df, "prefixes").select(
        "*", posexplode("rare").alias("place", "entry")
    )
    return prefix_tokens_df.filter(col("entry.holders") > 1).select(
        "spelling", "length", "place", *_SIGNATURE_COLUMNS, "entry.token"
    )


def _generate_candidate_pairs(token_sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs of token sets, a superset of the pairs that reach the threshold."""
    prefix_tokens_df = _prefix_tokens(token_sets_df, threshold)
    shared_tokens_df = (
        prefix_tokens_df.groupBy("token")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    inverted_index_df = skew_safe_join(
        prefix_tokens_df, shared_tokens_df, ["token"], "inner"
    )
    side_columns = ("length", "place", *_SIGNATURE_COLUMNS)
    left_df, right_df = (
        inverted_index_df.withColumnsRenamed(
            {"spelling": side} | {name: f"{side}_{name}" for name in side_columns}
        )
        for side in ("left", "right")
    )
    pairs_df = tiled_join(left_df, right_df, ["token"], "size", col("left")).filter(
        _may_reach_threshold(threshold)
    )
    return (
        pairs_df.filter(col("left") < col("right")).select("left", "right").distinct()
    )


def find_similar_token_sets(grouped_items_df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of distinct token sets in the same block whose Jaccard ``similarity`` reaches the threshold."""
    token_sets_df = grouped_items_df.select(
        "spelling", "block", "tokens"
    ).dropDuplicates(["spelling"])
    token_sets_df = materialize(token_sets_df, "distinct-spellings")
    pairs_df = _generate_candidate_pairs(token_sets_df, threshold)
    for side in ("left", "right"):
        tokens_df = token_sets_df.select(
            col("spelling").alias(side), struct("block", "tokens").alias(f"{side}_text")
        )
        pairs_df = skew_safe_join(pairs_df, tokens_df, [side], "inner")
    intersection_size = size(array_intersect("left_text.tokens", "right_text.tokens"))
    similarity = intersection_size / (
        size("left_text.tokens") + size("right_text.tokens") - intersection_size
    )
    same_block = col("left_text.block").eqNullSafe(col("right_text.block"))
    scored_df = pairs_df.filter(same_block).withColumn("similarity", similarity)
    return scored_df.filter(col("similarity") >= threshold).select(
        "left", "right", "similarity"
    )


def find_similar_items(items_df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of items in the same block with similar tokens, where ``left_id`` is less than ``right_id``.

    Items with identical tokens are always paired. A heavily duplicated text produces many pairs, so a
    tiled join spreads that work across tasks.
    """
    grouped_items_df = group_by_token_set(items_df)
    group_sizes_df = grouped_items_df.groupBy("spelling").agg(count("*").alias("size"))
    exact_matches_df = group_sizes_df.filter(col("size") > 1).select(
        col("spelling").alias("left"),
        col("spelling").alias("right"),
        lit(1.0).alias("similarity"),
    )
    members_df = grouped_items_df.select("spelling", "id")
    matches_df = find_similar_token_sets(grouped_items_df, threshold).unionByName(
        exact_matches_df
    )
    matches_df = skew_safe_join(
        matches_df,
        group_sizes_df.withColumnRenamed("spelling", "left"),
        ["left"],
        "inner",
    )
    right_members_df = skew_safe_join(
        members_df.toDF("right", "other_id"), matches_df, ["right"], "inner"
    )
    left_members_df = skew_safe_join(
        members_df, group_sizes_df, ["spelling"], "inner"
    ).withColumnRenamed("spelling", "left")
    pairs_df = tiled_join(
        left_members_df, right_members_df, ["left"], "size", col("id")
    )
    unique_pairs_df = pairs_df.filter(
        (col("left") != col("right")) | (col("id") < col("other_id"))
    )
    return unique_pairs_df.select(
        least("id", "other_id").alias("left_id"),
        greatest("id", "other_id").alias("right_id"),
        "similarity",
    )

"""Cluster similar sets from LSH buckets without comparing all pairs in a bucket.

1. The most central item in each bucket becomes its leader, and every other item is compared only with the leader. This
   resolves pairs and large groups of duplicates in linear time.
2. A bucket whose remaining items are linked to different leaders may contain more matches. If it has few outsiders
   (items outside its main group), their parity sketches are compared with the rest of the bucket. Other buckets use a
   prefix-filter join on their rarest shingles. Both paths prune pairs with exact bounds before emitting them.
3. Union-find merges the links into connected components.

Any two similar items that share a bucket end up in the same group, and every link is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bronzegate.llm.documents import lookup
from bronzegate.operators.graphs import connected_components
from bronzegate.operators.joins import skew_safe_join, tiled_join, union_all
from bronzegate.storage.scratch import materialize, write_with_metrics

# An item's parity sketch is a bitmap, stored in these 64-bit columns, in which each shingle flips one bit. The Hamming
# distance between two sketches is a lower bound on the size of the sets' symmetric difference. A half-width sketch is
# enough where it is replicated for each of many shingles.
_PARITY_SKETCH_COLUMNS = [f"outline{word}" for word in range(16)]
_SHORT_PARITY_SKETCH_COLUMNS = _PARITY_SKETCH_COLUMNS[:8]

# A set with more shingles than the sketch has bits saturates it, so few of its pairs can be pruned. This is the maximum
# number of such outsiders in a bucket resolved by sketch comparison.
_LARGE_BUCKET_OUTSIDERS = 8


@dataclass(frozen=True)
class JaccardSimilarity:
    """Similarity threshold: two items match if the Jaccard index of their shingle sets is at least ``percent``."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"a similarity must be above 0 and at most 100 percent, not {self.percent}"
            )

    def allows(self, overlap: Column, size_sum: Column) -> Column:
        """Return whether ``overlap`` shared shingles meet the threshold for two sets whose sizes total ``size_sum``."""
        return (
            overlap.cast("bigint") * (100 + self.percent)
            >= size_sum.cast("bigint") * self.percent
        )


def group_similar(
    members_df: DataFrame,
    fetch_shingles: Callable[[DataFrame], DataFrame],
    similarity: JaccardSimilarity,
    max_outsiders: int = 1_024,
) -> DataFrame:
    """Return each linked ``item`` with the smallest item in its group as ``root``, omitting roots and unlinked items.

    ``members_df`` has one row per ``item`` and ``bucket``, both 64-bit integers, with the item's number of ``copies``.
    It is read twice. ``fetch_shingles`` maps a DataFrame of items to one row per ``item`` with ``content``, the array
    of its distinct shingles. It only receives items that share a bucket.

    A bucket is resolved with parity sketches if at most ``max_outsiders`` items are outside its main group. This only
    affects performance: a thousand sketch comparisons are cheaper than joining on one item's shingles.
    """
    sizes_df = (
        members_df.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    collisions_df = materialize(
        members_df.join(lookup(sizes_df, "buckets"), "bucket"), "crowds"
    )
    candidates_df = collisions_df.groupBy("item").agg(F.sum("size").alias("reach"))
    candidates_df = lookup(candidates_df, "candidates")
    sets_df = materialize(
        fetch_shingles(candidates_df.select("item")).withColumn(
            "size", size("content")
        ),
        "contents",
    )

    followers_df = materialize(
        _assign_bucket_leaders(collisions_df.join(candidates_df, "item")), "followers"
    )
    pairs_df = followers_df.select(
        "item", col("rank.item").alias("other"), "rank"
    ).distinct()
    links_df = materialize(_verify_pairs(pairs_df, sets_df, similarity), "links")

    edges_df = links_df.select("item", "other")
    unresolved_df, metrics = write_with_metrics(
        _find_unresolved_members(followers_df, links_df, sets_df, max_outsiders),
        lambda df: materialize(df, "unsettled"),
        crowded=count_if("crowded"),
        sparse=count_if(~col("crowded")),
    )
    pair_dfs = []
    if metrics["sparse"]:
        pair_dfs.append(
            _find_outsider_pairs(
                unresolved_df.filter(~col("crowded")), sets_df, similarity
            )
        )
    if metrics["crowded"]:
        crowded_df = lookup(
            unresolved_df.filter("crowded").select("item", "label").distinct(),
            "crowded",
        )
        pair_dfs.append(
            _find_candidate_pairs(sets_df.join(crowded_df, "item"), similarity)
        )
    if pair_dfs:
        edges_df = edges_df.unionByName(
            _verify_pairs(union_all(pair_dfs).distinct(), sets_df, similarity)
        )
    return connected_components(edges_df.toDF("left", "right")).select(
        col("node").alias("item"), "root"
    )


def _assign_bucket_leaders(members_df: DataFrame) -> DataFrame:
    """Return the non-leader members of each bucket with their leader's ``rank``.

    Leaders are ranked by ``reach`` first, because an original has more bucket collisions than its edited copies.
    """
    leaders_df = members_df.groupBy("bucket").agg(
        F.max(struct("reach", "copies", "item")).alias("rank")
    )
    return skew_safe_join(
        members_df.select("bucket", "item"), leaders_df, ["bucket"], "inner"
    ).filter(col("item") != col("rank.item"))


def _verify_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the ``item``/``other`` pairs that meet the threshold. Only sets referenced by a pair are shuffled."""
    pairs_df = lookup(pairs_df, "pairs")
    other_df = sets_df.toDF("other", "other_content", "other_size").join(
        pairs_df, "other", "semi"
    )
    overlap = col("size") - size(array_except("content", "other_content"))
    joined_df = sets_df.join(pairs_df, "item").join(other_df, "other")
    return joined_df.filter(similarity.allows(overlap, _pair_sum("size"))).select(
        *pairs_df.columns
    )


def _find_unresolved_members(
    followers_df: DataFrame, links_df: DataFrame, sets_df: DataFrame, max_outsiders: int
) -> DataFrame:
    """Return the followers in buckets that may contain more matches.

    Items with the same ``label`` are known to be connected. ``main`` is the bucket's most frequent label, and the
    bucket is ``crowded`` if too many items have a different one.
    """
    leaders_df = links_df.groupBy("item").agg(F.max("rank")["item"].alias("leader"))
    # Use the leader's leader, or an edit of an edit would be compared with every other copy of the original.
    labels_df = skew_safe_join(
        leaders_df, leaders_df.toDF("leader", "head"), ["leader"]
    )
    label = coalesce("head", "leader", "item").alias("label")
    items_df = sets_df.join(labels_df, "item", "left").select("item", "size", label)
    labelled_df = followers_df.drop("rank").join(lookup(items_df, "labels"), "item")
    bucket_stats_df = (
        labelled_df.groupBy("bucket", "label")
        .agg(
            count("*").alias("count"),
            count_if(col("size") > 64 * len(_PARITY_SKETCH_COLUMNS)).alias("large"),
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label", "large")).alias("main"),
            *[F.sum(n).alias(n) for n in ("count", "large")],
        )
    )
    num_outsiders, num_large_outsiders = (
        col(name) - col(f"main.{name}") for name in ("count", "large")
    )
    is_crowded = (
        (num_outsiders > max_outsiders)
        | (num_large_outsiders > _LARGE_BUCKET_OUTSIDERS)
    ).alias("crowded")
    mixed_df = bucket_stats_df.filter(num_outsiders > 0).select(
        "bucket", col("main.label").alias("main"), is_crowded
    )
    return skew_safe_join(labelled_df, mixed_df, ["bucket"], "inner")


def _pair_sum(col_name: str) -> Column:
    return col(col_name) + col(f"other_{col_name}")


def _parity_sketch_aggregates(
    token_col: str, sketch_cols: Sequence[str]
) -> list[Column]:
    """Build one aggregate expression per 64-bit word of a parity sketch."""
    bit_mask = expr(f"shiftleft(1L, CAST({token_col} & 63 AS INT))")
    word_index = shiftright(token_col, 6).bitwiseAND(len(sketch_cols) - 1)
    return [
        bit_xor(when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(sketch_cols)
    ]


def _hamming_distance(sketch_cols: Sequence[str]) -> Column:
    return reduce(
        add,
        [bit_count(col(name).bitwiseXOR(col(f"other_{name}"))) for name in sketch_cols],
    )


def _is_unresolved_pair() -> Column:
    """Return whether an item and an outsider are not yet known to be connected, counting outsider pairs only once."""
    is_canonical_order = (col("label") == col("main")) | (
        col("item") < col("other_item")
    )
    return (col("label") != col("other_label")) & is_canonical_order


def _find_outsider_pairs(
    members_df: DataFrame, sets_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return a superset of the similar ``item``/``other`` pairs that share a bucket but have different labels."""
    items_df = lookup(members_df.select("item").distinct(), "outlined")
    shingles_df = sets_df.join(items_df, "item").select(
        "item", explode_outer("content").alias("shingle")
    )
    shingles_df = shingles_df.withColumn("token", xxhash64("shingle"))
    sketches_df = members_df.join(
        materialize(
            shingles_df.groupBy("item").agg(
                *_parity_sketch_aggregates("token", _PARITY_SKETCH_COLUMNS)
            ),
            "outlines",
        ),
        "item",
    )
    outsiders_df = sketches_df.filter(col("label") != col("main")).select(
        "bucket",
        *[
            col(name).alias(f"other_{name}")
            for name in ("item", "label", "size", *_PARITY_SKETCH_COLUMNS)
        ],
    )
    max_overlap = least(
        "size",
        "other_size",
        floor((_pair_sum("size") - _hamming_distance(_PARITY_SKETCH_COLUMNS)) / 2),
    )
    return (
        sketches_df.join(outsiders_df, "bucket")
        .filter(
            _is_unresolved_pair() & similarity.allows(max_overlap, _pair_sum("size"))
        )
        .select(
            least("item", "other_item").alias("item"),
            greatest("item", "other_item").alias("other"),
        )
    )


def _prefix_shingles(items_df: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each item's prefix: enough of its rarest shingles that two similar items must share at least one.

    Shingles that occur under only one label are counted as ``private``. They rank as the rarest and cannot produce a
    match, so an item with many of them yields no rows.
    """
    items_df = materialize(items_df, "crowded-sets")
    shingles_df = items_df.select("item", "label", explode("content").alias("shingle"))
    frequencies_df = shingles_df.groupBy("shingle").agg(
        count("*").alias("holders"), (F.min("label") != F.max("label")).alias("met")
    )
    # The token both identifies a shingle and sorts it by frequency. Collisions only add false-positive candidates.
    token = shiftleft(least("holders", lit(2**15 - 1)), 48) + shiftrightunsigned(
        "shingle", 16
    )
    tokens_df = (
        frequencies_df.filter("met")
        .select("shingle", token.alias("token"))
        .hint("shuffle_hash")
    )
    shared_df = (
        skew_safe_join(shingles_df, tokens_df, ["shingle"], "inner")
        .select("item", "token")
        .repartition("item")
    )
    sketches_df = (
        shared_df.groupBy("item")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .join(
            shared_df.groupBy("item").agg(
                *_parity_sketch_aggregates("token", _SHORT_PARITY_SKETCH_COLUMNS)
            ),
            "item",
        )
        .join(items_df.drop("content"), "item")
    )
    prefix_length = size("tokens") - ceil(col("size") * similarity.percent / 100) + 1
    prefix = F.slice("tokens", 1, greatest(prefix_length, lit(0)).cast("int"))
    num_private = (col("size") - size("tokens")).alias("private")
    lagged_prefix = concat(array(lit(None).cast("bigint")), prefix)
    exploded = posexplode(
        arrays_zip(prefix.alias("shingle"), lagged_prefix.alias("previous"))
    ).alias("at", "step")
    prefixes_df = sketches_df.select(
        "item", "label", "size", num_private, *_SHORT_PARITY_SKETCH_COLUMNS, exploded
    )
    return materialize(
        prefixes_df.select("*", "step.*").drop("step").dropna(subset="shingle"),
        "prefixes",
    )


def _find_candidate_pairs(
    items_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return a superset of the similar ``item``/``other`` pairs with different labels, using prefix filtering."""
    prefixes_df = _prefix_shingles(items_df, similarity)
    # A shingle's most frequent label is never joined with itself, so large groups that are already connected are cheap.
    shingle_stats_df = (
        prefixes_df.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("holders"),
            max_by("label", struct("count", "label")).alias("main"),
        )
    )
    postings_df = skew_safe_join(prefixes_df, shingle_stats_df, ["shingle"], "inner")
    outsiders_df = postings_df.filter(col("label") != col("main")).select(
        "shingle",
        "holders",
        *[
            col(name).alias(f"other_{name}")
            for name in prefixes_df.columns
            if name != "shingle"
        ],
    )

    def count_remaining(side: str) -> Column:
        return col(f"{side}size") - col(f"{side}private") - col(f"{side}at")

    sketch_bound = floor(
        (
            _pair_sum("size")
            - _pair_sum("private")
            - _hamming_distance(_SHORT_PARITY_SKETCH_COLUMNS)
        )
        / 2
    )
    return (
        tiled_join(postings_df, outsiders_df, ["shingle"], "holders", col("item"))
        .filter(_is_unresolved_pair())
        # Skip pairs that also share the previous shingle, since they were already considered there.
        .filter(coalesce(col("previous") != col("other_previous"), lit(True)))
        .filter(
            similarity.allows(
                least(count_remaining(""), count_remaining("other_"), sketch_bound),
                _pair_sum("size"),
            )
        )
        .select(
            least("item", "other_item").alias("item"),
            greatest("item", "other_item").alias("other"),
        )
    )

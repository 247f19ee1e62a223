"""Record linkage from outlet listings, which each distributor spells differently, to physical shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from bronzegate.functions.text import normalize_alphanumeric, null_if_blank
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.similarity import (
    group_by_token_set,
    find_similar_items,
    find_similar_token_sets,
    trigrams,
)
from bronzegate.storage.scratch import materialize

DUPLICATE_SIMILARITY = 0.7

# Minimum similarity for a candidate pair. The learned match rates decide which candidates are linked.
CANDIDATE_SIMILARITY = 0.6
MIN_MATCH_RATE = 0.5

# A pattern's match rate uses the pair's similarity as a prior, weighted as this many labelled pairs.
PRIOR_PAIRS = 2

_COMPARISON_COLUMNS = ("outletname", "outletaddress", "clientname", "edrpou")


def _build_listings(outlets: DataFrame) -> DataFrame:
    """Add the id, the blocking key (city, or null if blank) and trigram tokens of the name and address."""
    text = normalize_alphanumeric(concat_ws("", "outletname", "outletaddress"))
    return outlets.withColumns(
        {
            "id": col("outletref"),
            "block": null_if_blank("city"),
            "tokens": trigrams(text),
        }
    )


def find_near_duplicate_outlets(
    outlets: DataFrame, threshold: float = DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return pairs of outlets in the same city whose name and address trigram similarity meets ``threshold``."""
    pairs = find_similar_items(
        _build_listings(outlets).dropna(subset="block").select("id", "block", "tokens"),
        threshold,
    )
    return pairs.withColumnsRenamed({"left_id": "left_ref", "right_id": "right_ref"})


def _hash_comparison_columns() -> Column:
    """Hash each normalized comparison column, with null if empty. The values are only compared for equality."""
    normalized = [normalize_alphanumeric(name) for name in _COMPARISON_COLUMNS]
    return array(*[when(text != "", xxhash64(text)) for text in normalized])


def _link_to_known_listings(
    listings: DataFrame, labelled_counts: DataFrame
) -> DataFrame:
    """Explode listings into one row per match key (``tie``), if the ``other`` token set has labelled listings.

    The keys are a constant, the client, the company, and both. Different strings can have the same trigrams, so each
    key is also combined with the exact name and address. A token set with one labelled listing only needs the constant.
    """
    name, address, client, company = (
        col("traits")[index] for index in range(len(_COMPARISON_COLUMNS))
    )
    match_keys = [
        lit(0).cast("bigint"),
        when(client.isNotNull(), xxhash64(lit(1), client)),
        when(company.isNotNull(), xxhash64(lit(2), company)),
        when(
            client.isNotNull() & company.isNotNull(), xxhash64(lit(3), client, company)
        ),
    ]
    text_hash = xxhash64(name.isNull(), name, address)
    match_keys += [
        when(match_key.isNotNull(), xxhash64(text_hash, match_key))
        for match_key in match_keys
    ]
    key_array = when(col("holders") > 1, array(*match_keys)).otherwise(
        array(match_keys[0])
    )
    return (
        skew_safe_join(listings, labelled_counts, ["other"], "inner")
        .withColumn("tie", explode(key_array))
        .dropna(subset="tie")
    )


def _candidates(grouped_listings: DataFrame) -> DataFrame:
    """Pair each listing with labelled (``known``) listings that have the same or a similar token set (``spelling``).

    For each match key, one listing represents the most frequent shop. A shop that shares its token set with others
    can still be matched by exact text, client or company, and duplicate listings are never compared pairwise.
    """
    listings = grouped_listings.select("id", "spelling", "shop", "traits")
    same_token_set = listings.withColumnRenamed("spelling", "other")
    labelled = same_token_set.filter(col("shop").isNotNull())
    labelled_counts = materialize(
        labelled.groupBy("other").agg(count("*").alias("holders")), "shop-holders"
    )
    shop_counts = (
        _link_to_known_listings(labelled, labelled_counts)
        .groupBy("other", "tie", "shop")
        .agg(
            count("*").alias("listings"),
            F.min(struct("id", "shop", "traits")).alias("known"),
        )
    )
    representatives = shop_counts.groupBy("other", "tie").agg(
        max_by("known", struct("listings", "shop")).alias("known"),
        (count("*") > 2).alias("crowded"),
    )
    symmetric_pairs = expr(
        "inline(array(struct(left AS spelling, right AS other), struct(right AS spelling, left AS other)))"
    )
    similar_pairs = find_similar_token_sets(
        grouped_listings, CANDIDATE_SIMILARITY
    ).select(symmetric_pairs, "similarity")
    similar_token_set = skew_safe_join(
        listings, similar_pairs, ["spelling"], "inner"
    ).drop("spelling")
    keyed_listings = _link_to_known_listings(
        similar_token_set.unionByName(
            same_token_set.withColumn("similarity", lit(1.0))
        ),
        labelled_counts,
    )
    pairs = skew_safe_join(keyed_listings, representatives, ["other", "tie"], "inner")
    pairs = pairs.filter(col("id") != col("known.id"))
    return pairs.groupBy("id", "shop", "traits", "known", "similarity").agg(
        bool_and("crowded").alias("crowded")
    )


def propose_shops(outlets: DataFrame) -> DataFrame:
    """Return a ``proposed`` shop for each outlet with a null ``shop`` that has a likely match among the others.

    Each candidate pair has a comparison pattern: its similarity bucketed into tenths, which of name, address,
    client and company agree, and whether many shops share the token set. Each pattern's match rate is
    estimated from the pairs in which both shops are known.
    """
    grouped_listings = group_by_token_set(
        _build_listings(outlets).select(
            "id", "block", "tokens", "shop", _hash_comparison_columns().alias("traits")
        )
    )
    agreement = zip_with("traits", "known.traits", lambda left, right: left == right)
    pattern = struct(
        floor(col("similarity") * 10).alias("tenths"),
        agreement.alias("agreement"),
        "crowded",
    )
    with_patterns = _candidates(grouped_listings).select(
        "id",
        "shop",
        col("known.shop").alias("proposed"),
        "similarity",
        pattern.alias("pattern"),
    )
    candidates = materialize(with_patterns, "shop-candidates")
    pattern_stats = (
        candidates.filter(col("shop").isNotNull())
        .groupBy("pattern")
        .agg(
            count("*").alias("pairs"),
            count_if(col("shop") == col("proposed")).alias("matches"),
        )
    )
    # Safe to broadcast: there are at most 11 * 3^4 * 2 patterns.
    scored = (
        candidates.filter(col("shop").isNull())
        .join(broadcast(pattern_stats), "pattern", "left")
        .fillna(0, ["pairs", "matches"])
    )
    match_rate = (col("matches") + PRIOR_PAIRS * col("similarity")) / (
        col("pairs") + PRIOR_PAIRS
    )
    likely_matches = scored.withColumn("rate", match_rate).filter(
        col("rate") >= MIN_MATCH_RATE
    )
    agreement_count = size(F.filter("pattern.agreement", lambda agrees: agrees))
    return likely_matches.groupBy(col("id").alias("outletref")).agg(
        F.max(
            struct("rate", agreement_count.alias("agreeing"), "similarity", "proposed")
        )["proposed"].alias("proposed")
    )

"""Near-duplicate document detection using MinHash LSH with tensored banding."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from bronzegate.llm.documents import (
    DOC_KEY,
    key_columns,
    lookup,
    pack_documents,
    unpack_documents,
)
from bronzegate.llm.linking import JaccardSimilarity, group_similar
from bronzegate.llm.workers import to_list_array, map_slices, splitmix64
from bronzegate.operators.joins import skew_safe_join
from bronzegate.storage.scratch import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class DocumentMatchConfig:
    """Settings for matching documents whose Jaccard similarity over ``shingle_words``-grams is at least ``percent``.

    ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle, and a text with no
    words matches nothing.

    Each document gets ``halves`` half-keys of ``half_hashes`` MinHash values, and each pair of half-keys keys one LSH
    table. The defaults give 66 tables of four values from 24 hash functions, where independent tables would need 264.
    """

    percent: int = 80
    shingle_words: int = 5
    halves: int = 12
    half_hashes: int = 2

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two documents collide in no table, i.e. fewer than two half-keys match."""
        p_match = similarity**self.half_hashes
        return (1 - p_match) ** self.halves + self.halves * p_match * (1 - p_match) ** (
            self.halves - 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingles as sorted, distinct 64-bit hashes."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = (
            tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
        )
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        word_counts = np.bincount(
            pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
            minlength=len(texts),
        )
        return [
            self._shingles(word_hashes)
            for word_hashes in np.split(hashes, np.cumsum(word_counts)[:-1])
        ]

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        num_shingles = len(word_hashes) - width + 1
        shingle_hashes = word_hashes[:num_shingles]
        for offset in range(1, width):
            shingle_hashes = (
                shingle_hashes * _HASH_MULTIPLIER
                + word_hashes[offset : offset + num_shingles]
            )
        sorted_hashes = np.sort(splitmix64(shingle_hashes))
        return sorted_hashes[
            np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
        ]

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of ``halves`` half-keys per shingle set. All sets must be non-empty."""
        keys = np.zeros((self.halves, len(sets)), np.uint64)
        if sets:
            shingles = np.concatenate(sets)
            offsets = np.cumsum([0, *map(len, sets[:-1])])
            seeds = np.arange(1, self.halves * self.half_hashes + 1, dtype=np.uint64)
            for i, multiplier in enumerate(
                splitmix64(seeds * _HASH_MULTIPLIER) | np.uint64(1)
            ):
                key_index = i % self.halves
                keys[key_index] = splitmix64(
                    keys[key_index]
                    + np.minimum.reduceat(shingles * multiplier, offsets)
                )
        return keys.T

    def table_keys(self, half_keys: Column) -> Column:
        pairs = combinations(range(self.halves), 2)
        return array(
            *[
                xxhash64(lit(table), half_keys[i], half_keys[j])
                for table, (i, j) in enumerate(pairs)
            ]
        )


def _compute_signatures(docs_df: DataFrame, config: DocumentMatchConfig) -> DataFrame:
    """Return each row's key and shingle count, plus the 128-bit ``digest`` and ``halves`` of non-empty sets."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sets = config.shingle_sets(batch["text"])
        keys = config.half_keys([shingles for shingles in sets if len(shingles)])
        return {
            **{name: batch[name] for name in DOC_KEY},
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                pa.binary(),
            ),
            "halves": to_list_array(
                keys.ravel().view(np.int64),
                [config.halves * bool(len(s)) for s in sets],
            ),
        }

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, halves array<bigint>"
    signatures_df = map_slices(_select_texts(docs_df), compute_batch_signatures, schema)
    return materialize(
        signatures_df.withColumn("serial", monotonically_increasing_id()), "sketches"
    )


def _select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(*key_columns(), "text").withColumn(
        "doc_id", col("doc_id").cast("bigint")
    )


def _group_similar_documents(
    docs_df: DataFrame, config: DocumentMatchConfig
) -> DataFrame:
    """Return each row's key and ``n_shingles``, with the smallest document key in its group as ``first``."""
    signatures_df = _compute_signatures(docs_df, config)
    # Deduplicate identical shingle sets before generating pairs, so any number of exact copies becomes one item.
    items_df = signatures_df.filter(col("digest").isNotNull()).groupBy(
        "digest", "halves"
    )
    items_df = items_df.agg(
        F.min("serial").alias("item"),
        count("*").alias("copies"),
        F.min(struct(*DOC_KEY)).alias("first"),
    )
    items_df = materialize(items_df, "classes")
    members_df = items_df.select(
        "item", "copies", explode(config.table_keys(col("halves"))).alias("bucket")
    )

    def compute_batch_shingles(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sets = config.shingle_sets(batch["text"])
        return {
            "item": batch["item"],
            "content": to_list_array(
                np.concatenate(sets).view(np.int64), map(len, sets)
            ),
        }

    def fetch_shingles(candidates_df: DataFrame) -> DataFrame:
        doc_keys_df = lookup(
            items_df.join(candidates_df, "item").select("item", "first.*"), "wanted"
        )
        texts_df = (
            skew_safe_join(_select_texts(docs_df), doc_keys_df, DOC_KEY, "inner")
            .select("item", "text")
            .distinct()
        )
        return map_slices(
            texts_df, compute_batch_shingles, "item bigint, content array<bigint>"
        )

    roots_df = group_similar(
        members_df, fetch_shingles, JaccardSimilarity(config.percent)
    )
    groups_df = items_df.join(roots_df, "item", "left").select(
        "digest", "first", coalesce("root", "item").alias("root")
    )
    canonical_df = skew_safe_join(
        groups_df.drop("first"),
        groups_df.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return signatures_df.join(canonical_df, "digest", "left").select(
        *DOC_KEY, "n_shingles", coalesce("first", struct(*DOC_KEY)).alias("first")
    )


def find_near_duplicates(
    docs_df: DataFrame, config: DocumentMatchConfig = DocumentMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    Documents that match directly or transitively form a connected component. Its ID is its smallest ``doc_id``, and
    that document is kept. If several texts in the component have that ID, the one with the smallest hash is kept.
    """
    return _group_similar_documents(docs_df, config).select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (struct(*DOC_KEY) == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: DocumentMatchConfig = DocumentMatchConfig()
) -> DataFrame:
    """Keep one row per group of near-duplicates. If the kept document has several rows, keep the smallest as JSON."""
    kept_keys_df = (
        _group_similar_documents(docs_df, config)
        .filter(struct(*DOC_KEY) == col("first"))
        .groupBy(*DOC_KEY)
        .count()
    )
    kept_keys_df = lookup(kept_keys_df, "keepers")
    unique_df, duplicates_df = (
        skew_safe_join(
            pack_documents(docs_df), kept_keys_df.filter(condition), DOC_KEY, "inner"
        )
        for condition in (col("count") == 1, col("count") > 1)
    )
    deduplicated_df = duplicates_df.groupBy(*DOC_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unpack_documents(unique_df).unionAll(unpack_documents(deduplicated_df))

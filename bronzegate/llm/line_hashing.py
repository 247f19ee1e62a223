"""Shingling, MinHash signatures and LSH bucketing for lines of text, using only built-in Spark functions.

Spark interprets higher-order array functions, and aggregation costs about 100 ns per row. Each line is therefore
exploded into one row per ``_LANES`` shingles, with one column per shingle, so that all processing uses codegen.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import floor, sqrt
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    encode,
    explode,
    explode_outer,
    flatten,
    greatest,
    length,
    lit,
    lower,
    max_by,
    min_by,
    sequence,
    struct,
    substring,
    when,
)

from bronzegate.llm.documents import lookup
from bronzegate.operators.joins import skew_safe_join, union_all
from bronzegate.storage.scratch import materialize, materialize_counting

_LANES = 16
_BIN_BITS = 24
# Number of donor bins an empty bin tries in each of the two densification passes.
_DENSIFICATION_DONORS = 7
# A line's code (its b-bit MinHash sketch) packs four bits of each signature value, sixteen values per 64-bit word.
_VALUES_PER_WORD = 16
# Maximum bucket size for a pairwise scan, which compares a line's code with the others until it finds a close one.
SCANNED_BUCKET = 512
# Number of ways a larger bucket of unrelated lines is split, each keyed on a different pair of signature values.
_SPLITS = 5


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching lines whose Jaccard similarity over ``shingle_chars``-grams is at least ``percent``.

    Case and surrounding whitespace are ignored, an emoji counts as two characters, and a line shorter than one shingle
    is treated as a single shingle. A pair with similarity s collides in at least one band with probability about
    ``1 - (1 - s ** band_hashes) ** bands``: with the defaults, 99.1% at 0.8 and 99.9% at 0.85. For lines of only five
    shingles it is 96% at 0.8. The signature depends only on the shingle set, so identical sets always match.
    """

    percent: int = 80
    shingle_chars: int = 5
    bands: int = 12
    band_hashes: int = 5

    def __post_init__(self):
        if not 0 < self.hashes < 1 << (31 - _BIN_BITS):
            raise ValueError(f"a signature has 1 to 127 values, not {self.hashes}")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @property
    def code(self) -> list[str]:
        return [
            f"code{start // _VALUES_PER_WORD}"
            for start in range(0, self.hashes, _VALUES_PER_WORD)
        ]

    def _blocks(self, lines: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return one row per block of shingles, and the SQL expressions that hash them.

        A line's last block is padded by repeating its last shingle.
        """
        # UTF-16 code units are two bytes wide, so shingles can be sliced directly by byte offset.
        encoded_line = coalesce(
            encode(_normalize_line(col("line")), "UTF-16BE"), lit(b"")
        )
        shingle_bytes = 2 * self.shingle_chars
        blocks_df = (
            lines.select("item", encoded_line.alias("characters"))
            .withColumn(
                "last", greatest(length("characters") - shingle_bytes + 1, lit(1))
            )
            .withColumn("first", explode(sequence(lit(1), "last", lit(2 * _LANES))))
        )
        # Blocks start one past a multiple of their length, so bitwise OR acts as addition without an overflow check.
        start_exprs = [f"least(first | {2 * lane}, last)" for lane in range(_LANES)]
        return blocks_df, [
            f"xxhash64(substring(characters, {start}, {shingle_bytes}))"
            for start in start_exprs
        ]

    def shingle_sets(self, lines: DataFrame) -> DataFrame:
        """Return each ``item`` with ``content``, the 64-bit hashes of the distinct shingles in its ``line``."""
        blocks_df, hash_exprs = self._blocks(lines.dropDuplicates(["item"]))
        hashed_df = blocks_df.selectExpr(
            "item", f"array({', '.join(hash_exprs)}) hashes"
        )
        return hashed_df.groupBy("item").agg(
            array_distinct(flatten(collect_list("hashes"))).alias("content")
        )

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Return each ``item`` with its number of ``copies``, its LSH ``buckets`` and its ``code`` columns.

        Uses one-permutation MinHash: the range of a single hash function is divided into bins, and the signature holds
        the minimum hash in each. Empty bins are densified from donor bins, in a fixed random order per bin. Filling
        them from adjacent bins would correlate the bands of a short line, so they would all miss together.
        """
        bins = range(self.hashes)
        empty_sentinel = 1 << _BIN_BITS
        blocks_df, hash_exprs = self._blocks(lines)
        # The product is exact as a double, which Spark multiplies without an overflow check.
        scale = self.hashes / (1 << (32 - _BIN_BITS))
        binned_exprs = [
            f"int(({expr} >>> 32) * {scale}D) h{lane}"
            for lane, expr in enumerate(hash_exprs)
        ]
        # A block hits at most about a quarter of the default bins. A bitmask lets the other bins' aggregates skip it.
        bin_mask = " | ".join(
            f"(1L << (h{lane} >> {_BIN_BITS}))" for lane in range(_LANES)
        )

        def min_hash_in_bin(i: int) -> Column:
            # After XORing out the bin index, only this bin's hashes are below ``empty_sentinel``.
            values = ", ".join(
                f"h{lane} ^ {i * empty_sentinel}" for lane in range(_LANES)
            )
            return F.expr(
                f"min(least({empty_sentinel}, {values})) FILTER (WHERE (reached >> {i % 64} & 1) = 1) v{i}"
            )

        minhash_df = (
            blocks_df.selectExpr("item", "first", *binned_exprs)
            .selectExpr("*", f"{bin_mask} reached")
            .groupBy("item")
            .agg(
                count_if(col("first") == 1).alias("copies"), *map(min_hash_in_bin, bins)
            )
            .selectExpr(
                "item",
                "copies",
                *[f"if(v{i} < {empty_sentinel}, v{i}, NULL) v{i}" for i in bins],
            )
        )
        min_value_expr = f"least(NULL, {', '.join(f'v{i}' for i in bins)}) lowest"
        rng = random.Random(0)
        for fallback, extra_exprs in (("NULL", [min_value_expr]), ("lowest", [])):
            donors = [
                ", ".join(
                    f"v{j}" for j in [i, *rng.choices(bins, k=_DENSIFICATION_DONORS)]
                )
                for i in bins
            ]
            densified_exprs = [f"coalesce({donors[i]}, {fallback}) v{i}" for i in bins]
            minhash_df = minhash_df.selectExpr(
                "item", "copies", *extra_exprs, *densified_exprs
            )

        def pack_word(bin_indices: range) -> str:
            return " | ".join(
                f"bigint(v{i} & 15) << {4 * (i % _VALUES_PER_WORD)}"
                for i in bin_indices
            )

        band_cols = [
            ", ".join(f"v{i}" for i in bins[band :: self.bands])
            for band in range(self.bands)
        ]
        bucket_exprs = ", ".join(
            f"xxhash64({band}, {cols})" for band, cols in enumerate(band_cols)
        )
        word_exprs = [
            pack_word(bins[start : start + _VALUES_PER_WORD])
            for start in bins[::_VALUES_PER_WORD]
        ]
        code_exprs = [f"{expr} AS {name}" for expr, name in zip(word_exprs, self.code)]
        return minhash_df.selectExpr(
            "item", "copies", f"array({bucket_exprs}) buckets", *code_exprs
        )

    def is_close(self, side: str, other_side: str) -> Column:
        """Return whether the codes under two column prefixes agree in enough values to be a candidate pair.

        The cutoff is five standard deviations below the expected agreement at the similarity threshold.
        """
        threshold = self.percent / 100
        max_mismatches = floor(
            self.hashes * (1 - threshold)
            + 5 * sqrt(self.hashes * threshold * (1 - threshold))
        )
        xor_exprs = [f"({side}{name} ^ {other_side}{name})" for name in self.code]
        mismatches = [
            f"bit_count(({x} | {x} >> 1 | {x} >> 2 | {x} >> 3) & {0x1111111111111111})"
            for x in xor_exprs
        ]
        return reduce(add, map(F.expr, mismatches)) <= max_mismatches


def _normalize_line(line: Column) -> Column:
    is_padded = (F.ascii(line) <= ord(" ")) | (
        substring(line.cast("binary"), -1, 1) <= lit(b" ")
    )
    return lower(when(is_padded, btrim(line, lit(" \t\v\f\r"))).otherwise(line))


def bucket_members(signatures_df: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return one row of ``item``, ``copies`` and ``bucket`` for each bucket in which an item may have a match.

    Unrelated lines collide on shingles that are common in their language, more often as the corpus grows. Comparing
    codes filters out these false positives without reading the text. A bucket too large to scan is kept whole if two
    lines sampled by hash are close, since it then holds near-duplicates. Otherwise it is split repeatedly on further
    signature values. A matching pair survives a split with 99.5% probability, and can also collide in other buckets.
    """
    code_cols, candidate_dfs = config.code, []
    members_df = signatures_df.select(
        "item", "copies", *code_cols, explode_outer("buckets").alias("bucket")
    )
    is_large = col("size") > SCANNED_BUCKET
    for depth in count():
        sizes_df = (
            members_df.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > 1)
        )
        collisions_df = members_df.join(lookup(sizes_df, "shared-buckets"), "bucket")
        collisions_df, large_row_count = materialize_counting(
            collisions_df, "bucket-members", is_large
        )
        candidate_dfs.append(
            _filter_with_close_neighbour(collisions_df.filter(~is_large), config)
        )
        if not large_row_count:
            break
        large_df = collisions_df.filter(is_large)
        pair_ids = range(depth * _SPLITS, (depth + 1) * _SPLITS)
        if 2 * pair_ids.stop > config.hashes:
            candidate_dfs.append(large_df)
            break
        samples_df = large_df.groupBy("bucket").agg(
            min_by(struct(*code_cols), "item").alias("one"),
            max_by(struct(*code_cols), "item").alias("other"),
        )
        similar_df = lookup(
            samples_df.filter(config.is_close("one.", "other.")).select("bucket"),
            "tight-buckets",
        )
        candidate_dfs.append(skew_safe_join(large_df, similar_df, ["bucket"], "semi"))
        split_keys = [
            f"xxhash64(bucket, {i}, shiftright({code_cols[i // 8]}, {8 * (i % 8)}) & 255)"
            for i in pair_ids
        ]
        members_df = skew_safe_join(
            large_df, similar_df, ["bucket"], "anti"
        ).selectExpr(
            "item",
            "copies",
            *code_cols,
            f"explode(array({', '.join(split_keys)})) bucket",
        )
    return materialize(
        union_all([df.select("item", "copies", "bucket") for df in candidate_dfs]),
        "candidate-lines",
    )


def _filter_with_close_neighbour(
    members_df: DataFrame, config: LineMatchConfig
) -> DataFrame:
    other_df = members_df.toDF(*[f"other_{name}" for name in members_df.columns])
    is_neighbour = (col("bucket") == col("other_bucket")) & (
        col("item") != col("other_item")
    )
    return members_df.join(
        other_df.hint("shuffle_hash"),
        is_neighbour & config.is_close("", "other_"),
        "semi",
    )

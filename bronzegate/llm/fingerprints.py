"""Similarity digests built from a text's statistically improbable features, following Roussev (2010).

Every byte window is ranked by how unusual its entropy is for prose. A window is selected as a feature if it is the most
unusual in enough of its neighbourhoods, so identical passages yield identical features at any offset. Features are
inserted into a sequence of small Bloom filters, and two digests are compared by the bits their filters share.

The ranking does not depend on the data, so fingerprints are comparable across corpora and runs.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from bronzegate.functions.columns import quoted
from bronzegate.llm.workers import (
    map_slices,
    splitmix64,
    sliding_minimum,
    to_utf8_bytes,
)

WINDOW_SIZE = 32
MIN_POPULARITY = 8
# Window entropy in bits per byte: the typical value for prose, and the threshold below which a window counts as padding.
TYPICAL_ENTROPY = 3.7
MIN_ENTROPY = 1.5

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_INVALID_RANK = np.iinfo(np.int16).max
_CHUNK_SIZE = 1 << 16
_ENTROPY_SCALE = 64


def _build_entropy_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the increase in a window's sum of c log c per added byte, and for the rank of each sum.

    Rank 0 is the rarest. The sums are integers, so rounding errors do not accumulate as the window slides.
    """
    counts = np.arange(WINDOW_SIZE + 1)
    terms = np.round(counts * np.log2(np.maximum(counts, 1)) * _ENTROPY_SCALE).astype(
        np.int32
    )
    entropy = (
        np.log2(WINDOW_SIZE) - np.arange(terms[-1] + 1) / _ENTROPY_SCALE / WINDOW_SIZE
    )
    ranks = np.argsort(np.argsort(-np.abs(entropy - TYPICAL_ENTROPY), kind="stable"))
    return np.diff(terms), np.where(
        entropy >= MIN_ENTROPY, ranks, _INVALID_RANK
    ).astype(np.int64)


_GAINS, _RANKS = _build_entropy_tables()


def window_ranks(data: np.ndarray) -> np.ndarray:
    """Compute the entropy rank of every sliding window incrementally, from the bytes that enter and leave it."""
    matches_after = np.zeros(len(data), np.uint8)
    matches_before = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW_SIZE):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_after[:-distance] += is_equal
        matches_before[distance:] += is_equal
    deltas = _GAINS.take(matches_before)
    deltas[WINDOW_SIZE:] -= _GAINS.take(matches_after[:-WINDOW_SIZE])
    return _RANKS.take(np.cumsum(deltas, dtype=np.int32)[WINDOW_SIZE - 1 :])


def _select_popular_windows(data: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return the offsets of the windows that rank first (leftmost on ties) in ``MIN_POPULARITY`` or more neighbourhoods."""
    selected = []
    for chunk_start in range(WINDOW_SIZE, len(data) - 2 * WINDOW_SIZE, _CHUNK_SIZE):
        ranks = window_ranks(
            data[
                chunk_start - WINDOW_SIZE : chunk_start + _CHUNK_SIZE + 2 * WINDOW_SIZE
            ]
        )
        ranks[
            ~valid_mask[
                chunk_start - WINDOW_SIZE : chunk_start - WINDOW_SIZE + len(ranks)
            ]
        ] = _INVALID_RANK
        minima = sliding_minimum(ranks << 32 | np.arange(len(ranks)), WINDOW_SIZE)
        run_starts = np.flatnonzero(np.concatenate(([True], minima[1:] != minima[:-1])))
        popular = minima[
            run_starts[np.diff(run_starts, append=len(minima)) >= MIN_POPULARITY]
        ]
        offsets = (popular[popular >> 32 != _INVALID_RANK] & 0xFFFFFFFF) - WINDOW_SIZE
        selected.append(chunk_start + offsets[(offsets >= 0) & (offsets < _CHUNK_SIZE)])
    return np.concatenate([np.zeros(0, np.int64), *selected])


def _extract_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct feature, in order of occurrence.

    A non-empty text that is too short or too repetitive to yield any features is hashed whole as a single feature.
    """
    data = np.frombuffer(
        b"".join([bytes(WINDOW_SIZE), *texts, bytes(2 * WINDOW_SIZE)]), np.uint8
    )
    lengths = np.array([len(text) for text in texts], np.int64)
    starts = WINDOW_SIZE + np.cumsum(lengths) - lengths
    valid_mask = np.zeros(len(data), bool)
    for start, length in zip(starts, lengths):
        valid_mask[start : start + max(length - WINDOW_SIZE + 1, 0)] = True
    offsets = _select_popular_windows(data, valid_mask)
    text_ids = np.searchsorted(starts, offsets, "right") - 1
    hashes = np.zeros(len(offsets), np.uint64)
    for word in sliding_window_view(data, WINDOW_SIZE)[offsets].view("<u8").T:
        hashes = splitmix64(hashes ^ word)

    featureless_ids = np.setdiff1d(np.flatnonzero(lengths), text_ids)
    text_ids = np.concatenate([text_ids, featureless_ids])
    hashes = np.concatenate(
        [
            hashes,
            np.array(
                [xxhash.xxh3_64_intdigest(texts[i]) for i in featureless_ids], np.uint64
            ),
        ]
    )
    unique_indices = np.sort(
        np.unique(hashes + text_ids.astype(np.uint64), return_index=True)[1]
    )
    order = unique_indices[np.argsort(text_ids[unique_indices], kind="stable")]
    return text_ids[order], hashes[order]


def compute_digests(texts: Sequence[bytes]) -> list[bytes]:
    """Compute each text's digest, a sequence of Bloom filters. An empty text has an empty digest."""
    text_ids, hashes = _extract_features(texts)
    feature_counts = np.bincount(text_ids, minlength=len(texts))
    filter_counts = -(-feature_counts // FEATURES_PER_FILTER)
    ends = np.cumsum(filter_counts)
    ordinal = (
        np.arange(len(text_ids))
        - (np.cumsum(feature_counts) - feature_counts)[text_ids]
    )
    filter_ids = (ends - filter_counts)[text_ids] + ordinal // FEATURES_PER_FILTER
    bits = np.zeros((filter_counts.sum(), FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_ids, bit] = True
    return [
        digest.tobytes() for digest in np.split(np.packbits(bits, axis=1), ends[:-1])
    ]


def likeness(one: bytes, other: bytes) -> float:
    """Return the similarity of two digests, from 0 to 1: the fraction of their set bits shared beyond chance overlap.

    Each filter is scored against its best match in the other digest, so runtime grows with the product of the lengths:
    about 0.1 seconds for two 4 MB texts. Two empty digests have similarity 1.
    """
    if one == other or not one or not other:
        return float(one == other)
    filters = [
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in (one, other)
    ]
    short, long = sorted(filters, key=len)
    short_bits, long_bits = (
        np.bitwise_count(side).sum(axis=1, dtype=np.float64) for side in (short, long)
    )
    short_matched = 0.0
    long_best = np.zeros(len(long))
    for bloom_filter, bits in zip(short, short_bits):
        expected_overlap = long_bits * (bits / FILTER_BITS)
        max_overlap = np.minimum(long_bits, bits)
        cutoff = np.minimum(
            expected_overlap + 2 * np.sqrt(expected_overlap), max_overlap - 1
        )
        overlap = (
            max_overlap
            * (np.bitwise_count(long & bloom_filter).sum(axis=1) - cutoff)
            / (max_overlap - cutoff)
        )
        short_matched += max(overlap.max(), 0.0)
        np.maximum(long_best, overlap, out=long_best)
    return min(
        1.0,
        float((short_matched + long_best.sum()) / (short_bits.sum() + long_bits.sum())),
    )


def fingerprint_documents(
    docs: DataFrame, against: Sequence[str] = (), keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a base64 ``fingerprint`` of each row's text, about a tenth of the text's size.

    Each text column named in ``against`` adds a ``<name>_fingerprint`` column and a ``near_<name>`` similarity score.
    Empty or null text yields an empty fingerprint. No shuffle is required.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = {name: to_utf8_bytes(batch[name]) for name in ("text", *against)}
        distinct_texts = list({text for column in texts.values() for text in column})
        digest_by_text = dict(zip(distinct_texts, compute_digests(distinct_texts)))
        digests = {
            name: [digest_by_text[text] for text in column]
            for name, column in texts.items()
        }
        columns = {name: batch[name] for name in keep} | {
            "fingerprint": _encode_base64(digests["text"])
        }
        for name in against:
            columns[f"{name}_fingerprint"] = _encode_base64(digests[name])
            columns[f"near_{name}"] = pa.array(
                map(likeness, digests["text"], digests[name]), pa.float64()
            )
        return columns

    fields = [
        f"{quoted(name)} {docs.schema[name].dataType.simpleString()}" for name in keep
    ] + ["fingerprint string"]
    fields += [
        f"{quoted(f'{name}_fingerprint')} string, {quoted(f'near_{name}')} double"
        for name in against
    ]
    input_columns = dict.fromkeys([*keep, "text", *against])
    return map_slices(
        docs.select(*map(quoted, input_columns)), fingerprint_batch, ", ".join(fields)
    )


def _encode_base64(digests: Sequence[bytes]) -> pa.Array:
    return pa.array([base64.b64encode(digest) for digest in digests], pa.string())


def compare_fingerprints(pairs_df: DataFrame, one: str, other: str) -> DataFrame:
    """Add a ``likeness`` column with the similarity of two stored fingerprint columns. Null is treated as empty."""

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(
                likeness,
                *[map(base64.b64decode, to_utf8_bytes(side)) for side in (left, right)],
            ),
            pa.float64(),
        )

    return pairs_df.withColumn("likeness", compare(quoted(one), quoted(other)))

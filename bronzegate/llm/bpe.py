"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: the empty encoding is the identity, and ``join`` combines the encodings of two byte strings
into the encoding of their concatenation. A token sequence is the encoding of its bytes if and only if every adjacent
pair is the encoding of that pair's bytes. So if re-encoding a window around the boundary preserves the window's first
and last tokens, every adjacent pair is valid, and no token outside the window can change.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bronzegate.llm.workers import (
    BoundedCache,
    to_list_array,
    map_slices,
    broadcast_per_worker,
)

# Pre-tokenizes text into contractions, words, numbers, punctuation and whitespace; no token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TokenIds = tuple[int, ...]

_DECODE_LEAF_SIZE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class TreeCodec:
    """BPE encoder and decoder backed by a rank table, where a token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"the ranks lack {len(missing)} single bytes, so some texts have no encoding"
            )
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._pieces = BoundedCache(self._encode_piece, 400_000)
        self._halves = BoundedCache(self.reduce, 150_000)
        self._windows = BoundedCache(
            lambda ids: self.merge(b"".join([self.tokens[token] for token in ids])),
            150_000,
        )

    def merge(self, data: bytes) -> TokenIds:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost on ties, until no pair has a rank."""
        get_rank, size = self.ranks.get, len(data)
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            boundary = ends[start]
            if not boundary or ends[boundary] != end:
                continue
            ends[start], ends[boundary], starts[end] = end, 0, start
            if start and (rank := get_rank(data[starts[start] : end])) is not None:
                heappush(heap, (rank, starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in zip(range(size), ends) if end]
        )

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Encode the concatenated bytes of two encodings, doubling the window on each side whose edge token changes."""
        if not left or not right:
            return left or right
        left_width = right_width = 1
        while True:
            window = left[-left_width:] + right[:right_width]
            reencoded = self._windows[window]
            left_stable = left_width >= len(left) or reencoded[0] == window[0]
            right_stable = right_width >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-left_width] + reencoded + right[right_width:]
            left_width *= 1 if left_stable else 2
            right_width *= 1 if right_stable else 2

    def reduce(self, data: bytes) -> TokenIds:
        """Encode arbitrary bytes by recursively encoding each half and joining the results."""
        if len(data) <= 1:
            return (self.ranks[data],) if data else ()
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece in the vocabulary is emitted as a single token, even if no merge sequence produces it.
        return array(
            "i", (self.ranks[data],) if data in self.ranks else self.reduce(data)
        ).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, self._split(text))), np.int32
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode each half recursively and concatenate the bytes. Raises ``KeyError`` for an unknown token id."""
        if len(ids) <= _DECODE_LEAF_SIZE:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and, optionally, the round-tripped ``decoded`` bytes.

    Special tokens are not supported, and empty or null text yields no ids. No shuffle is required. The pattern must
    not contain capturing groups.
    """
    get_codec = broadcast_per_worker(
        docs.sparkSession, lambda args: TreeCodec(*args), (dict(ranks), pattern)
    )

    def encode_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids = [get_codec().encode(text or "") for text in batch["text"].to_pylist()]
        columns = {
            "doc_id": batch["doc_id"],
            "ids": to_list_array(np.concatenate(ids), map(len, ids)),
        }
        return (
            columns | {"decoded": pa.array(map(get_codec().decode, ids), pa.binary())}
            if decoded
            else columns
        )

    text_df = docs.select(col("doc_id").cast("bigint"), "text")
    return map_slices(
        text_df,
        encode_batch,
        "doc_id bigint, ids array<int>" + ", decoded binary" * decoded,
    )


def decode_documents(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` bytes, which are null if ``ids`` is null or holds an unknown id."""
    get_codec = broadcast_per_worker(encoded_df.sparkSession, TreeCodec, dict(ranks))

    def decode_row(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return get_codec().decode(ids.values.to_numpy())
        except KeyError:
            return None

    def decode_batches(batches):
        for batch in batches:
            decoded = pa.array(map(decode_row, batch["ids"]), pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    return encoded_df.select(col("doc_id").cast("bigint"), "ids").mapInArrow(
        decode_batches, "doc_id bigint, decoded binary"
    )

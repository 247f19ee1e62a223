"""SentencePiece BPE encoding by backtracking, and the matching decoder.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its own
text, so the encoder never runs the merge loop on a full text. At each position it takes the longest piece, found by an
Aho-Corasick automaton, that is compatible with the previous piece, and backtracks if there is none. A bitfield marks
dead-end positions, so each is abandoned at most once and the runtime is linear, even for a million-character word.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from itertools import groupby
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bronzegate.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
)
from bronzegate.llm.workers import (
    BoundedCache,
    map_slices,
    broadcast_per_worker,
    to_utf8_bytes,
)

# Per-worker cache limits for words and piece pairs. Together they use about 150 MB.
_WORD_CACHE_SIZE = 600_000
_PAIR_CACHE_SIZE = 300_000

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceEncoder:
    """Encodes texts as token ids.

    Out-of-vocabulary characters fall back to byte pieces, or to the unknown id if the model has no byte pieces.
    """

    def __init__(self, model: PieceModel):
        vocab = list(enumerate(zip(model.pieces, model.kinds)))
        self._ids = {
            piece: token_id for token_id, (piece, kind) in vocab if kind == NORMAL
        }
        self._byte_ids = {
            int(piece[1:-1], 16): token_id
            for token_id, (piece, kind) in vocab
            if kind == BYTE
        }
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._scores = {
            piece: model.scores[token_id] for piece, token_id in self._ids.items()
        }
        self._lead = b" " * model.leading_space
        self._by_word = " " in self._ids and not any(
            " " in piece.lstrip(" ") for piece in self._ids
        )

        # A piece is unreachable if BPE does not produce it from its own text.
        reachable = {
            " ",
            *(piece for piece in self._ids if self.merge(piece) == [piece]),
        }
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for piece in reachable:
            self._automaton.add_word(piece, piece)
            prefixes = (piece[:size] for size in range(len(piece) - 1, 1, -1))
            self._shorter[piece] = next(
                (prefix for prefix in prefixes if prefix in reachable), piece[0]
            )
        self._automaton.make_automaton()
        self._compatible = BoundedCache(
            lambda pair: self.merge(pair[0] + pair[1]) == list(pair), _PAIR_CACHE_SIZE
        )
        self._known = BoundedCache(self._encode_word, _WORD_CACHE_SIZE)

    def merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair (leftmost on ties) until no merge applies. For short texts only."""
        parts, get_score = list(text), self._scores.get
        pair_scores = [
            get_score(text[pos : pos + 2], -inf) for pos in range(len(text) - 1)
        ]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            pos = pair_scores.index(best_score)
            parts[pos] += parts.pop(pos + 1)
            del pair_scores[pos]
            if pos < len(pair_scores):
                pair_scores[pos] = get_score(parts[pos] + parts[pos + 1], -inf)
            if pos:
                pair_scores[pos - 1] = get_score(parts[pos - 1] + parts[pos], -inf)
        return parts

    def segment(self, text: str) -> list[str]:
        """Split a non-empty text into the same pieces as ``merge``, using backtracking."""
        longest_match = list(text)
        for last_pos, piece in self._automaton.iter(text):
            longest_match[last_pos + 1 - len(piece)] = piece
        compatible = self._compatible
        longest_prefix = self._shorter
        text_length = len(text)
        dead_ends = bytearray(text_length // 8 + 1)
        pieces, pos, piece = [], 0, longest_match[0]
        while True:
            end = pos + len(piece)
            if not dead_ends[end >> 3] >> (end & 7) & 1 and (
                not pos or compatible[pieces[-1], piece]
            ):
                pieces.append(piece)
                if end == text_length:
                    return pieces
                pos, piece = end, longest_match[end]
            elif end - pos > 1:
                piece = longest_prefix[piece]
            else:
                dead_ends[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)

    def _encode_word(self, word: bytes) -> bytes:
        pieces = self.segment(_decode_utf8_lossy(word))
        ids = list(map(self._ids.get, pieces))
        if None in ids:
            ids = []
            for in_vocab, run in groupby(pieces, self._ids.__contains__):
                if in_vocab:
                    ids += map(self._ids.get, run)
                else:
                    ids += (
                        map(self._byte_ids.get, "".join(run).encode())
                        if self._byte_ids
                        else [self._unknown_id]
                    )
        return array("i", ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. If no piece spans two words, each distinct word is segmented once."""
        normalized = [
            self._lead + text.replace(SPACE_MARKER.encode(), b" ") if text else b""
            for text in to_utf8_bytes(texts)
        ]
        data = b"".join(normalized)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(pa.py_buffer(data), word_offsets).dictionary_encode()
        encoded = pa.array(
            list(map(self._known.__getitem__, to_utf8_bytes(words.dictionary))),
            pa.large_binary(),
        )
        buffer, offsets = _gather_bytes(encoded, words.indices)
        ids = np.frombuffer(buffer, np.int32, offsets[-1] // 4)
        return pa.ListArray.from_arrays(
            (offsets[np.searchsorted(word_offsets, text_offsets)] // 4).astype(
                np.int32
            ),
            ids,
        )


class PieceDecoder:
    """Decodes token ids to texts. Control ids are dropped, and each invalid UTF-8 byte is replaced with U+FFFD."""

    def __init__(self, model: PieceModel):
        def to_surface_form(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return {NORMAL: piece, UNKNOWN: model.unknown_text, CONTROL: ""}[
                kind
            ].encode()

        surfaces = list(map(to_surface_form, model.pieces, model.kinds))
        kinds = np.array(model.kinds)
        prefix = b" " * model.leading_space
        # The lookup table holds each piece twice: its regular form, and its form at the start of a text.
        initial_surfaces = [
            text.removeprefix(prefix) if kind == NORMAL else text
            for text, kind in zip(surfaces, kinds)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._is_visible = kinds != CONTROL

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._is_visible)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        row_offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_numpy()]
        )
        is_invalid = (ids < 0) | (ids >= vocab_size)
        null_mask = np.array(id_lists.is_null())
        null_mask[
            np.searchsorted(row_offsets, np.flatnonzero(is_invalid), "right") - 1
        ] = True

        ids = np.where(is_invalid, 0, ids)
        visible_positions = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, row_offsets[:-1])
        ]
        ids[first_visible[first_visible < row_offsets[1:]]] += vocab_size
        buffer, offsets = _gather_bytes(self._surfaces, ids)
        return pa.array(
            list(
                map(
                    _decode_utf8_lossy,
                    to_utf8_bytes(_to_binary_array(buffer, offsets[row_offsets])),
                )
            ),
            pa.string(),
            mask=null_mask,
        )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _to_binary_array(buffer: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), buffer]
    )


def _gather_bytes(
    table: pa.Array, indices: pa.Array | np.ndarray
) -> tuple[pa.Buffer, np.ndarray]:
    """Concatenate the binary values at ``indices`` and return the data buffer and its ``len(indices) + 1`` offsets."""
    _, offsets, data = table.take(indices).buffers()
    return data, np.frombuffer(offsets, np.int64, len(indices) + 1)


def _broadcast_codec(
    spark: SparkSession, codec_cls: type, model: PieceModel
) -> Callable[[], PieceEncoder | PieceDecoder]:
    """Broadcast the model as plain values, since its class may not be importable on executors."""
    return broadcast_per_worker(
        spark, lambda fields: codec_cls(PieceModel(**fields)), vars(model)
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, the token ``ids`` of its full text and, optionally, the ``decoded`` text.

    The ids match those of the SentencePiece library, without BOS or EOS ids. An empty or null text has no ids. Rows are
    encoded independently, regardless of ``doc_id``, and there is no shuffle.
    """
    get_encoder, get_decoder = (
        _broadcast_codec(docs.sparkSession, codec_cls, model)
        for codec_cls in (PieceEncoder, PieceDecoder)
    )

    def encode_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids = get_encoder().encode(batch["text"])
        return {"doc_id": batch["doc_id"], "ids": ids} | (
            {"decoded": get_decoder().decode(ids)} if decoded else {}
        )

    schema = "doc_id bigint, ids array<int>" + ", decoded string" * decoded
    return map_slices(
        docs.select(col("doc_id").cast("bigint"), "text"), encode_batch, schema
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and the text ``decoded`` from its ``ids``, which is null if any id is invalid."""
    get_decoder = _broadcast_codec(encoded_df.sparkSession, PieceDecoder, model)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": get_decoder().decode(batch["ids"])}
        )

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    return ids_df.mapInArrow(
        lambda batches: map(decode_batch, batches), "doc_id bigint, decoded string"
    )

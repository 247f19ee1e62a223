"""Simple-8b integer compression: packs small integers into 64-bit words whose top four bits select the layout."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

# Words never span blocks, so each block can be decoded independently and encoding can be vectorized across blocks.
BLOCK_SIZE = 1024
# Ids at or above this value are escaped. Stored inline, one would reduce its word from four ids to three or fewer.
FIRST_ESCAPED_ID = (1 << 15) - 1

_BLOCK_END = 255


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values. Return the words and the word offset of each block, followed by the end offset."""
    block_ends = np.arange(BLOCK_SIZE, len(values) + BLOCK_SIZE, BLOCK_SIZE).clip(
        max=len(values)
    )
    widths = np.insert(np.frexp(values)[1].astype(np.uint8), block_ends, _BLOCK_END)

    # Find the densest selector at each position. Values that fit one layout also fit those with fewer, wider slots.
    selectors = np.full(len(widths), len(SELECTOR_COUNTS) - 1, np.uint8)
    max_widths = widths.copy()
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        extra_slots = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths[:-extra_slots] = np.maximum(
            max_widths[:-extra_slots], max_widths[extra_slots:]
        )
        selectors -= max_widths <= int(SELECTOR_BITS[selector])

    block_starts = np.arange(len(block_ends)) * (BLOCK_SIZE + 1)
    is_word_start = np.zeros(len(widths), bool)
    cursors = block_starts
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
        cursors = cursors[widths[cursors] != _BLOCK_END]

    word_starts = np.flatnonzero(is_word_start)
    word_selectors = selectors[word_starts]
    value_offsets = word_starts - word_starts // (BLOCK_SIZE + 1)
    words = word_selectors.astype(np.uint64) << np.uint64(60)
    for selector in _nonzero_width_selectors(word_selectors):
        word_indices = np.flatnonzero(word_selectors == selector)
        positions = value_offsets[word_indices]
        payload = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            payload |= values[positions + slot].astype(np.uint64) << np.uint64(
                slot * SELECTOR_BITS[selector]
            )
        words[word_indices] = payload
    return words, np.append(np.searchsorted(word_starts, block_starts), len(words))


def unpack(words: np.ndarray, offsets: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the values in ``[start, stop)``. Only overlapping blocks are decoded, vectorized per selector and slot."""
    first_block = start // BLOCK_SIZE
    words = words[offsets[first_block] : offsets[-(-stop // BLOCK_SIZE)]]
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    counts = SELECTOR_COUNTS[selectors]
    value_offsets = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint32)
    for selector in _nonzero_width_selectors(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        positions = value_offsets[word_indices]
        payload = words[word_indices]
        bits = int(SELECTOR_BITS[selector])
        for slot in range(SELECTOR_COUNTS[selector]):
            values[positions + slot] = (payload >> np.uint64(slot * bits)) & np.uint64(
                (1 << bits) - 1
            )
    return values[start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE]


def _nonzero_width_selectors(selectors: np.ndarray) -> np.ndarray:
    """Return the distinct selectors in use, excluding those that encode runs of zeros."""
    return np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BITS)) * SELECTOR_BITS
    )


@dataclass(frozen=True)
class PackedIds:
    """Token ids in two Simple-8b streams. The main stream stores ``id + 1``, or 0 for an id in the escape stream."""

    words: np.ndarray
    offsets: np.ndarray
    escape_words: np.ndarray
    escape_offsets: np.ndarray
    escapes_before: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> PackedIds:
        is_escaped = ids >= FIRST_ESCAPED_ID
        escapes_before = np.searchsorted(
            np.flatnonzero(is_escaped), np.arange(0, len(ids) + BLOCK_SIZE, BLOCK_SIZE)
        )
        return cls(
            *pack(np.where(is_escaped, 0, ids + 1)),
            *pack(ids[is_escaped] - FIRST_ESCAPED_ID),
            escapes_before,
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``."""
        block_start = start - start % BLOCK_SIZE
        codes = unpack(self.words, self.offsets, block_start, stop)
        escaped = np.flatnonzero(codes == 0)
        escape_start = int(self.escapes_before[start // BLOCK_SIZE])
        ids = codes - np.uint32(1)
        ids[escaped] = (
            unpack(
                self.escape_words,
                self.escape_offsets,
                escape_start,
                escape_start + len(escaped),
            )
            + FIRST_ESCAPED_ID
        )
        return ids[start - block_start :]

"""Detect license texts and notices in documents.

Templates and documents are normalized to ASCII letters and digits and winnowed (Schleimer, Wilkerson and Aiken), so any
shared substring of ``GUARANTEE_THRESHOLD`` characters yields a shared fingerprint. An inverted index of template
fingerprints gives candidate templates and offsets. Banded word alignment runs only on those candidates.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzegate.llm.license_texts import common_templates
from bronzegate.llm.workers import (
    map_slices,
    broadcast_per_worker,
    sliding_minimum,
    to_utf8_bytes,
)

KGRAM_SIZE = 10
WINNOW_WINDOW = 8
GUARANTEE_THRESHOLD = KGRAM_SIZE + WINNOW_WINDOW - 1

# Fraction of a template's fingerprints that must match at roughly consistent offsets before it is aligned.
MIN_VOTE_RATIO = 0.4
NOTICE_WORDS = 20

_WORD_PATTERN = re.compile("[A-Za-z0-9]+")
_NOT_ALPHANUMERIC = bytes(
    set(range(256)) - set((string.ascii_letters + string.digits).encode())
)
_MATCH, _MISS = 2, -1
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("coverage", pa.float64()),
        ]
    )
)


class Alignment(NamedTuple):
    score: int
    matched: int
    first: int
    last: int


class _Template(NamedTuple):
    license: str
    words: list[str]
    word_starts: list[int]
    fingerprints: int


def winnow(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's fingerprints and their offsets in the normalized (alphanumeric-only) text."""
    normalized = text.translate(None, _NOT_ALPHANUMERIC).lower()
    if len(normalized) < GUARANTEE_THRESHOLD:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    blocks = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    hashes = (
        blocks[: 8 - KGRAM_SIZE] * np.uint64(0x9E3779B97F4A7C15)
        ^ blocks[KGRAM_SIZE - 8 :]
    ) * np.uint64(0xBF58476D1CE4E5B9)
    offset_mask = np.uint64(0xFFFFFFFF)
    minima = sliding_minimum(
        hashes & ~offset_mask | np.arange(len(hashes), dtype=np.uint64), WINNOW_WINDOW
    )
    selected = minima[np.concatenate(([True], minima[1:] != minima[:-1]))]
    return selected >> np.uint64(32), selected & offset_mask


def align(
    template: Sequence[str], words: Sequence[str], diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment in which template word i stays within ``band`` of word ``diagonal + i``."""
    best = empty = Alignment(0, 0, 0, 0)
    prev_row: dict[int, Alignment] = {}
    for row, template_word in enumerate(template):
        current_row = {}
        for col in range(
            max(diagonal + row - band, 0), min(diagonal + row + band + 1, len(words))
        ):
            diag_cell = prev_row.get(col - 1, empty)
            cell = max(
                diag_cell, prev_row.get(col, empty), current_row.get(col - 1, empty)
            )
            cell = (
                cell._replace(score=cell.score + _MISS)
                if cell.score + _MISS > 0
                else empty
            )
            if words[col] == template_word:
                extended = Alignment(
                    diag_cell.score + _MATCH,
                    diag_cell.matched + 1,
                    diag_cell.first if diag_cell.score else col,
                    col,
                )
                cell = max(cell, extended)
                best = max(best, extended)
            if cell.score:
                current_row[col] = cell
        prev_row = current_row
    return best


class LicenseIndex:
    """Inverted index from fingerprints to templates, built from (license, text) pairs."""

    _SIEVE = 1 << 20

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_coverage: float,
        notice_words: int = NOTICE_WORDS,
    ):
        self.min_coverage = min_coverage
        self.notice_words = notice_words
        self._templates = []
        self._postings = defaultdict(list)
        for template_id, (license, text) in enumerate(templates):
            hashes, offsets = (part.tolist() for part in winnow(text.encode()))
            if not hashes:
                raise ValueError(
                    f"a template of {license} has fewer than {GUARANTEE_THRESHOLD} ASCII letters and digits"
                )
            words = [word.lower() for word in _WORD_PATTERN.findall(text)]
            self._templates.append(
                _Template(license, words, _word_offsets(words), len(hashes))
            )
            for fingerprint, offset in zip(hashes, offsets):
                self._postings[fingerprint].append((template_id, offset))
        self._sieve = np.zeros(self._SIEVE, bool)
        self._sieve[[fingerprint % self._SIEVE for fingerprint in self._postings]] = (
            True
        )

    def _candidates(self, text: bytes) -> Iterator[tuple[_Template, int, int]]:
        """Yield each candidate template with an anchor offset in the template and the matching offset in the text."""
        hashes, offsets = winnow(text)
        maybe_indexed = self._sieve[hashes & np.uint64(self._SIEVE - 1)]
        hits = defaultdict(list)
        for fingerprint, text_offset in zip(
            hashes[maybe_indexed].tolist(), offsets[maybe_indexed].tolist()
        ):
            for template_id, template_offset in self._postings.get(fingerprint, ()):
                hits[template_id].append(
                    (text_offset - template_offset, template_offset)
                )
        for template_id, template_hits in hits.items():
            template = self._templates[template_id]
            for cluster in _cluster_hits(
                sorted(template_hits), slack=template.word_starts[-1] // 4
            ):
                if (
                    len({template_offset for _, template_offset in cluster})
                    >= MIN_VOTE_RATIO * template.fingerprints
                ):
                    shift, template_offset = cluster[len(cluster) // 2]
                    yield template, template_offset, template_offset + shift

    def scan(self, text: bytes) -> list[dict]:
        """Return the matches in text order, resolving overlaps by highest alignment score, then highest coverage."""
        candidates = list(self._candidates(text))
        if not candidates:
            return []
        word_matches = list(_WORD_PATTERN.finditer(text.decode()))
        words = [word[0].lower() for word in word_matches]
        word_starts = _word_offsets(words)
        accepted = []
        for template, template_offset, text_offset in candidates:
            size = len(template.words)
            diagonal = bisect_right(word_starts, text_offset) - bisect_right(
                template.word_starts, template_offset
            )
            # Keep the band narrower than the template so the alignment cannot reach an adjacent occurrence.
            alignment = align(
                template.words, words, diagonal, band=min(max(3, size // 4), size - 1)
            )
            if alignment.matched >= size * (
                1 if size < self.notice_words else self.min_coverage
            ):
                accepted.append(
                    (
                        -alignment.score,
                        -alignment.matched / size,
                        template.license,
                        alignment,
                    )
                )
        is_covered = np.zeros(len(words), bool)
        matches = []
        for _, neg_coverage, license, (_, _, first, last) in sorted(accepted):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                span = {
                    "start": word_matches[first].start(),
                    "end": word_matches[last].end(),
                }
                matches.append({"license": license, **span, "coverage": -neg_coverage})
        return sorted(matches, key=lambda match: match["start"])


def _word_offsets(words: Sequence[str]) -> list[int]:
    """Return each word's start offset in the normalized text, followed by the end offset of the last word."""
    return [0, *accumulate(map(len, words))]


def _cluster_hits(
    hits: list[tuple[int, int]], slack: int
) -> Iterator[list[tuple[int, int]]]:
    """Split sorted hits into clusters in which consecutive shifts differ by at most ``slack``."""
    boundaries = [i for i in range(1, len(hits)) if hits[i][0] - hits[i - 1][0] > slack]
    return (
        hits[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(hits)])
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_coverage: float = 0.8,
    notice_words: int = NOTICE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, an array of ``license``, ``start``, ``end`` and ``coverage``.

    Coverage is the fraction of the template's words that matched. Offsets are in code points, and ``end`` is exclusive.
    Case, punctuation and line breaks are ignored. Empty or null text has no matches. The template index is broadcast,
    so no shuffle is required.

    A match must reach ``min_coverage``, but templates shorter than ``notice_words`` must match in full, because short
    notices for different licenses can differ by one word. Set ``notice_words=0`` to use ``min_coverage`` throughout.
    """
    templates = common_templates() if templates is None else list(templates)
    get_index = broadcast_per_worker(
        docs.sparkSession,
        lambda args: LicenseIndex(*args),
        (templates, min_coverage, notice_words),
    )

    def scan_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {
            "doc_id": batch["doc_id"],
            "matches": pa.array(
                map(get_index().scan, to_utf8_bytes(batch["text"])), _MATCHES_TYPE
            ),
        }

    schema = "doc_id bigint, matches array<struct<license string, start bigint, end bigint, coverage double>>"
    return map_slices(
        docs.select(F.col("doc_id").cast("bigint"), "text"), scan_batch, schema
    )

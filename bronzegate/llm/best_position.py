"""Top-k document retrieval within one shard, using the Best Position Algorithm of Akbarinia, Pacitti and Valduriez.

Each term has a posting list sorted by descending impact. A document read from one list is looked up in all the others,
and its positions are marked as seen. A list's *best position* is the end of its contiguous prefix of seen positions.
It is never behind the last position read, and often far ahead. Sorted access resumes directly after it, and the sum of
the impacts there is an upper bound on the score of any unseen document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_INITIAL_STEP = 8


class SearchHits(NamedTuple):
    documents: np.ndarray
    scores: np.ndarray
    # Number of documents scored during the search.
    scored: int


class ImpactLists:
    """Concatenated posting lists, delimited by ``lengths``. Within each list, ``documents`` are 0-based and ascending."""

    def __init__(self, lengths: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        list_ids = np.repeat(np.arange(len(lengths)), lengths)
        impact_order = np.lexsort((-impacts, list_ids))
        self._ends = np.cumsum(lengths)
        self._starts = self._ends - lengths
        self._documents = documents[impact_order]
        # A trailing sentinel entry represents a document that is missing from a list.
        self._absent = len(documents)
        self._impacts = np.append(impacts[impact_order], 0)
        self._keys = np.append(list_ids << 32 | documents, np.iinfo(np.int64).max)
        self._positions = np.append(np.argsort(impact_order), self._absent)
        # Each search marks positions with its own sequence number, so the array never needs resetting.
        self._seen_by = np.zeros(len(documents) + 1, np.int32)
        self._searches = 0

    def _look_up(self, list_ids: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return the position of each document in each list."""
        lookup_keys = list_ids[:, None] << 32 | documents
        indices = np.searchsorted(self._keys, lookup_keys)
        return np.where(
            self._keys[indices] == lookup_keys, self._positions[indices], self._absent
        )

    def _unseen_ahead(
        self, cursors: np.ndarray, ends: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next ``step`` positions of each list and a mask of those still unseen."""
        lookahead = np.minimum(cursors[:, None] + np.arange(step), ends[:, None])
        return lookahead, (lookahead < ends[:, None]) & (
            self._seen_by[lookahead] != self._searches
        )

    def _advance(self, cursors: np.ndarray, ends: np.ndarray, step: int) -> None:
        """Advance each cursor, in place, to just past its list's best position."""
        active = np.flatnonzero(cursors < ends)
        while len(active):
            step *= 2
            lookahead, is_unseen = self._unseen_ahead(
                cursors[active], ends[active], step
            )
            stop_mask = is_unseen | (lookahead == ends[active, None])
            cursors[active] += np.where(
                stop_mask.any(axis=1), stop_mask.argmax(axis=1), step
            )
            active = active[~stop_mask.any(axis=1)]

    def best(self, list_ids: np.ndarray, top: int, min_score: int = 1) -> SearchHits:
        """Return the ``top`` documents by total impact in the given lists, among those scoring at least ``min_score``.

        ``min_score`` must be positive. Ties are broken by document id. The search stops only when the upper bound is
        strictly below the k-th score, since an unseen document with an equal score could win the tie-break.
        """
        self._searches += 1
        cursors = self._starts[list_ids]
        ends = self._ends[list_ids]
        documents = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        num_scored = 0
        step = _INITIAL_STEP
        while (
            bounds := np.where(cursors < ends, self._impacts[cursors], 0)
        ).sum() >= min_score:
            # Read only the lists that contribute most to the bound. The other cursors advance as lookups mark positions.
            is_dominant = 4 * bounds >= 3 * bounds.max()
            lookahead, is_unseen = self._unseen_ahead(
                cursors[is_dominant], ends[is_dominant], step
            )
            new_docs = np.unique(self._documents[lookahead[is_unseen]])
            positions = self._look_up(list_ids, new_docs)
            self._seen_by[positions] = self._searches
            self._advance(cursors, ends, step)

            documents = np.append(documents, new_docs)
            scores = np.append(scores, self._impacts[positions].sum(axis=0))
            candidates = np.flatnonzero(scores >= min_score)
            ranking = candidates[
                np.lexsort((documents[candidates], -scores[candidates]))[:top]
            ]
            documents = documents[ranking]
            scores = scores[ranking]
            num_scored = num_scored + len(new_docs)
            step = 2 * step
            step = min(step, int((ends - cursors).max()) + 1)
            if len(scores) == top:
                min_score = scores[-1]
        return SearchHits(documents, scores, num_scored)

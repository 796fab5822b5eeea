"""Byte pair encoding as a finite-state constraint.

Greedy merging is not a shortest-path search over piece scores. However, it produces the unique
sequence in which every piece is reachable by merging and every adjacent pair is unchanged when
re-encoded on its own (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). That sequence
is therefore accepted by an automaton whose state is the previous piece, with weight 0 on allowed
arcs and infinity on all others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from tillhouse.llm.batches import offsets
from tillhouse.llm.piece_model import PieceType, Piece

# There are too many arcs to precompute, so they are computed on demand and cached.
_ARC_CACHE_SIZE = 1_048_573


class MergeFilter:
    """The automaton for a BPE vocabulary. ``buildable`` flags the pieces reachable by merging."""

    def __init__(self, pieces: Sequence[Piece]) -> None:
        self._size = len(pieces)
        ids = {
            piece.text: i
            for i, piece in enumerate(pieces)
            if piece.kind == PieceType.NORMAL
        }
        scores = {text: pieces[i].score for text, i in ids.items()}
        if not ids.keys() >= set("".join(ids)):
            raise ValueError(
                "cannot use a BPE model with pieces of characters that it lacks"
            )
        merges = {
            ids[text[:split]] * self._size + ids[text[split:]]: score
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_scores = np.array([*merges.values(), -math.inf])
        histories = [
            (
                [
                    (ids[first], ids[last], score)
                    for first, last, score in _merge_history(piece.text, scores)
                ]
                if piece.kind == PieceType.NORMAL
                else [(i, i, -math.inf)]
            )
            for i, piece in enumerate(pieces)
        ]
        self.buildable = [history[-1][0] == i for i, history in enumerate(histories)]
        self._history_starts = offsets([len(history) for history in histories])
        steps = (step for history in histories for step in history)
        self._first, self._last, self._next_score = map(np.array, zip(*steps))
        self._known = None

    def weights(self, states: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the arc weights from ``states`` to ``piece_ids``: 0 if allowed, else infinity."""
        if self._known is None:
            self._known = np.full(_ARC_CACHE_SIZE, -1)
        arcs = states.astype(np.int64) * self._size + piece_ids
        slots = arcs % _ARC_CACHE_SIZE
        entries = self._known[slots]
        if len(misses := np.flatnonzero(entries >> 1 != arcs)):
            allowed = self._stay_apart(states[misses], piece_ids[misses])
            entries[misses] = self._known[slots[misses]] = arcs[misses] << 1 | allowed
        return np.array([math.inf, 0.0])[entries & 1]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges; return True where no cross-boundary merge takes priority."""
        allowed = np.ones(len(left), bool)
        pending_pairs = np.arange(len(left))
        left = self._history_starts[left]
        right = self._history_starts[right]
        while len(pending_pairs):
            merge_idx = self._merges.get_indexer(
                self._last[left] * self._size + self._first[right]
            )
            boundary_score = self._merge_scores[merge_idx]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            # Break score ties in favour of the leftmost merge.
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            allowed[pending_pairs[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -math.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            left = left[is_active]
            right = right[is_active]
            pending_pairs = pending_pairs[is_active]
        return allowed


def _merge_history(text: str, scores: dict[str, float]) -> list[tuple[str, str, float]]:
    """Return (first symbol, last symbol, next merge score) before each merge and after the last."""
    symbols, history = list(text), []
    while True:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=-math.inf)
        history.append((symbols[0], symbols[-1], best_score))
        if best_score == -math.inf:
            return history
        i = pair_scores.index(best_score)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

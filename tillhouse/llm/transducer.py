"""A SentencePiece model implemented as a cascade of weighted finite-state transducers.

The normaliser rewrites the text. The lexicon, a character trie, emits each piece's id with its
negated score as the weight, and has a fallback arc for out-of-vocabulary characters. BPE models
also apply a merge filter. Composing the cascade with an input gives an acyclic lattice, and the
encoding is its shortest path in the tropical (min, +) semiring. These steps are vectorised over
the distinct words in a batch.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import offsets
from tillhouse.llm.merge_filter import MergeFilter
from tillhouse.llm.piece_model import PieceType, PieceModel, sanitize_utf8

# End-of-word sentinel just outside the Unicode range, and the label count including it.
_WORD_END = 0x110000
_NUM_LABELS = _WORD_END + 1

# Extra cost of the fallback arc over the rarest piece, matching the reference encoder.
_UNKNOWN_PENALTY = 10.0
_USER_DEFINED_WEIGHT = -1e12
_WORDS_PER_BATCH = 2**13


class Lattice(NamedTuple):
    """Arcs between input positions, each of which emits one piece."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class Transducer:
    """A compiled model that provides SentencePiece-compatible encoding and decoding."""

    def __init__(self, model: PieceModel) -> None:
        pieces = model.pieces
        ids_by_kind = {
            kind: [idx for idx, piece in enumerate(pieces) if piece.kind == kind]
            for kind in PieceType
        }
        self._normalise = model.normaliser
        self._filter = MergeFilter(pieces) if model.is_bpe else None
        self._unknown = ids_by_kind[PieceType.UNKNOWN][0]
        byte_ids = {
            int(pieces[idx].text[1:-1], 16): idx for idx in ids_by_kind[PieceType.BYTE]
        }
        self._byte_ids = np.array(
            [idx for _, idx in sorted(byte_ids.items())], np.int32
        )

        self._weights = np.array([-piece.score for piece in pieces])
        max_weight = self._weights[ids_by_kind[PieceType.NORMAL]].max(initial=0)
        self._weights[self._unknown] = max_weight + _UNKNOWN_PENALTY
        self._weights[ids_by_kind[PieceType.USER_DEFINED]] = _USER_DEFINED_WEIGHT

        normal_ids = ids_by_kind[PieceType.NORMAL]
        if self._filter:
            normal_ids = [idx for idx in normal_ids if self._filter.buildable[idx]]
        self._compile_lexicon(
            {
                pieces[idx].text: idx
                for idx in normal_ids + ids_by_kind[PieceType.USER_DEFINED]
            }
        )
        self._spans_words = any(
            " " in pieces[idx].text.lstrip(" ") for idx in normal_ids
        )
        symbols = sorted(
            (pieces[idx].text.encode() for idx in ids_by_kind[PieceType.USER_DEFINED]),
            key=len,
        )
        self._symbols = symbols and re.compile(
            b"|".join(map(re.escape, reversed(symbols)))
        )

        surfaces = {idx: piece.text.encode() for idx, piece in enumerate(pieces)}
        surfaces |= {idx: bytes([value]) for value, idx in byte_ids.items()}
        surfaces |= dict.fromkeys(ids_by_kind[PieceType.CONTROL], b"")
        surfaces[self._unknown] = model.unknown_surface
        self._surfaces = pa.array(surfaces.values(), pa.binary())

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        normalised = [self._normalise(text) for text in texts]
        words, first_word_indices = self._split(normalised)
        encoded = words.dictionary_encode()
        id_batches = [
            self._encode_words(encoded.dictionary[start : start + _WORDS_PER_BATCH])
            for start in range(0, len(encoded.dictionary) or 1, _WORDS_PER_BATCH)
        ]
        ids_by_word = pa.concat_arrays(id_batches).take(encoded.indices)
        bounds = ids_by_word.offsets.to_numpy()[first_word_indices]
        ids = ids_by_word.values.to_numpy()
        if not len(self._byte_ids):
            bounds, ids = self._join_unknowns(bounds, ids)
        return pa.ListArray.from_arrays(bounds, ids)

    def decode(self, id_lists: pa.ListArray) -> list[bytes]:
        """Decode each id list to UTF-8 text. Null or out-of-range ids map to the unknown piece."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown
        )
        bounds = offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds, self._surfaces.take(valid_ids)), b""
        )
        prefix = (
            b" "
            if self._normalise.add_prefix or self._normalise.squeeze_spaces
            else b""
        )
        return [sanitize_utf8(text.removeprefix(prefix)) for text in joined.to_pylist()]

    def _compile_lexicon(self, vocab: dict[str, int]) -> None:
        """Build the trie. State 0 is the root, and ``_arcs[n]`` leads to state ``n + 1``."""
        transitions, outputs = {}, {}
        for text, piece_id in vocab.items():
            state = 0
            for character in text:
                state = transitions.setdefault(
                    state * _NUM_LABELS + ord(character), len(transitions) + 1
                )
            outputs[state] = piece_id
        self._arcs = pd.Index(list(transitions), dtype=np.int64)
        self._outputs = np.full(len(transitions) + 1, -1, np.int32)
        self._outputs[list(outputs)] = list(outputs.values())

    def _split(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split where no piece can cross, returning the words and each text's first word index."""
        data = b"".join(texts)
        text_offsets = offsets([len(text) for text in texts])
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        for text_offset, text in zip(text_offsets, texts if self._symbols else []):
            for start, end in (
                text_offset + match.span() for match in self._symbols.finditer(text)
            ):
                is_word_start[start:end], is_word_start[[start, end]] = False, True
        is_word_start[text_offsets] = True
        starts = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        return words, starts.searchsorted(text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words.cast("string")), ""
        )
        code_points = np.frombuffer(text[0].as_py().encode("utf-32-le"), "<u4")
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy())
        labels = np.insert(code_points, word_ends, _WORD_END).astype(np.int64)
        best_path = self._shortest_path(self._compose(labels), len(labels))
        positions = np.flatnonzero(best_path >= 0)
        positions, ids = self._fall_back_to_bytes(
            positions, best_path[positions], labels
        )
        word_starts = np.append(0, word_ends) + np.arange(len(words) + 1)
        return pa.ListArray.from_arrays(positions.searchsorted(word_starts), ids)

    def _compose(self, labels: np.ndarray) -> Lattice:
        """Build the lattice by traversing the lexicon trie from all input positions at once."""
        starts = np.flatnonzero(labels != _WORD_END)
        states = self._arcs.get_indexer(labels[starts]) + 1
        length = 1
        char_pieces = self._outputs[states]
        arcs = [
            (starts, starts + 1, np.where(char_pieces >= 0, char_pieces, self._unknown))
        ]
        while len(active := np.flatnonzero(states)):
            starts = starts[active]
            states = (
                self._arcs.get_indexer(
                    states[active] * _NUM_LABELS + labels[starts + length]
                )
                + 1
            )
            pieces, length = self._outputs[states], length + 1
            accepting = np.flatnonzero(pieces >= 0)
            arcs.append(
                (starts[accepting], starts[accepting] + length, pieces[accepting])
            )
        return Lattice(*map(np.concatenate, zip(*arcs)))

    def _shortest_path(self, lattice: Lattice, size: int) -> np.ndarray:
        """Return the id of the piece starting at each position on the best path, or -1 if none.

        Every path passes through the cut points (positions that no arc spans), so the segments
        between them are relaxed in parallel. The merge filter allows only one way to reach each
        position, so one state per position is enough.
        """
        positions = np.arange(size + 1)
        max_ends = positions.copy()
        np.maximum.at(max_ends, lattice.starts + 1, lattice.ends)
        is_cut_point = np.maximum.accumulate(max_ends) == positions
        depths = (positions - np.maximum.accumulate(positions * is_cut_point))[
            lattice.starts
        ]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        distance = np.full(size + 1, math.inf)
        backpointers = np.full(size + 1, -1)
        last_piece = np.zeros(size + 1, np.int32)
        for depth, (low, high) in enumerate(pairwise(offsets(np.bincount(depths)))):
            starts, ends, pieces = (column[order[low:high]] for column in lattice)
            costs = self._weights[pieces]
            if depth:
                costs += distance[starts]
                if self._filter:
                    costs += self._filter.weights(last_piece[starts], pieces)
            improved = np.flatnonzero(costs < distance[ends])
            ends = ends[improved]
            distance[ends], backpointers[ends] = costs[improved], starts[improved]
            last_piece[ends] = pieces[improved]
        best_path = np.full(size, -1, np.int32)
        ends = np.flatnonzero(is_cut_point & (backpointers >= 0))
        while len(starts := backpointers[ends]):
            best_path[starts], ends = last_piece[ends], starts[~is_cut_point[starts]]
        return best_path

    def _fall_back_to_bytes(
        self, positions: np.ndarray, ids: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode unknown characters as UTF-8 byte pieces if the model supports byte fallback."""
        is_unknown = ids == self._unknown
        if not (len(self._byte_ids) and is_unknown.any()):
            return positions, ids
        code_points = labels[positions[is_unknown]]
        repeats = np.ones(len(ids), int)
        repeats[is_unknown] += np.digitize(code_points, [0x80, 0x800, 0x10000])
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids, repeats)
        ids[ids == self._unknown] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return np.repeat(positions, repeats), ids

    def _join_unknowns(
        self, bounds: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids within each text into a single unknown piece."""
        is_continuation = np.zeros(len(ids) + 1, bool)
        is_continuation[1:-1] = (ids[1:] == self._unknown) & (ids[:-1] == self._unknown)
        is_continuation[bounds] = False
        return offsets(~is_continuation[:-1])[bounds], ids[~is_continuation[:-1]]

"""Word-level content-defined chunking with a gear rolling hash.

The gear hash (Xia et al., "FastCDC", 2016) shifts its state left and adds a random value for each
symbol, so old symbols are shifted out. Here the symbols are words. A chunk starts wherever the hash
is the minimum of a sliding window. Like the usual mask test, this depends only on local content, so
an insertion does not move cut points elsewhere. Unlike the mask test, it bounds the chunk length,
which guarantees that every occurrence of a sufficiently long passage contains the same complete
chunk.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import offsets
from tillhouse.llm.words import GOLDEN_RATIO_64, TokenizedTexts, splitmix64_mix

GEAR_WORDS = 4


class Chunks(NamedTuple):
    """Word ranges for a batch of texts; those of text ``t`` are at ``first[t]:first[t + 1]``.

    ``starts`` and ``ends`` are word offsets relative to the start of each text.
    """

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each range."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def recurring(self) -> np.ndarray:
        """Return a mask of the ranges whose digest already occurred in the same text."""
        is_duplicate = np.ones(len(self.digests), bool)
        is_duplicate[
            np.unique(self.digests + self.text_numbers(), return_index=True)[1]
        ] = False
        return is_duplicate


def max_cut_spacing(passage_words: int) -> int:
    """Return the maximum distance between cut points, in words.

    Every passage contains a complete chunk that begins within this distance of its start.
    """
    return (passage_words - GEAR_WORDS + 1) // 2


def min_chunk_words(passage_words: int) -> int:
    """Return the minimum chunk length, in words.

    Shorter chunks are extended into the next, as common phrases would cause false duplicates.
    """
    return passage_words // 3


def chunk_texts(words: TokenizedTexts, passage_words: int) -> Chunks:
    """Chunk texts so that all occurrences of a passage of ``passage_words`` words share a chunk.

    Words before a text's first cut point and after its last are not chunked.
    """
    cuts = _find_cut_points(words, max_cut_spacing(passage_words))
    starts = cuts[:-1]
    ends = np.maximum(cuts[1:], cuts[:-1] + min_chunk_words(passage_words))
    text_idx = words.text_numbers[starts]
    is_valid = (ends < words.first[text_idx + 1]) & (
        words.counts[text_idx] >= passage_words
    )
    return _build_chunks(words, starts[is_valid], ends[is_valid])


def build_windows(words: TokenizedTexts, is_start: np.ndarray, length: int) -> Chunks:
    """Build a ``length``-word window at each ``is_start`` position where it fits in the text."""
    starts = np.flatnonzero(is_start)
    starts = starts[starts + length <= words.first[words.text_numbers[starts] + 1]]
    return _build_chunks(words, starts, starts + length)


def windows_of_repetitive_texts(
    words: TokenizedTexts, chunks: Chunks, passage_words: int
) -> Chunks:
    """Return all windows of the texts that repeat a chunk. No other text can repeat a window."""
    in_repetitive_text = np.isin(
        words.text_numbers, chunks.text_numbers()[chunks.recurring()]
    )
    return build_windows(words, in_repetitive_text, passage_words)


def select_candidate_chunks(
    words: TokenizedTexts, chunks: Chunks, passage_words: int
) -> np.ndarray:
    """Return the indices of chunks that are new in their text or may come first in a new window.

    The rest lie inside passages repeated within a text and add nothing to cross-text matching.
    """
    windows = windows_of_repetitive_texts(words, chunks, passage_words)
    is_new = np.zeros(len(words.starts), bool)
    is_new[windows.starts + words.first[windows.text_numbers()]] = ~windows.recurring()
    prefix_counts = offsets(is_new)
    range_ends = chunks.starts + words.first[chunks.text_numbers()] + 1
    range_starts = np.maximum(range_ends - max_cut_spacing(passage_words), 0)
    return np.flatnonzero(
        ~chunks.recurring() | (prefix_counts[range_ends] > prefix_counts[range_starts])
    )


def gear_hashes(symbols: np.ndarray) -> np.ndarray:
    """Compute the rolling hash of every window of ``GEAR_WORDS`` symbols."""
    state = np.zeros(max(0, len(symbols) - GEAR_WORDS + 1), np.uint64)
    for offset in range(GEAR_WORDS):
        state = (state << 64 // GEAR_WORDS) + symbols[offset : offset + len(state)]
    return state


def _find_cut_points(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Find the position of the leftmost minimum hash in each sliding window within a text."""
    hashes = gear_hashes(words.hashes)
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    last_offset = window_size + GEAR_WORDS - 2
    within_text = words.text_numbers[:-last_offset] == words.text_numbers[last_offset:]
    positions = (minima[within_text] & 0xFFFFFFFF).astype(np.int64)
    return positions[np.diff(positions, prepend=-1) > 0]


def _build_chunks(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> Chunks:
    text_idx = words.text_numbers[starts]
    return Chunks(
        np.searchsorted(text_idx, np.arange(len(words.first))),
        (starts - words.first[text_idx]).astype(np.int32),
        (ends - words.first[text_idx]).astype(np.int32),
        _hash_ranges(words.hashes, starts, ends),
    )


def _hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each word range using prefix sums modulo 2**64."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
    inverses = np.cumprod(
        np.full(len(hashes), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return splitmix64_mix(
        (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    ).view(np.int64)

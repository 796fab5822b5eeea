"""Word tokenization. Throughout this package, words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from tillhouse.llm.batches import offsets

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: Column) -> Column:
    """Split ``text`` into an array of words. Null input returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"\S+"), 0)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at ``data[origins[t]]`` and has
    ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        # Padding terminates the last word and keeps 8-byte reads from anywhere inside it in bounds.
        self.data = np.frombuffer(b" ".join([*texts, b" " * 8]), np.uint8)
        self.origins = offsets([len(text) + 1 for text in texts])
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.first)

    def of(self, text_idx: int) -> slice:
        """Return the slice of word indices for the given text."""
        return slice(self.first[text_idx], self.first[text_idx + 1])

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        block_offsets = offsets(block_counts)
        word_idx = np.repeat(np.arange(len(lengths)), block_counts)
        byte_offsets = 8 * (np.arange(len(word_idx)) - block_offsets[word_idx])
        remaining_bytes = (lengths[word_idx] - byte_offsets).astype(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        blocks = uint64_view[self.starts[word_idx] + byte_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.cumsum(
            splitmix64_mix(blocks + GOLDEN_RATIO_64 * remaining_bytes)
        )[block_offsets[1:] - 1]
        return splitmix64_mix(np.diff(prefix_sums, prepend=np.uint64(0)))

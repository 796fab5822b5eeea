"""Circulant MinHash signatures of word shingles (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per signature value. C-MinHash needs only two: the first
permutes the set, and value ``k`` is the minimum under the second, circularly shifted by ``k``
positions. Each element's hash values are therefore a contiguous slice of a single lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.words import GOLDEN_RATIO_64, TokenizedTexts, splitmix64_mix

# Permutation size. Collisions from reducing shingle hashes modulo this size add at most a few
# candidates, because matches are verified against the full hashes.
UNIVERSE_SIZE = 2**22

_ELEMENTS_PER_BATCH = 2**11


@dataclass(frozen=True)
class MinHash:
    """Shingling, similarity threshold and LSH banding for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a false negative probability of 5e-6.
    """

    shingle_words: int = 5
    threshold_pct: int = 75
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields a single shingle, or none if it has no words.
        """
        words = TokenizedTexts([text.lower() for text in texts])
        remaining_words = words.first[words.text_numbers + 1] - np.arange(
            len(words.hashes)
        )
        shingles = words.hashes.copy()
        for step in range(1, self.shingle_words):
            extended = shingles[:-step] * GOLDEN_RATIO_64 + words.hashes[step:]
            np.copyto(shingles[:-step], extended, where=remaining_words[:-step] > step)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            _sorted_unique(shingles[pos : pos + count])
            for pos, count in zip(words.first, counts)
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a shingle set, of length ``bands * band_rows``."""
        permutation, shifted = permutations(self.seed, self.bands * self.band_rows)
        indices = permutation[shingles % UNIVERSE_SIZE]
        signature = np.full(shifted.shape[1], UNIVERSE_SIZE, np.int32)
        for start in range(0, len(indices), _ELEMENTS_PER_BATCH):
            batch_min = shifted[indices[start : start + _ELEMENTS_PER_BATCH]].min(
                axis=0
            )
            signature = np.minimum(signature, batch_min)
        return signature

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band, hashed from the band's index and values."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        keys = splitmix64_mix(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = splitmix64_mix(keys + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)


@lru_cache(maxsize=1)
def permutations(seed: int, shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a circular view mapping ``[i, k]`` to ``second[i + k]``."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(np.arange(UNIVERSE_SIZE, dtype=np.int32)) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate([second, second[: shifts - 1]]), shifts
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

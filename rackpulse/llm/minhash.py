"""Circulant MinHash signatures of word shingles (Li and Li, "C-MinHash", 2022).

Standard MinHash needs one permutation per signature coordinate. C-MinHash needs only two: the first
permutes the input set, and the second is circularly shifted by one position per coordinate to
produce all the minima. A shingle's values for all coordinates are therefore contiguous in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from rackpulse.llm.hashing import mix64

NUM_PERMUTATIONS = 256

_UNIVERSE_SIZE = 1 << 20
_SHINGLES_PER_STEP = 256
_WORDS_PER_BIT_PLANE = NUM_PERMUTATIONS // 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Only A-Z is lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text with no words yields none. ``miss_rate``
    bounds the false negative rate for a pair exactly at the threshold; the rate drops steeply for
    more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 4e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 10 to 100 percent"
            )

    def is_link(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * union_size

    def shingle_hashes(self, content: bytes) -> np.ndarray:
        """Return the distinct shingles of UTF-8 text as sorted 64-bit hashes."""
        words = content.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles, *shifted_hashes = self._shifted(hashes)
        for word_hashes in shifted_hashes:
            shingles = mix64(shingles) + word_hashes
        shingles = np.sort(shingles)
        return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    def shingles(self, content: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles as tuples of words."""
        return set(zip(*self._shifted(content.lower().split())))

    def _shifted(self, words: list | np.ndarray) -> list:
        width = max(1, min(self.shingle_words, len(words)))
        return [
            words[offset : len(words) - width + offset + 1] for offset in range(width)
        ]


class CirculantMinHash:
    """Computes MinHash signatures and two candidate filters: LSH buckets and 2-bit sketches."""

    def __init__(self, similarity: SimilarityConfig, seed: int = 0):
        self.similarity = similarity
        self.seed = seed
        threshold = similarity.percent / 100
        self.band_rows = _max_rows_per_band(threshold, 0.9 * similarity.miss_rate)
        self.bands = NUM_PERMUTATIONS // self.band_rows
        self.max_mismatches = _max_sketch_mismatches(
            threshold, 0.1 * similarity.miss_rate
        )

    def signature(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Return the minimum ``second[(first[shingle] + k) mod universe]`` per coordinate ``k``."""
        first, second_shifts, _ = self._tables
        positions = first[shingle_hashes % _UNIVERSE_SIZE]
        minima = np.full(NUM_PERMUTATIONS, _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_STEP):
            values = second_shifts[positions[start : start + _SHINGLES_PER_STEP]]
            np.minimum(minima, values.min(axis=0), out=minima)
        return minima

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket."""
        terms = (signatures[:, : self.bands * self.band_rows] + 1) * self._tables[2]
        return terms.reshape(len(signatures), self.bands, self.band_rows).sum(axis=2)

    def sketches(self, signatures: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each set's size, followed by the two low bits of its coordinates as bit planes."""
        planes = (
            np.packbits(signatures & bit, axis=1).view(np.int64) for bit in (1, 2)
        )
        return np.column_stack([sizes, *planes])

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the sketch pairs whose sets could match. Leading axes broadcast."""
        sizes = left[..., 0], right[..., 0]
        mismatches = np.int16(0)
        for low in range(1, 1 + _WORDS_PER_BIT_PLANE):
            high = low + _WORDS_PER_BIT_PLANE
            diff_bits = (left[..., low] ^ right[..., low]) | (
                left[..., high] ^ right[..., high]
            )
            mismatches = mismatches + np.bitwise_count(diff_bits.view(np.uint64))
        close_in_size = self.similarity.is_link(np.minimum(*sizes), np.maximum(*sizes))
        return close_in_size & (mismatches <= self.max_mismatches)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        first, second = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
        )
        wrapped = np.concatenate([second, second[: NUM_PERMUTATIONS - 1]])
        multipliers = rng.integers(1 << 62, size=self.bands * self.band_rows) * 2 + 1
        return first, sliding_window_view(wrapped, NUM_PERMUTATIONS), multipliers


def _max_rows_per_band(threshold: float, miss_rate: float) -> int:
    def miss_prob(rows: int) -> float:
        return (1 - threshold**rows) ** (NUM_PERMUTATIONS // rows)

    return max(
        (
            rows
            for rows in range(1, NUM_PERMUTATIONS + 1)
            if miss_prob(rows) <= miss_rate
        ),
        default=1,
    )


def _max_sketch_mismatches(threshold: float, miss_rate: float) -> int:
    # Two different minima still collide in their two low bits with probability 1/4.
    p_mismatch = (1 - threshold) * 3 / 4
    binomial_pmf = (
        math.comb(NUM_PERMUTATIONS, k)
        * p_mismatch**k
        * (1 - p_mismatch) ** (NUM_PERMUTATIONS - k)
        for k in range(NUM_PERMUTATIONS + 1)
    )
    return sum(cdf < 1 - miss_rate for cdf in accumulate(binomial_pmf))

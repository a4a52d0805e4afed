"""Compute and compare shingle sets and MinHash signatures for batches of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from fleetlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
    row_sums,
)
from fleetlens.llm.words import split_words

Sizes = TypeVar("Sizes", np.ndarray, Column)

# Reject signature pairs whose mismatch count is more than this many standard deviations above
# the count expected at the similarity threshold.
_MAX_STD_DEVIATIONS = 4.5


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, as a flat array with offsets."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Banding misses a pair of similarity ``s`` with probability ``(1 - s**band_rows) ** bands``: by
    default five in a million at 0.8, and less than one in a trillion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.bands <= 256 and 1 <= self.band_rows <= 7):
            raise ValueError("A signature has 1 to 256 bands of 1 to 7 rows.")
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        words = split_words(texts)
        lengths = np.diff(words.bounds)
        width = self.shingle_words
        # Pad short texts to the shingle width so that all their words form a single shingle.
        starts = lengths_to_offsets(np.maximum(lengths, width))
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + padded[offset : offset + len(rolling_hashes)]
            )
        counts = np.maximum(lengths - width + 1, lengths > 0)
        shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
        bounds = lengths_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_run_start = run_start_mask(shingles)
        is_run_start[bounds[:-1][counts > 0]] = True
        return ShingleSets(
            shingles[is_run_start], lengths_to_offsets(is_run_start)[bounds]
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return an int64 per text and band, packing one byte per min-hash plus the band index."""
        n_hashes = self.bands * self.band_rows
        non_empty = np.diff(sets.bounds) > 0
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (2, n_hashes), "u4"
        )
        shingles = sets.values.astype(np.uint32)
        starts = sets.bounds[:-1][non_empty]
        hashed = np.empty_like(shingles)
        min_hashes = np.empty((n_hashes, len(starts)), np.uint32)
        for multiplier, increment, row in zip(multipliers | 1, increments, min_hashes):
            np.multiply(shingles, multiplier, out=hashed)
            hashed += increment
            np.minimum.reduceat(hashed, starts, out=row)
        hash_bytes = mix64(min_hashes.T.astype(np.uint64)).astype(np.uint8)
        packed = np.zeros((len(non_empty), self.bands, 8), np.uint8)
        packed[non_empty, :, : self.band_rows] = hash_bytes.reshape(
            -1, self.bands, self.band_rows
        )
        packed[:, :, 7] = np.arange(self.bands)
        return packed.view(np.int64)[:, :, 0]

    def verified(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each signature pair shares enough min-hashes for an exact comparison."""
        n_hashes = self.bands * self.band_rows
        mismatches = np.count_nonzero(
            left.view(np.uint8) != right.view(np.uint8), axis=-1
        )
        expected = n_hashes * (1 - self.threshold)
        return mismatches <= expected + _MAX_STD_DEVIATIONS * math.sqrt(
            expected * self.threshold
        )

    def confirmed(
        self, query: np.ndarray, sets: ShingleSets, indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each set at ``indices`` meets the exact Jaccard threshold with ``query``."""
        sizes = sets.bounds[indices + 1] - sets.bounds[indices]
        candidate_shingles = sets.values[concat_ranges(sets.bounds[indices], sizes)]
        matches = np.searchsorted(query, candidate_shingles, "right") - np.searchsorted(
            query, candidate_shingles
        )
        intersection = row_sums(matches, lengths_to_offsets(sizes))
        return self.suffices(intersection, len(query) + sizes - intersection)

    def suffices(self, intersection: Sizes, union: Sizes) -> Sizes:
        """Return whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return (intersection > 0) & (denominator * intersection >= numerator * union)

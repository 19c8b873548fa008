"""Vectorized word shingling and MinHash signatures for batches of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from threadmill.llm.words import (
    sizes_to_offsets,
    segment_sums,
    concat_ranges,
    mix64,
    window_hashes,
)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored contiguously, each as sorted, deduplicated 64-bit hashes."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
    ) -> "ShingleSets":
        """Build one set per segment of words. A segment shorter than a shingle forms just one."""
        n_words = np.diff(offsets)
        n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_size + 1, 1))
        hashes, _ = window_hashes(word_hashes, offsets, shingle_size)
        values = hashes[concat_ranges(offsets[:-1], n_shingles)]
        offsets = sizes_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        return cls(
            values[is_first[:-1]],
            sizes_to_offsets(segment_sums(is_first[:-1], offsets)),
        )

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> dict[str, np.ndarray]:
        """Return a 128-bit fingerprint per set, as `high` and `low`, identical for equal sets."""
        return {
            "high": segment_sums(self.values.view(np.int64), self.bounds),
            "low": segment_sums(mix64(self.values).view(np.int64), self.bounds),
        }

    def min_hashes(self, n_hashes: int) -> np.ndarray:
        """Return each set's MinHash signature as a row of 32-bit values.

        The probability that two signatures match at a position is the sets' Jaccard similarity.
        """
        non_empty = np.flatnonzero(self.sizes())
        starts = self.bounds[non_empty]
        values = self.values.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.zeros((len(self.bounds) - 1, n_hashes), np.uint32)
        for i, multiplier in enumerate(multipliers):
            signatures[non_empty, i] = np.minimum.reduceat(values * multiplier, starts)
        return signatures

    def to_arrow(self) -> pa.ListArray:
        """Convert the sets to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds, self.values.view(np.int64))

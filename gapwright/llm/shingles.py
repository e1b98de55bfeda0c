"""Hashed word shingle sets and the Jaccard similarity settings used to compare them."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapwright.llm.arrays import (
    lengths_to_offsets,
    split_by_weight,
    hash_words,
    is_run_start,
    concat_ranges,
    mix64,
)

# Hash words in slices of this many bytes so that each slice fits in the CPU cache.
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and the minimum Jaccard similarity, in ``percent``, for a match."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return 1 - self.percent / 100

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix filter lengths: any subset of that size overlaps every matching set."""
        return sizes.astype(np.int64) * (100 - self.percent) // 100 + 1


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit hashes, each sorted ascending, stored in a flat array with offsets."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "ShingleSets":
        """Shingle each text. Texts under ``width`` words yield one shingle, or none if blank."""
        factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
        shingle_sets = []
        for slice_start, slice_stop in split_by_weight(
            pc.binary_length(texts).to_numpy(), _SLICE_BYTES
        ):
            word_hashes, offsets = hash_words(texts[slice_start:slice_stop])
            n_windows = max(len(word_hashes) - width + 1, 0)
            window_hashes = sum(
                factor * word_hashes[i : i + n_windows]
                for i, factor in enumerate(factors)
            )
            for start, stop in pairwise(offsets.tolist()):
                if stop - start >= width:
                    shingles = np.sort(window_hashes[start : stop - width + 1])
                else:
                    shingles = np.cumsum(
                        word_hashes[start:stop] * factors[: stop - start]
                    )[-1:]
                shingle_sets.append(shingles[is_run_start(shingles)])
        return cls(
            np.concatenate([np.empty(0, np.uint64), *shingle_sets]),
            lengths_to_offsets(list(map(len, shingle_sets))),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The set index of each element in ``values``."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return ShingleSets(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return pairwise intersection sizes with ``other``, a small batch of non-empty sets."""
        vocabulary, vocab_indices = np.unique(other.values, return_inverse=True)
        membership = np.zeros((len(vocabulary) + 1, len(other.sizes)), np.uint8)
        membership[vocab_indices, other.owners] = 1
        positions = np.searchsorted(vocabulary, self.values)
        positions[vocabulary.take(positions, mode="clip") != self.values] = len(
            vocabulary
        )
        intersection_sizes = np.empty((len(self.sizes), len(other.sizes)), np.int64)
        for counts, (start, stop) in zip(
            intersection_sizes, pairwise(self.bounds.tolist())
        ):
            counts[:] = membership.take(positions[start:stop], axis=0).sum(
                axis=0, dtype=np.uint32
            )
        return intersection_sizes

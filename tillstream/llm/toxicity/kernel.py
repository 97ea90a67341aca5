"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a small set of landmarks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    splitmix64,
    spans,
    text_runs,
)

_FEATURE_BITS = 21
_GAP_BITS = 3
_BLOCK_BYTES = 1 << 13


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of `order` characters, including start and end markers.

    Each occurrence is weighted by `decay` per skipped character, with at most `max_gap` skips. The cosine
    similarity of the weight vectors is raised to `degree` to suppress weak matches.
    """

    order: int = 3
    max_gap: int = 3
    decay: float = 0.8
    degree: int = 4

    def __post_init__(self) -> None:
        if self.order < 2 or not 0 <= self.max_gap < 1 << _GAP_BITS:
            raise ValueError(
                f"order must be at least 2, and max_gap below {1 << _GAP_BITS}"
            )

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized sparse vectors in COO format: (word index, subsequence hash, weight)."""
        code_points, offsets = to_code_points(words)
        padded_offsets = offsets + 2 * np.arange(len(offsets))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[spans(padded_offsets[:-1] + 1, np.diff(offsets))] = code_points
        word_idx = parent_indices(padded_offsets)
        hashes = [
            (
                splitmix64(padded + np.uint64(pos << 32))
                >> np.uint64(64 - _FEATURE_BITS)
            ).view(np.int64)
            << _GAP_BITS
            for pos in range(self.order)
        ]

        keys = []
        for steps in combinations(range(1, self.order + self.max_gap), self.order - 1):
            count = max(0, len(word_idx) - steps[-1])
            key = (
                word_idx[:count] << (_FEATURE_BITS + _GAP_BITS)
                | hashes[0][:count]
                | (steps[-1] + 1 - self.order)
            )
            for pos, step in enumerate(steps, 1):
                key ^= hashes[pos][step : step + count]
            keys.append(key[word_idx[:count] == word_idx[steps[-1] :]])
        keys = np.sort(np.concatenate(keys))

        run_starts = run_offsets(keys >> _GAP_BITS)[:-1]
        weights = np.add.reduceat(
            (self.decay ** np.arange(1 << _GAP_BITS))[keys & (1 << _GAP_BITS) - 1],
            run_starts,
        )
        keys = keys[run_starts] >> _GAP_BITS
        word_idx = keys >> _FEATURE_BITS
        return (
            word_idx,
            keys & (1 << _FEATURE_BITS) - 1,
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )


class LandmarkIndex:
    """An inverted index from subsequences to the landmark words that contain them."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array) -> None:
        self._kernel, self._count = kernel, len(words)
        landmark_idx, feature_idx, weights = kernel.features(words)
        order = np.argsort(feature_idx, kind="stable")
        self._landmark = landmark_idx[order]
        self._weight = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(feature_idx, minlength=1 << _FEATURE_BITS)
        ).astype(np.int32)

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Compute the dense kernel matrix between a small batch of words and all landmarks."""
        word_idx, feature_idx, weights = self._kernel.features(words)
        posting_starts = self._offsets[feature_idx]
        posting_counts = self._offsets[feature_idx + 1] - posting_starts
        posting_idx = spans(posting_starts, posting_counts)
        flat_idx = (
            np.repeat(word_idx * self._count, posting_counts)
            + self._landmark[posting_idx]
        )
        products = np.repeat(weights, posting_counts) * self._weight[posting_idx]
        cosines = np.bincount(flat_idx, products, len(words) * self._count).astype(
            np.float32
        )
        powers = cosines.copy()
        for _ in range(self._kernel.degree - 1):
            powers *= cosines
        return powers.reshape(len(words), self._count)

    def in_blocks(self, words: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Compute `similarities` for any number of words in blocks, yielding each block's slice and matrix."""
        return (
            (block, self.similarities(words[block]))
            for block in text_runs(words, _BLOCK_BYTES, row_bytes=8)
        )

    def weighted_sums(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's landmark similarities with `coefficients`."""
        sums = np.zeros(len(words))
        for block, similarities in self.in_blocks(words):
            # Unlike matmul, einsum sums each row in the same order regardless of its position in the block.
            sums[block] = np.einsum(
                "wl,l->w", similarities, coefficients.astype(np.float32)
            )
        return sums

"""Represent texts as bags (multisets) of hashed word shingles."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstream.llm.arrays import lengths_to_offsets, splitmix64, spans

_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class ShingleBags:
    """A batch of non-empty shingle bags, stored as flat arrays.

    The distinct shingles of bag `i` are `elements[offsets[i]:offsets[i + 1]]`, with multiplicities in `counts`.
    """

    elements: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The total shingle count of each bag, including repeats."""
        return np.diff(lengths_to_offsets(self.counts)[self.offsets])

    def as_sets(self) -> list[np.ndarray]:
        """Expand each bag to a sorted set with one token per occurrence, so set overlap equals multiset overlap."""
        occurrence_idx = spans(np.zeros_like(self.counts), self.counts).astype(
            np.uint64
        )
        tokens = np.repeat(self.elements, self.counts) + occurrence_idx
        return np.split(tokens, np.cumsum(self.sizes)[:-1])


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> ShingleBags:
    """Build a bag of hashed shingles per text, each made of `shingle_words` consecutive words.

    Texts are split on whitespace and lowercased. A text with fewer words produces a single shingle.
    """
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    vocab = (
        pc.utf8_lower(words.dictionary)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    word_ids = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    word_counts = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])

    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[spans(padded_offsets[:-1], word_counts)] = vocab_hashes[
        word_ids[is_word]
    ]
    window_hashes = np.zeros(len(padded_hashes) - shingle_words + 1, np.uint64)
    for word_offset in range(shingle_words):
        window_hashes *= _SHINGLE_BASE
        window_hashes += padded_hashes[word_offset : word_offset + len(window_hashes)]

    shingle_counts = np.diff(padded_offsets) - shingle_words + 1
    # Keep the top bit clear so that adding an occurrence index cannot overflow.
    shingles = splitmix64(
        window_hashes[spans(padded_offsets[:-1], shingle_counts)]
    ) >> np.uint64(1)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, dtype=bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return ShingleBags(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def decode_token_sets(encoded_sets: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Decode a binary column of token sets produced by `ShingleBags.as_sets`."""
    return [np.frombuffer(tokens.as_buffer(), np.int64) for tokens in encoded_sets]


def min_overlap_ratio(threshold: float) -> float:
    """Return the minimum ratio of overlap to combined size for two bags to reach `threshold`.

    The bound is lowered slightly to allow for floating-point error.
    """
    return threshold / (1 + threshold) * (1 - 1e-9)


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute weighted Jaccard similarity, sum(min counts) / sum(max counts), of two `ShingleBags.as_sets` sets."""
    overlap = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return overlap / (len(left) + len(right) - overlap)

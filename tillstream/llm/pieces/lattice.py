"""Segment a batch of words into pieces: build the lattice, sort its edges by position, relax them, and backtrack.

For a unigram model, relaxation keeps the edge with the highest total score (Viterbi). A BPE model's scores are
merge ranks, so maximising their sum does not give its encoding. However, a sequence of pieces is the BPE encoding of
its text if and only if every adjacent pair is the BPE encoding of that pair's text (Berglund and van der Merwe,
2023). Among the edges ending at a position, relaxation therefore keeps the only one that is compatible with the
edge selected at its start.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import (
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
)
from tillstream.llm.pieces.suffixes import SuffixArray
from tillstream.llm.pieces.vocabulary import Vocabulary

# Parallel arrays of start positions, end positions and piece ids.
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]

_PAIR_CACHE_SIZE = 1_000_003


class Segmenter:
    """Segments normalised words, or whole normalised texts, into piece ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._known_pairs = np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def __call__(self, words: pa.Array) -> pa.ListArray:
        vocabulary = self._vocabulary
        code_points, offsets = to_code_points(words)
        # Separate words with the sentinel 0. No piece contains it, so matches cannot span two words.
        letters = np.insert(vocabulary.letters(code_points), offsets[1:], 0)
        code_points = np.insert(code_points, offsets[1:], 0)

        edges = self._match(letters)
        is_split_point = _find_split_points(edges, len(letters))
        layers = _iter_edge_layers(edges, is_split_point)
        last_pieces = np.full(len(is_split_point), vocabulary.unknown_id, np.int64)
        if vocabulary.merges:
            self._relax_by_merges(layers, last_pieces)
        else:
            self._relax_by_score(layers, last_pieces, is_split_point)
        ends = self._walk_back(
            last_pieces,
            np.flatnonzero(is_split_point[1:] & (letters > 0)) + 1,
            is_split_point,
        )

        ids, id_offsets = self._with_byte_fallback(
            last_pieces[ends], code_points[ends - 1]
        )
        return to_list_array(
            ids, id_offsets[np.searchsorted(ends, offsets + np.arange(len(offsets)))]
        )

    def _match(self, letters: np.ndarray) -> Edges:
        vocabulary = self._vocabulary
        # Compact the alphabet to the letters present, so that more symbols fit in each packed comparison.
        is_used = np.bincount(letters, minlength=vocabulary.letter_count + 1) > 0
        symbols = np.cumsum(is_used) - 1
        candidates = np.flatnonzero(
            is_used[vocabulary.spellings].all(axis=1) & (vocabulary.lengths > 0)
        )
        index = SuffixArray(symbols[letters], depth=vocabulary.spellings.shape[1])
        counts, starts = index.occurrences(
            symbols[vocabulary.spellings[candidates]], vocabulary.lengths[candidates]
        )
        pieces = np.repeat(candidates.astype(np.int32), counts)
        return starts, starts + vocabulary.lengths[pieces], pieces

    def _relax_by_merges(
        self, layers: Iterator[Edges], last_pieces: np.ndarray
    ) -> None:
        vocab_size = len(self._vocabulary.scores)
        for starts, ends, pieces in layers:
            pair_keys = last_pieces[starts] * vocab_size + pieces
            # A cache entry is the pair key shifted left by one, with the low bit set if BPE leaves the pair unmerged.
            entries = self._known_pairs[pair_keys % _PAIR_CACHE_SIZE]
            is_cache_miss = entries >> 1 != pair_keys
            if is_cache_miss.any():
                missing_keys, inverse = np.unique(
                    pair_keys[is_cache_miss], return_inverse=True
                )
                new_entries = 2 * missing_keys + self._vocabulary.merges.stay_apart(
                    *np.divmod(missing_keys, vocab_size)
                )
                (
                    self._known_pairs[missing_keys % _PAIR_CACHE_SIZE],
                    entries[is_cache_miss],
                ) = (new_entries, new_entries[inverse])
            is_compatible = entries & 1 > 0
            last_pieces[ends[is_compatible]] = pieces[is_compatible]

    def _relax_by_score(
        self,
        layers: Iterator[Edges],
        last_pieces: np.ndarray,
        is_split_point: np.ndarray,
    ) -> None:
        best_scores = np.full(len(last_pieces), -np.inf)
        for starts, ends, pieces in layers:
            path_scores = (
                np.where(is_split_point[starts], 0.0, best_scores[starts])
                + self._vocabulary.scores[pieces]
            )
            np.maximum.at(best_scores, ends, path_scores)
            is_best = path_scores == best_scores[ends]
            last_pieces[ends[is_best]] = pieces[is_best]

    def _walk_back(
        self, last_pieces: np.ndarray, positions: np.ndarray, is_split_point: np.ndarray
    ) -> np.ndarray:
        """Backtrack from `positions` and return the end position of each piece on those paths, in text order."""
        is_end = np.zeros(len(last_pieces), dtype=bool)
        while len(positions):
            is_end[positions] = True
            positions = positions - self._vocabulary.lengths[last_pieces[positions]]
            positions = positions[~is_split_point[positions]]
        return np.flatnonzero(is_end)

    def _with_byte_fallback(
        self, pieces: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand unknown characters into UTF-8 byte tokens, returning the ids and each input piece's offset in them."""
        is_unknown = pieces == self._vocabulary.unknown_id
        unknown_code_points = code_points[is_unknown]
        counts = np.ones(len(pieces), np.int64)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, side="right"
        )
        ids = np.repeat(pieces.astype(np.int32), counts)
        utf8 = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_unknown, counts)] = self._vocabulary.byte_ids[utf8]
        return ids, lengths_to_offsets(counts)


def _find_split_points(edges: Edges, size: int) -> np.ndarray:
    """Return a mask of the positions that no edge spans. The chunks between them can be segmented in parallel."""
    starts, ends, _ = edges
    max_ends = np.zeros(size + 1, ends.dtype)
    np.maximum.at(max_ends, starts + 1, ends)
    return np.maximum.accumulate(max_ends) <= np.arange(size + 1)


def _iter_edge_layers(edges: Edges, is_split_point: np.ndarray) -> Iterator[Edges]:
    """Yield edges grouped by their end offset within their chunk, in ascending order."""
    chunk_starts = np.maximum.accumulate(
        np.where(is_split_point, np.arange(len(is_split_point), dtype=np.int32), 0)
    )
    depths = edges[1] - chunk_starts[edges[0]]
    depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
    order = np.argsort(depths, kind="stable")
    starts, ends, pieces = (column[order] for column in edges)
    for layer_start, layer_end in pairwise(run_offsets(depths[order]).tolist()):
        yield starts[layer_start:layer_end], ends[layer_start:layer_end], pieces[
            layer_start:layer_end
        ]

"""A suffix array that finds all occurrences of many short patterns at once."""

import numpy as np

from tillstream.llm.arrays import spans


class SuffixArray:
    """Suffix array over small non-negative symbols, sorted by at least the first `depth` symbols of each suffix.

    As many symbols as fit are bit-packed into one integer so they can be compared in a single operation. Prefix
    doubling (Manber and Myers, 1990) starts from that width.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        size = len(symbols)
        self._bits = max(1, int(symbols.max(initial=0)).bit_length())
        self._width = min(depth, 62 // self._bits)
        padded = np.concatenate([symbols, np.zeros(depth + self._width, symbols.dtype)])
        self._packed = self._pack(
            np.lib.stride_tricks.sliding_window_view(padded, self._width)
        )

        keys = self._packed[:size]
        prefix_length = self._width
        self._suffixes = np.argsort(keys)
        while prefix_length < depth:
            ranks = np.zeros(size + prefix_length, np.int64)
            ranks[self._suffixes] = np.cumsum(
                np.diff(keys[self._suffixes], prepend=-1) > 0
            )
            keys = ranks[:size] * (size + 1) + ranks[prefix_length:]
            prefix_length = 2 * prefix_length
            self._suffixes = np.argsort(keys)
        self._suffixes = self._suffixes.astype(np.int32)

    def occurrences(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match count for each zero-padded row of `patterns`, and the start positions grouped by pattern."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self._suffixes))
        for offset in range(0, patterns.shape[1], self._width):
            active = np.flatnonzero((lengths > offset) & (low < high))
            chunk = patterns[active, offset : offset + self._width]
            lower_keys = self._pack(chunk) << (
                self._bits * (self._width - chunk.shape[1])
            )
            pad_lengths = np.maximum(0, offset + self._width - lengths[active]).astype(
                np.int64
            )
            upper_keys = lower_keys + (1 << (self._bits * pad_lengths))
            low[active] = self._bisect(lower_keys, low[active], high[active], offset)
            high[active] = self._bisect(upper_keys, low[active], high[active], offset)
        return high - low, self._suffixes[spans(low, high - low)]

    def _pack(self, rows: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(rows), np.int64)
        for column in rows.T:
            packed <<= self._bits
            packed |= column
        return packed

    def _bisect(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray, offset: int
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose packed value at `offset` is at least that range's key."""
        while (is_active := low < high).any():
            middle = (low + high) >> 1
            is_below = (
                self._packed[self._suffixes.take(middle, mode="clip") + offset] < keys
            )
            low = np.where(is_active & is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low

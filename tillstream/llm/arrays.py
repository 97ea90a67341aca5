"""Helpers for tasks that treat a batch of texts as flat NumPy arrays with offsets."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. Intermediate arrays use about 20x as much memory.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices. Each totals less than `limit`, excluding its last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def text_runs(
    texts: pa.Array, limit: int = SLICE_BYTES, row_bytes: int = 64
) -> Iterator[slice]:
    """Group whole, non-null texts into slices of about `limit` bytes, counting `row_bytes` of overhead per row."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + row_bytes, limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], **size_options: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by applying `text_runs` to their `text` column."""
    for batch in batches:
        for row_slice in text_runs(batch["text"], **size_options):
            yield batch[row_slice]


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task to release unused memory to the OS: Arrow's after each batch, and NumPy's after the last.

    Spark reuses Python workers, whose allocators would otherwise retain a job's peak memory in all later jobs.
    """

    @wraps(task)
    def wrapper(*args, **kwargs) -> Iterator:
        for result in task(*args, **kwargs):
            yield result
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()
        # Trim the C heap, where NumPy allocates its arrays.
        pa.system_memory_pool().release_unused()

    return wrapper


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build an Arrow string array from bytes and offsets. Inverse of `bytes_and_offsets`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of numeric lists without nulls. Inverse of `to_list_array`."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of non-null texts, and each text's offset into them."""
    data, _ = bytes_and_offsets(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts at the given byte positions. Return the non-empty substrings and each text's offset into them."""
    is_start = np.zeros(len(data) + 1, dtype=bool)
    is_start[split_points] = is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return strings_from_buffers(data, starts), np.searchsorted(starts, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a well-mixed bijection on unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class WordCache:
    """Memoises a function from words to values (both Arrow arrays) per distinct word.

    Caches the first `capacity` bytes of words and values, which typically cover the frequent words. Later
    words are recomputed in each batch that contains them. The capacity never affects results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 32 << 20
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)

    def __call__(self, words: pa.LargeStringArray) -> pa.Array:
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        slots = np.full(len(encoded.dictionary), -1)
        slots[dict_indices[hits]] = hits

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        computed = (
            self._compute(new_words[rows])
            for rows in text_runs(new_words, 1 << 18, row_bytes=1)
        )
        values = pa.concat_arrays([self._values, *computed])
        if self._words.nbytes + new_words.nbytes + values.nbytes <= self._capacity:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(slots[encoded.indices.to_numpy()])

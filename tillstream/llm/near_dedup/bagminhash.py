"""BagMinHash (Ertl, KDD 2018), vectorised over a batch of bags.

Each unit of an element's weight has a Poisson process, seeded only by the element, whose points are assigned to
random signature slots. A bag's signature holds the earliest point per slot across all its units, so the
probability that two bags collide in a slot is exactly their weighted Jaccard similarity.

To avoid enumerating the units, each weight range 1, 2, 3-4, 5-8, ... is represented by one process, which is
bisected only while its next point is within a time cutoff. The paper derives this cutoff from a running
maximum. This implementation estimates it from the bag size and retries with twice the cutoff for bags that
still have an empty slot, which produces the same signature.
"""

import math

import numpy as np

from tillstream.llm.arrays import parent_indices, splitmix64, spans
from tillstream.llm.near_dedup.bags import ShingleBags

# With this margin, about one bag in twelve needs a second pass.
_HORIZON_MARGIN = 2.5


def bag_min_hash(
    bags: ShingleBags, slots: int, margin: float = _HORIZON_MARGIN
) -> np.ndarray:
    """Compute a signature of `slots` unsigned integers per bag, independent of the other bags in the batch."""
    element_to_bag = parent_indices(bags.offsets)
    cutoffs = slots * (math.log(slots) + margin) / bags.sizes
    min_times = np.full((len(cutoffs), slots), np.inf)
    pending = np.arange(len(element_to_bag))
    while len(pending):
        bag_idx = element_to_bag[pending]
        element_idx, states, times = _unit_processes(
            bags.elements[pending], bags.counts[pending], cutoffs[bag_idx]
        )
        bag_idx = bag_idx[element_idx]
        while len(bag_idx):
            slot_idx = (states & np.uint64(0xFFFFFF)).astype(np.int64) * slots >> 24
            np.minimum.at(min_times.reshape(-1), bag_idx * slots + slot_idx, times)
            states = splitmix64(states)
            times = times + _sample_exponential(states)
            bag_idx, states, times = _filter_arrays(
                times <= cutoffs[bag_idx], bag_idx, states, times
            )
        cutoffs *= 2
        pending = np.flatnonzero(np.isinf(min_times).any(axis=1)[element_to_bag])
    # Drop the low bits to mask platform-specific rounding differences in the logarithm.
    return min_times.view(np.uint64) >> np.uint64(16)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed LSH bucket key per bag and band, salted by band index so keys differ across bands."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for band_row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = splitmix64(splitmix64(keys) ^ band_row)
    return keys.view(np.int64)


def _unit_processes(
    seeds: np.ndarray, weights: np.ndarray, cutoffs: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, RNG state and time of each weight unit whose first point is within the cutoff."""
    multi_unit_idx = np.flatnonzero(weights > 1)
    upper_range_counts = np.frexp(weights[multi_unit_idx] - 1)[1]
    upper_range_starts = 1 << spans(np.zeros_like(multi_unit_idx), upper_range_counts)
    element_idx = np.concatenate(
        [np.arange(len(seeds)), np.repeat(multi_unit_idx, upper_range_counts)]
    )
    low = np.concatenate([np.zeros(len(seeds), np.int64), upper_range_starts])
    width = np.maximum(low, 1)
    states = _derive_seeds(seeds[element_idx], low, width)
    times = _sample_exponential(states) / width

    units = []
    while len(element_idx):
        active = (times <= cutoffs[element_idx]) & (low < weights[element_idx])
        units.append(_filter_arrays(active & (width == 1), element_idx, states, times))
        element_idx, low, width, states, times = _filter_arrays(
            active & (width > 1), element_idx, low, width, states, times
        )

        # Assign the point to a random half. The process is memoryless, so the other half restarts at that time.
        in_upper_half = (
            splitmix64(~_derive_seeds(seeds[element_idx], low, width)) >> np.uint64(63)
        ).astype(np.int64)
        width = width // 2
        sibling_low = low + (1 - in_upper_half) * width
        sibling_states = _derive_seeds(seeds[element_idx], sibling_low, width)
        low = np.concatenate([low + in_upper_half * width, sibling_low])
        times = np.concatenate(
            [times, times + _sample_exponential(sibling_states) / width]
        )
        element_idx = np.tile(element_idx, 2)
        width = np.tile(width, 2)
        states = np.concatenate([states, sibling_states])
    return [np.concatenate(column) for column in zip(*units)]


def _derive_seeds(seeds: np.ndarray, low: np.ndarray, width: np.ndarray) -> np.ndarray:
    # Twice the midpoint (2 * low + width) uniquely identifies a range in the bisection tree.
    return splitmix64(
        seeds + (2 * low + width).view(np.uint64) * np.uint64(0xD1342543DE82EF95)
    )


def _sample_exponential(states: np.ndarray) -> np.ndarray:
    return -np.log(((states >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    indices = np.flatnonzero(mask)
    return tuple(array[indices] for array in arrays)

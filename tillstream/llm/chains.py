"""Batched Viterbi decoding for hidden Markov models and conditional random fields."""

from collections.abc import Iterator

import numpy as np


def iter_timestep_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each timestep, yield its flat indices across all sequences that have not yet ended."""
    positions, ends = offsets[:-1], offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        yield positions
        positions = positions + 1


def viterbi(
    emissions: np.ndarray,
    transitions: np.ndarray,
    transition_ids: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return the highest-scoring label paths for concatenated sequences delimited by `offsets`.

    Item `i` scores `emissions[i, label]`, plus `transitions[transition_ids[i], previous label, label]`
    unless it starts a sequence. Ties go to the smaller label.
    """
    best_scores = emissions.astype(np.float64)
    backpointers = np.zeros(emissions.shape, np.int8)
    later_steps = list(iter_timestep_indices(offsets))[1:]
    for indices in later_steps:
        path_scores = (
            best_scores[indices - 1, :, None] + transitions[transition_ids[indices]]
        )
        backpointers[indices] = path_scores.argmax(axis=1)
        best_scores[indices] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for indices in reversed(later_steps):
        labels[indices - 1] = backpointers[indices, labels[indices]]
    return labels

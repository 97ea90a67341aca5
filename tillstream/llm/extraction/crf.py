"""Binary linear-chain conditional random field (CRF; Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets, parent_indices
from tillstream.llm.chains import iter_timestep_indices, viterbi

# For each item in a sequence: its feature names and the type of its link to the previous item.
ObservationSequence = tuple[Sequence[Sequence[str]], Sequence[int]]

_STEPS, _STEP_SIZE = 80, 0.2


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF with one transition matrix per link type.

    An item's emission score is the sum of its feature `weights` for label 1, and zero for label 0.
    """

    weights: Mapping[str, float]
    transitions: np.ndarray

    def decode(self, sequences: Iterable[ObservationSequence]) -> list[np.ndarray]:
        """Return the most likely labels for each sequence, ignoring features not seen in training."""
        scores, link_types, lengths = [], [], []
        for features, sequence_links in sequences:
            scores += [
                sum(filter(None, map(self.weights.get, names))) for names in features
            ]
            link_types += sequence_links
            lengths.append(len(features))
        offsets = lengths_to_offsets(lengths)
        labels = viterbi(
            _emissions(np.array(scores)),
            self.transitions,
            np.array(link_types, int),
            offsets,
        )
        return np.split(labels, offsets[1:-1])


def fit_crf(
    sequences: Sequence[ObservationSequence],
    labels: Sequence[Sequence[bool]],
    num_link_types: int,
    l2_penalty: float = 0.3,
) -> LinearChainCRF:
    """Fit a CRF with Adam, maximising the conditional log-likelihood minus `l2_penalty * ||params||^2 / 2`."""
    item_features = [names for features, _ in sequences for names in features]
    vocab = {name: idx for idx, name in enumerate(sorted(set().union(*item_features)))}
    feature_idx = np.array(
        [vocab[name] for names in item_features for name in sorted(names)], int
    )
    item_idx = parent_indices(
        lengths_to_offsets([len(names) for names in item_features])
    )
    link_types = np.array(
        [link for _, sequence_links in sequences for link in sequence_links], int
    )
    y_true = np.array([label for sequence in labels for label in sequence], int)
    transition_steps = list(
        iter_timestep_indices(
            lengths_to_offsets([len(sequence) for sequence in labels])
        )
    )[1:]
    transition_idx = np.concatenate([np.zeros(0, int), *transition_steps])
    observed_transitions = np.zeros((num_link_types, 2, 2))
    np.add.at(
        observed_transitions,
        (
            link_types[transition_idx],
            y_true[transition_idx - 1],
            y_true[transition_idx],
        ),
        1,
    )

    params, momentum, variance = np.zeros((3, len(vocab) + observed_transitions.size))
    weights = params[: len(vocab)]
    transitions = params[len(vocab) :].reshape(num_link_types, 2, 2)
    for step in range(1, _STEPS + 1):
        emissions = _emissions(
            np.bincount(item_idx, weights[feature_idx], len(item_features))
        )
        unary_marginals, pairwise_marginals = compute_marginals(
            emissions, transitions[link_types], transition_steps
        )
        expected_transitions = np.array(
            [
                pairwise_marginals[link_types == k].sum(axis=0)
                for k in range(num_link_types)
            ]
        )
        weight_grad = np.bincount(
            feature_idx, (unary_marginals[:, 1] - y_true)[item_idx], len(vocab)
        )
        grad = (
            np.concatenate(
                [weight_grad, (expected_transitions - observed_transitions).ravel()]
            )
            + l2_penalty * params
        )
        momentum += 0.2 * (grad - momentum)
        variance += 0.1 * (grad**2 - variance)
        params -= (
            _STEP_SIZE
            * (1 - (step - 1) / _STEPS)
            * momentum
            / (np.sqrt(variance) + 1e-9)
        )
    return LinearChainCRF(dict(zip(vocab, weights.tolist())), transitions)


def compute_marginals(
    emissions: np.ndarray,
    transitions: np.ndarray,
    transition_steps: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's unary and pairwise (previous label, current label) marginals by forward-backward."""
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    pairwise_marginals = np.zeros_like(transitions)
    for idx in transition_steps:
        forward_scores = forward[idx - 1, :, None] + transitions[idx]
        forward[idx] += np.logaddexp(forward_scores[:, 0], forward_scores[:, 1])
    for idx in reversed(transition_steps):
        backward_scores = (
            transitions[idx] + (emissions[idx] + backward[idx])[:, None, :]
        )
        backward[idx - 1] = np.logaddexp(
            backward_scores[:, :, 0], backward_scores[:, :, 1]
        )
        log_z = np.logaddexp(*(forward[idx] + backward[idx]).T)
        pairwise_marginals[idx] = np.exp(
            forward[idx - 1, :, None] + backward_scores - log_z[:, None, None]
        )
    unary_scores = forward + backward
    return (
        np.exp(unary_scores - np.logaddexp(*unary_scores.T)[:, None]),
        pairwise_marginals,
    )


def _emissions(scores: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(scores)), scores])

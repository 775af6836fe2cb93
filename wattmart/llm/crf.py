"""A linear-chain conditional random field (CRF) with binary labels.

An item's emission score is the sum of its feature weights when labelled true, and zero otherwise.
Transition scores depend on the two adjacent labels, with a separate matrix for each of two transition
types (Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wattmart.llm.arrays import lengths_to_offsets, expand_segments


class LabeledSequence(NamedTuple):
    """A labelled sequence. ``steps[i]`` is the type (0 or 1) of the transition into item i."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF model with feature ``weights`` and ``transitions[transition type][previous label][label]`` scores."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Iterable[Sequence[str]], transition_types: Iterable[int]
    ) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to false."""
        best_scores, backpointers = (0.0, 0.0), []
        for names, transition_type in zip(features, transition_types, strict=True):
            from_false, from_true = (
                self.transitions[transition_type]
                if backpointers
                else ((0.0, 0.0), (0.0, 0.0))
            )
            path_scores = [
                (best_scores[0] + from_false[label], best_scores[1] + from_true[label])
                for label in (0, 1)
            ]
            backpointers.append(
                [via_true > via_false for via_false, via_true in path_scores]
            )
            best_scores = max(path_scores[0]), max(path_scores[1]) + sum(
                self.weights.get(name, 0.0) for name in names
            )
        labels = [best_scores[1] > best_scores[0]]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


def train(
    sequences: Sequence[LabeledSequence], l2_penalty: float = 1.0, epochs: int = 150
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with full-batch Adam."""
    items = [names for seq in sequences for names in seq.features]
    if not items:
        raise ValueError("there is no labelled item to train on")
    feature_to_id = {
        name: i
        for i, name in enumerate(sorted({name for names in items for name in names}))
    }
    item_ids, _ = expand_segments(np.array([len(names) for names in items]))
    feature_ids = np.array(
        [feature_to_id[name] for names in items for name in names], np.int64
    )
    transition_types = np.array([t for seq in sequences for t in seq.steps], np.int64)
    labels = np.array([label for seq in sequences for label in seq.labels], np.int64)

    lengths = np.array([len(seq.labels) for seq in sequences])
    # Group item indices by timestep, from the second item on, to vectorize across all sequences.
    timesteps = [
        lengths_to_offsets(lengths)[:-1][lengths > pos] + pos
        for pos in range(1, lengths.max())
    ]
    non_initial = np.concatenate([np.zeros(0, np.int64), *timesteps])
    observed_counts = np.bincount(
        4 * transition_types[non_initial]
        + 2 * labels[non_initial - 1]
        + labels[non_initial],
        minlength=8,
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        """Return the gradient at ``params``: the eight transition weights followed by the feature weights."""
        scores = np.bincount(item_ids, params[8:][feature_ids], len(items))
        true_probs, pair_probs = _compute_marginals(
            scores,
            params[:8].reshape(2, 2, 2)[transition_types],
            timesteps,
            non_initial,
        )
        expected_counts = np.array(
            [pair_probs[transition_types[non_initial] == t].sum(axis=0) for t in (0, 1)]
        ).ravel()
        feature_grad = np.bincount(
            feature_ids, (labels - true_probs)[item_ids], len(feature_to_id)
        )
        return (
            np.concatenate([observed_counts - expected_counts, feature_grad])
            - l2_penalty * params
        )

    params, first_moment, second_moment = np.zeros((3, 8 + len(feature_to_id)))
    for epoch in range(1, epochs + 1):
        grad = compute_gradient(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        learning_rate = 0.3 * (1 - (epoch - 1) / epochs)
        params += (
            learning_rate
            * first_moment
            / (1 - 0.9**epoch)
            / (np.sqrt(second_moment / (1 - 0.95**epoch)) + 1e-8)
        )
    weights = dict(zip(feature_to_id, params[8:].tolist(), strict=True))
    return LinearChainCRF(weights, params[:8].reshape(2, 2, 2).tolist())


def _compute_marginals(
    scores: np.ndarray,
    transitions: np.ndarray,
    timesteps: Sequence[np.ndarray],
    non_initial: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get P(true) per item and pairwise marginals for transitions into ``non_initial``."""
    emissions = np.stack([np.zeros_like(scores), scores], axis=1)
    log_potentials = transitions + emissions[:, None, :]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for indices in timesteps:
        path_scores = forward[indices - 1, :, None] + log_potentials[indices]
        forward[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for indices in reversed(timesteps):
        path_scores = log_potentials[indices] + backward[indices, None, :]
        backward[indices - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])

    label_scores = forward + backward
    log_z = np.logaddexp(label_scores[:, 0], label_scores[:, 1])
    pair_scores = (
        forward[non_initial - 1, :, None]
        + log_potentials[non_initial]
        + backward[non_initial, None, :]
    )
    return np.exp(label_scores[:, 1] - log_z), np.exp(
        pair_scores - log_z[non_initial, None, None]
    )
